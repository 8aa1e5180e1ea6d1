"""Returns under a new id against a plain matching that takes the shortest absence first."""

import datetime
import random
from collections import defaultdict

from labourcost import runs
from labourcost.operators.returns import returned_employees
from labourcost.schemas import EMPLOYEES, TIMESHEETS
from labourcost.sources import tables


def real_date(text):
    try:
        return datetime.date.fromisoformat(text) if text and len(text) == 10 else None
    except ValueError:
        return None


def shortest_first(rows) -> set[tuple]:
    """(left_id, returned_id, days) of a matching that tries every pair."""
    copies, moves = defaultdict(int), defaultdict(list)
    for row in rows:
        copies[row[0]] += 1
    for employee, branch, salary, *dates in rows:
        joined, left = map(real_date, dates)
        known = employee is not None and branch is not None and salary is not None
        if known and copies[employee] == 1 and not (joined and left and joined > left):
            moves[branch, salary] += [(d, leaves, employee) for d, leaves in ((joined, 0), (left, 1)) if d]
    found = set()
    for post in moves.values():
        post.sort()
        pairs = [
            ((b[0] - a[0]).days, j - i, i, j)
            for i, a in enumerate(post)
            for j, b in enumerate(post)
            if a[1] and not b[1] and 0 < (b[0] - a[0]).days <= 365
        ]
        taken = set()
        for days, _, i, j in sorted(pairs):
            if not {i, j} & taken:
                taken |= {i, j}
                found.add((post[i][2], post[j][2], days))
    return found


def test_equals_a_plain_matching(spark):
    """A made-up roster with few branches and salaries, crowded days, repeated ids and odd dates."""
    draw, rows = random.Random(3), []
    for employee in range(900):
        joined = datetime.date(2019, 1, 1) + datetime.timedelta(days=draw.randrange(900))
        left = joined + datetime.timedelta(days=draw.choice([0, 1, 30, 200, draw.randrange(600), -5]))
        dates = [str(joined), draw.choice([str(left), str(left), str(left), "", None])]
        rows.append((employee, draw.choice([1, 1, 1, 2, 3, None]), draw.choice([100, 100, 250, None]), *dates))
    rows += [(None, 1, 100, "2020-01-01", "2020-02-01"), (5000, 1, 100, "2020-02-30", "soon"), *rows[:30]]
    employees = spark.createDataFrame(rows, "id bigint, branch bigint, salary int, joined string, resigned string")
    employees = employees.toDF(*EMPLOYEES.names)
    got = returned_employees(spark.createDataFrame([], TIMESHEETS), employees).collect()
    assert {(r.left_id, r.returned_id, r.days_away) for r in got} == shortest_first(rows)
    assert len(got) == len({r.left_id for r in got}) == len({r.returned_id for r in got}) > 50


def test_clocks_of_both_ids_are_compared(spark):
    day = datetime.date
    rows = [(i, i // 2, 100, None, "2021-03-01") if i % 2 else (i, i // 2, 100, "2021-04-01", None) for i in range(6)]
    employees = spark.createDataFrame(rows, "id bigint, branch bigint, salary int, joined string, resigned string")
    clocked = [(1, day(2021, 2, 1)), (0, day(2021, 4, 1)), (3, day(2021, 4, 2)), (2, day(2021, 4, 1)), (5, day(2021, 2, 1))]
    timesheets = spark.createDataFrame([(0, e, d, None, None, None) for e, d in clocked], TIMESHEETS)
    got = returned_employees(timesheets, employees.toDF(*EMPLOYEES.names)).collect()
    assert {(r.left_id, r.returned_id, r.clocks_overlap) for r in got} == {(1, 0, False), (3, 2, True), (5, 4, None)}


def test_staged_roster(spark, small_dir):
    expected = shortest_first([tuple(r) for r in tables.employees(spark, small_dir).select(*EMPLOYEES.names).collect()])
    got = runs.returned_employees(spark, small_dir).collect()
    assert {(r.left_id, r.returned_id, r.days_away) for r in got} == expected
