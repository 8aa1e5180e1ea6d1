"""Hidden cells of made-up tables, and of the small payroll tables, checked by solving for them."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from labourcost import runs
from labourcost.operators.confidential import TOTAL, cells_to_hide


def solvable(cells: set, hidden: set) -> set:
    """Hidden cells with one possible value, given that every row and column adds up to its total."""
    unknown = sorted(hidden, key=repr)
    if not unknown:
        return set()
    lines = []
    for side in (0, 1):
        for name in {cell[side] for cell in cells}:
            lines.append([(cell[side] == name) * (-1 if cell[1 - side] == TOTAL else 1) for cell in unknown])
    matrix = np.array(lines, float)
    rank = np.linalg.matrix_rank(matrix)
    return {
        cell
        for i, cell in enumerate(unknown)
        if np.linalg.matrix_rank(np.vstack([matrix, np.eye(len(unknown))[i]])) == rank
    }


def made_up_year(draw: random.Random, months: int, branches: int) -> dict:
    employees = {}
    for branch in range(branches):
        people = draw.choice([0, 1, 3, 6, 12])
        for month in range(months):
            if draw.random() < 0.8:
                employees[month, branch] = draw.randint(0, people)
        worked = [n for (_, b), n in employees.items() if b == branch]
        if worked:
            employees[TOTAL, branch] = max(worked)
    for month in {m for m, _ in employees}:
        employees[month, TOTAL] = sum(n for (m, b), n in employees.items() if m == month and b != TOTAL)
    return employees


def test_nothing_hidden_can_be_solved_for_and_nothing_more_is_hidden():
    draw = random.Random(3)
    for _ in range(150):
        employees = made_up_year(draw, draw.randint(1, 4), draw.randint(1, 4))
        hidden = cells_to_hide(employees)
        small = {cell for cell, n in employees.items() if 0 < n < 5}
        assert small <= hidden and not any(employees[cell] == 0 for cell in hidden)
        assert not solvable(set(employees), hidden)
        further = sorted(hidden - small, key=repr)
        for size in range(1, min(len(further), 8) + 1):
            for shown in list(combinations(further, size))[:200]:
                assert solvable(set(employees), hidden - set(shown))


def test_published_cells(spark, small_dir):
    rows = runs.confidential_rates_job(spark, small_dir).collect()
    people, seconds = defaultdict(set), defaultdict(int)
    for r in runs.full_employee_months(spark, small_dir).collect():
        for month in (r.month, None):
            for key in ((r.year, month, r.branch_id, False), (r.year, month, None, True)):
                people[key] |= {r.employee_id} if r.salary is not None else set()
                seconds[key] += r.seconds
    assert {tuple(r[:4]): (r.employees, r.seconds) for r in rows} == {k: (len(people[k]), seconds[k]) for k in seconds}
    assert len(rows) == len(seconds)
    for year in {r.year for r in rows}:
        cells = {(r.month or TOTAL, TOTAL if r.all_branches else r.branch_id): r for r in rows if r.year == year}
        hidden = {c for c, r in cells.items() if r.salary is None and r.employees}
        assert {c for c, r in cells.items() if 0 < r.employees < 5} <= hidden
        assert all(cells[c].salary_per_hour is None for c in hidden) and not solvable(set(cells), hidden)
