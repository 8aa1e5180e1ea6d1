"""The main rate against a plain-Python computation of the same rules on random dirty data."""

import datetime
import decimal
import random
import re

import pytest

from labourcost.operators import rates
from tests import fixtures as fx

CLOCK = re.compile(r"[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?")


def clock(text):
    if text is None:
        return None
    t = text.replace('"', "")
    if not CLOCK.fullmatch(t):
        return None
    parts = [int(p) for p in t.split(":")] + [0]
    h, m, s = parts[0], parts[1], parts[2]
    return h * 3600 + m * 60 + s if h <= 23 and m <= 59 and s <= 59 else None


def month_of(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        d = datetime.date.fromisoformat(text)
    except ValueError:
        return None
    return (d.year, d.month)


def brute_force(employees, timesheets):
    months = {}
    for _, emp, day, cin, cout, _ in timesheets:
        if emp is None or day is None:
            continue
        key = (emp, day.year, day.month)
        a, b = clock(cin), clock(cout)
        total, tainted = months.get(key, (0, False))
        if a is None or b is None or a > b:
            months[key] = (total, True)
        else:
            months[key] = (total + b - a, tainted)
    counts = {}
    for row in employees:
        if row[0] is not None:
            counts[row[0]] = counts.get(row[0], 0) + 1
    roster = {r[0]: r for r in employees if r[0] is not None and counts[r[0]] == 1}
    groups = {}
    for (emp, y, m), (seconds, tainted) in months.items():
        if tainted or emp not in roster:
            continue
        _, branch, salary, join, resign = roster[emp]
        if (y, m) in (month_of(join), month_of(resign)):
            continue
        s, t = groups.get((y, m, branch), (None, 0))
        if salary is not None:
            s = salary if s is None else s + salary
        groups[(y, m, branch)] = (s, t + seconds)
    out = []
    for (y, m, branch), (s, t) in groups.items():
        rate = None
        if s is not None and t > 0:
            exact = decimal.Decimal(s) * 3600 / decimal.Decimal(t)
            rate = str(exact.quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP))
        out.append((y, m, branch, rate))
    return fx.as_result(out)


def random_tables(seed):
    rng = random.Random(seed)
    employees = []
    for emp in range(1, 40):
        copies = 2 if rng.random() < 0.1 else 1
        for _ in range(copies):
            employees.append(
                (
                    emp if rng.random() > 0.03 else None,
                    rng.choice([1, 2, 3, None]) if rng.random() < 0.1 else rng.choice([1, 2, 3]),
                    None if rng.random() < 0.05 else decimal.Decimal(rng.randint(1, 9_000_000)) / 100 * 100,
                    rng.choice(["2020-01-15", "2020-02-01", "2019-12-31", "", None, "2020-02-30", "15/01/2020"]),
                    rng.choice(["", None, "2020-03-10", "2020-02-29", "oops"]),
                )
            )
    mornings = ["08:00:00", '"09:15:00"', "8:5:0", "07:30", "09:00:07", "12:00:00"]
    evenings = ["17:00:00", '"16:45:30"', "15:5:9", "18:30", "12:00:00", "23:59:59"]
    dirt = ["", None, "24:00:00", " 08:00:00", "oops", "08:00:00.5", "22:00:00", "00:00"]

    def pick(good):
        return rng.choice(dirt) if rng.random() < 0.08 else rng.choice(good)

    timesheets = []
    for i in range(600):
        day = None if rng.random() < 0.02 else datetime.date(2020, rng.randint(1, 4), rng.randint(1, 28))
        row = (i, rng.randint(1, 45), day, pick(mornings), pick(evenings), fx.LOADED_AT)
        timesheets.append(row)
        if rng.random() < 0.05:
            timesheets.append(row)
    return employees, timesheets


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_rate_matches_brute_force(spark, seed):
    employees, timesheets = random_tables(seed)
    got = rates.branch_hourly_rate(fx.timesheets_df(spark, timesheets), fx.employees_df(spark, employees))
    assert fx.as_result(got.collect()) == brute_force(employees, timesheets)
