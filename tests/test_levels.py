"""Lasting jumps in branch rates, on made-up rates and against trying every cut."""

import datetime
import random
from itertools import combinations
from statistics import median

import pytest

from labourcost.operators.levels import CHARGE, branch_rate_levels, period_starts


def cost(values, starts, charge):
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)], strict=True)]
    return sum(abs(v - median(p)) for p in parts for v in p) + charge * (len(starts) - 1)


def test_no_other_cut_costs_less():
    draw = random.Random(4)
    for _ in range(150):
        n = draw.randrange(1, 12)
        values = [draw.gauss(draw.choice([0, 3]), 1) for _ in range(n)]
        charge = draw.choice([0.5, 2.0, 5.0])
        found = period_starts(values, charge, least=2)
        every = ([0, *cuts] for k in range(n) for cuts in combinations(range(1, n), k))
        allowed = [s for s in every if len(s) == 1 or all(b - a >= 2 for a, b in zip(s, [*s[1:], n], strict=True))]
        assert found in allowed
        assert cost(values, found, charge) == pytest.approx(min(cost(values, s, charge) for s in allowed))


def test_scatter_alone_is_rarely_cut():
    draw, cut = random.Random(6), 0
    for _ in range(200):
        values = [draw.gauss(0, 1) for _ in range(60)]
        usual = median(abs(b - a) for a, b in zip(values, values[1:], strict=False))
        cut += len(period_starts(values, CHARGE * usual)) > 1
    assert cut < 10


def test_jumps_are_found_and_single_months_are_not(spark):
    draw = random.Random(7)
    rates = []
    for i in range(36):
        year, month = 2019 + i // 12, i % 12 + 1
        scatter = draw.uniform(0.97, 1.03)
        rates += [
            (year, month, 1, (100 if i < 20 else 130) * scatter),
            (year, month, 2, 100 * scatter * (9 if i == 10 else 1)),
            (year, month, None, 50.0),
        ]
    rates += [(2022, 1, 3, 80.0), (2022, 2, 3, None), (2022, 3, 3, 0.0), (2022, 1, 4, None)]
    table = spark.createDataFrame(rates, "year int, month int, branch_id bigint, salary_per_hour double")
    rows = branch_rate_levels(table).orderBy("branch_id", "first_month").collect()
    assert [(r.branch_id, r.months) for r in rows] == [(None, 36), (1, 20), (1, 16), (2, 36), (3, 1)]
    before, after = rows[1:3]
    assert (before.last_month, after.first_month) == (datetime.date(2020, 8, 1), datetime.date(2020, 9, 1))
    assert before.change is None and after.change == pytest.approx(0.3, abs=0.03)
    assert branch_rate_levels(table.limit(0)).count() == 0
