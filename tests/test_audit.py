"""Audit samples of made-up payrolls: sizes, chances and totals."""

from collections import Counter
from decimal import Decimal

from labourcost import runs
from labourcost.operators.audit import payroll_audit_sample

SCHEMA = "employee_id bigint, year int, month int, branch_id bigint, salary decimal(18,2), seconds bigint"


def payroll(spark, salaries):
    rows = [(i, 2021, 1 + i % 12, i % 3 or None, None if s is None else Decimal(s), 100 + i) for i, s in enumerate(salaries)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_chances(salaries: list, size: int) -> dict[int, float]:
    """Search for the step by halving."""
    paid = {i: float(s) for i, s in enumerate(salaries) if s and s > 0}
    if len(paid) <= size:
        return dict.fromkeys(paid, 1.0)
    low, high = 0.0, sum(paid.values())
    for _ in range(200):
        step = (low + high) / 2
        low, high = (step, high) if sum(min(1, s / step) for s in paid.values()) > size else (low, step)
    return {i: min(1, s / high) for i, s in paid.items()}


def test_chances_sizes_and_totals(spark):
    salaries = [None, 0, -5, 10_000, 10_000, 9_000, *range(1, 60), *[700] * 20]
    months = payroll(spark, salaries).repartition(5).persist()
    for size in (1, 12, 40, 500):
        chances = plain_chances(salaries, size)
        sample = payroll_audit_sample(months, size).collect()
        assert len({r.employee_id for r in sample}) == len(sample) == min(size, len(chances))
        assert all(abs(r.probability - chances[r.employee_id]) < 1e-9 and r.weight * r.probability > 0.999999 for r in sample)
        assert {i for i, p in chances.items() if p > 1 - 1e-12} <= {r.employee_id for r in sample}
        total = sum(s for s in salaries if s and s > 0)
        assert abs(sum(float(r.salary) * r.weight for r in sample) / total - 1) < 1e-9
    assert payroll_audit_sample(months.limit(0)).count() == 0


def test_rows_are_drawn_as_often_as_their_chance_says(spark):
    salaries = [50, 1, 2, 3, 4, 5, 6, 7, 8, 9]
    months = payroll(spark, salaries).coalesce(1).persist()
    chances, drawn, runs_ = plain_chances(salaries, 4), Counter(), 60
    for seed in range(runs_):
        drawn.update(r.employee_id for r in payroll_audit_sample(months, 4, seed).collect())
    assert drawn[0] == runs_
    assert all(abs(drawn[i] / runs_ - p) < 4 * (p * (1 - p) / runs_) ** 0.5 + 0.02 for i, p in chances.items())


def test_same_sample_however_rows_are_stored(spark, small_dir):
    months = runs.full_employee_months(spark, small_dir).select("employee_id", "year", "month", "branch_id", "salary", "seconds")
    one, other = (payroll_audit_sample(m).collect() for m in (months.coalesce(1), months.repartition(7, "seconds")))
    assert sorted(map(str, one)) == sorted(map(str, other)) and len(one) == 100
