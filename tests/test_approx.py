"""Approximate reports stay within their promised error of the exact answer."""

import collections

from labourcost.operators import rates, reports
from labourcost.sources import tables


def test_approx_distinct_employees(spark, small_dir):
    ts, emp = tables.timesheets(spark, small_dir), tables.employees(spark, small_dir)
    exact = {(r.year, r.month, r.branch_id): (r.employees, r.rows) for r in reports.branch_active_employees(ts, emp).collect()}
    approx = {(r.year, r.month, r.branch_id): (r.employees, r.rows) for r in reports.approx_branch_active_employees(ts, emp).collect()}
    assert approx.keys() == exact.keys()
    for key, (n, rows) in exact.items():
        est, est_rows = approx[key]
        assert est_rows == rows
        assert est == n if n <= 100 else abs(est - n) <= 0.05 * n


def test_approx_distinct_on_large_groups(spark):
    # Made-up clock rows: 30,000 distinct employees in one branch-month and 37 in another.
    from pyspark.sql import functions as F

    from labourcost.schemas import EMPLOYEES, TIMESHEETS

    ids = spark.range(0, 30037).select(F.col("id").alias("employee_id"))
    ts = ids.select(
        F.lit(1).cast("bigint").alias("timesheet_id"),
        "employee_id",
        F.when(F.col("employee_id") < 30000, F.lit("2020-01-05")).otherwise(F.lit("2020-02-05")).cast("date").alias("date"),
        F.lit("08:00:00").alias("checkin"),
        F.lit("16:00:00").alias("checkout"),
        F.current_timestamp().alias("loaded_at"),
    ).select([F.col(f.name).cast(f.dataType) for f in TIMESHEETS.fields])
    emp = ids.select(
        F.col("employee_id").alias("employe_id"),
        F.lit(1).cast("bigint").alias("branch_id"),
        F.lit(100).cast("decimal(18,2)").alias("salary"),
        F.lit("2010-01-01").alias("join_date"),
        F.lit("").alias("resign_date"),
    ).select([F.col(f.name).cast(f.dataType) for f in EMPLOYEES.fields])
    got = {(r.month): r.employees for r in reports.approx_branch_active_employees(ts, emp).collect()}
    assert got[2] == 37
    assert abs(got[1] - 30000) <= 0.05 * 30000


def _within_rank(values, q, estimate, tolerance=0.01):
    ordered = sorted(values)
    n = len(ordered)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(ordered) if v == estimate]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance * n + 1


def test_approx_shift_length_quantiles(spark, small_dir):
    ts, emp = tables.timesheets(spark, small_dir), tables.employees(spark, small_dir)
    shifts = reports._roster_shifts(ts, emp).filter("NOT invalid").select("branch_id", "seconds").collect()
    by_branch = collections.defaultdict(list)
    for r in shifts:
        by_branch[r.branch_id].append(r.seconds)
    for r in reports.approx_shift_length_quantiles(ts, emp).collect():
        values = by_branch[r.branch_id]
        assert r.shifts == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(values, q, est)


def test_approx_employee_rate_quantiles(spark, small_dir):
    ts, emp = tables.timesheets(spark, small_dir), tables.employees(spark, small_dir)
    rows = rates.employee_month_rate(ts, emp).filter("salary_per_hour IS NOT NULL").collect()
    by_month = collections.defaultdict(list)
    for r in rows:
        by_month[(r.year, r.month)].append(r.salary_per_hour)
    for r in reports.approx_employee_rate_quantiles(ts, emp).collect():
        values = by_month[(r.year, r.month)]
        assert r.employee_months == len(values)
        assert _within_rank(values, 0.5, r.p50) and _within_rank(values, 0.9, r.p90)
