"""Physical plans: one scan per input, filters and columns pushed to Parquet, no Python in the hot path."""

import re

from labourcost.operators import rates, shifts
from labourcost.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_main_query_plan(spark, small_dir):
    df = rates.branch_hourly_rate(tables.timesheets(spark, small_dir), tables.employees(spark, small_dir))
    plan = _plan(df)
    assert plan.count("timesheets.parquet") == 1
    assert plan.count("employees.parquet") == 1
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan
    scan = [line for line in plan.splitlines() if "timesheets.parquet" in line][0]
    assert "loaded_at" not in scan and "timesheet_id" not in scan
    assert "IsNotNull(employee_id)" in scan and "IsNotNull(date)" in scan
    # Hours are partially aggregated before the shuffle.
    assert "partial_sum" in plan


def test_overlaps_never_pairs_rows(spark, small_dir):
    plan = _plan(shifts.overlapping_shifts(tables.timesheets(spark, small_dir)))
    for pairing in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert pairing not in plan


def test_overlaps_exchange_only_the_counts_at_each_time(spark, small_dir):
    df = shifts.overlapping_shifts(tables.timesheets(spark, small_dir))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    # Employee, date, time, starts and ends; for the running count also the difference of these two.
    assert re.findall(r"Exchange\nInput \[(\d+)\]", plan) == ["5", "6"]


def test_dimension_broadcast_only_under_its_bound(spark, small_dir):
    from labourcost.operators import joins, roster

    ts = shifts.monthly_hours(tables.timesheets(spark, small_dir))
    dim = roster.clean_roster(tables.employees(spark, small_dir))
    small = joins.join_dimension(ts, dim, "employee_id")
    large = joins.join_dimension(ts, dim, "employee_id", max_rows=0)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in large._jdf.queryExecution().sparkPlan().toString()
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
