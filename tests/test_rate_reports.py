"""Reports built on the main rate, on the hand-made tables; every expected value is worked out from their rows."""

from decimal import ROUND_HALF_UP, Decimal

from labourcost.operators import rates, reports, shifts
from tests import fixtures as fx


def inputs(spark, timesheets=None):
    return fx.timesheets_df(spark, timesheets), fx.employees_df(spark)


def per_hour(salary, hours) -> Decimal:
    return (Decimal(salary) / Decimal(hours)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_rollup_divides_the_totals_of_each_level(spark):
    got = {
        (r.level, r.year, r.month): r.salary_per_hour
        for r in rates.branch_rate_rollup(*inputs(spark)).collect()
        if r.level != "branch_month"
    }
    # January: 14,000,000 over 24.5 h, 1 over 32 h, and 3,000,000 without an hour.
    assert got == {
        ("month", 2020, 1): per_hour(17_000_001, "56.5"),
        ("month", 2020, 2): per_hour(14_000_000, 25),
        ("month", 2020, 3): per_hour(5_000_000, 6),
        ("month", 2020, 4): per_hour(9_000_000, 7),
        ("year", 2020, None): per_hour(45_000_001, "94.5"),
        ("all", None, None): per_hour(45_000_001, "94.5"),
    }


def test_rolling_quarter_adds_up_three_months(spark):
    rows = rates.branch_rate_rolling_quarter(*inputs(spark)).collect()
    got = {(r.month, r.branch_id): (r.salary_per_hour, r.employee_months) for r in rows}
    assert got == {
        (1, 10): (per_hour(14_000_000, "24.5"), 3),
        (2, 10): (per_hour(28_000_000, "49.5"), 5),
        (3, 10): (per_hour(33_000_000, "55.5"), 6),
        (4, 20): (per_hour(9_000_000, 7), 1),
        (1, 30): (per_hour(1, 32), 1),
        (1, 40): (None, 1),
    }


def test_rank_puts_branches_without_a_rate_last(spark):
    rows = reports.branch_rate_rank(*inputs(spark)).collect()
    assert {(r.month, r.branch_id): r["rank"] for r in rows} == {
        (1, 10): 1, (1, 30): 2, (1, 40): 3, (2, 10): 1, (3, 10): 1, (4, 20): 1
    }


def test_top_months_over_the_whole_history(spark):
    rows = reports.top_cost_branch_months(*inputs(spark), top=2).collect()
    assert sorted((r["rank"], r.month, r.branch_id) for r in rows) == [(1, 4, 20), (2, 3, 10)]


def test_outlier_is_an_employee_far_from_the_branch(spark):
    # One hour instead of eight: 5,000,000 an hour where the branch pays 14,000,000 over 17.5 h.
    short = fx.replace_timesheet(fx.timesheet_rows(), 6, checkout="09:00:00")
    rows = reports.employee_rate_outliers(*inputs(spark, short)).collect()
    assert [(r.employee_id, r.month, r.salary_per_hour, r.branch_rate, r.ratio) for r in rows] == [
        (3, 1, Decimal(5_000_000), Decimal(800_000), 6.25)
    ]


def test_attendance_counts_a_day_once(spark):
    rows = shifts.attendance_days(fx.timesheets_df(spark)).collect()
    got = {(r.employee_id, r.month): (r.days, r.shifts) for r in rows}
    once = [(2, 1), (2, 2), (3, 1), (3, 2), (3, 3), (4, 1), (5, 4), (8, 1), (9, 1), (99, 1)]
    assert got == {(1, 1): (2, 2), (1, 2): (1, 2), (7, 1): (2, 2)} | dict.fromkeys(once, (1, 1))
