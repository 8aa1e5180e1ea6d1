"""The main rate on hand-computed tables, one rule per case."""

import datetime
import decimal

import pytest

from labourcost.operators import rates
from labourcost.plans import jobs
from tests import fixtures as fx


def rate_rows(spark, employees=None, timesheets=None):
    df = rates.branch_hourly_rate(fx.timesheets_df(spark, timesheets), fx.employees_df(spark, employees))
    return fx.as_result(df.collect())


def golden_without(key):
    return [r for r in fx.GOLDEN_RESULT if r[:3] != key]


def test_golden_result(spark):
    assert rate_rows(spark) == fx.as_result(fx.GOLDEN_RESULT)


def test_result_schema(spark):
    df = rates.branch_hourly_rate(fx.timesheets_df(spark), fx.employees_df(spark))
    assert df.schema.simpleString() == (
        "struct<year:int,month:int,branch_id:bigint,salary_per_hour:decimal(18,4)>"
    )


def test_quoted_time_is_accepted(spark):
    ts = fx.replace_timesheet(fx.timesheet_rows(), 14, checkin='"08:00:00"')
    assert rate_rows(spark, timesheets=ts) == fx.as_result(fx.GOLDEN_RESULT)


def test_unpadded_time_is_accepted(spark):
    ts = fx.replace_timesheet(fx.timesheet_rows(), 14, checkin="8:0:0")
    assert rate_rows(spark, timesheets=ts) == fx.as_result(fx.GOLDEN_RESULT)


@pytest.mark.parametrize("bad", ["oops", "24:00:00", "08:00:00.5", " 08:00:00", "08:00:00 ", "0800", "8h00"])
def test_malformed_time_drops_the_month(spark, bad):
    ts = fx.replace_timesheet(fx.timesheet_rows(), 14, checkin=bad)
    assert rate_rows(spark, timesheets=ts) == fx.as_result(golden_without((2020, 4, 20)))


def test_malformed_join_date_excludes_nothing(spark):
    emp = fx.replace_employee(fx.employee_rows(), 2, join_date="oops")
    got = dict(((r[0], r[1], r[2]), r[3]) for r in rate_rows(spark, employees=emp))
    assert got[(2020, 1, 10)] == "615384.6154"


def test_blank_work_date_drops_only_that_row(spark):
    ts = fx.replace_timesheet(fx.timesheet_rows(), 14, date=None)
    assert rate_rows(spark, timesheets=ts) == fx.as_result(golden_without((2020, 4, 20)))


def test_null_branch_is_its_own_group(spark):
    emp = fx.replace_employee(fx.employee_rows(), 5, branch_id=None)
    got = rate_rows(spark, employees=emp)
    assert (2020, 4, None, "1285714.2857") in got


def test_null_salary_gives_null_rate(spark):
    emp = fx.replace_employee(fx.employee_rows(), 5, salary=None)
    got = dict(((r[0], r[1], r[2]), r[3]) for r in rate_rows(spark, employees=emp))
    assert got[(2020, 4, 20)] is None


def test_exact_copy_of_an_employee_removes_it(spark):
    emp = fx.employee_rows()
    emp = emp + [r for r in emp if r[0] == 5]
    assert rate_rows(spark, employees=emp) == fx.as_result(golden_without((2020, 4, 20)))


def test_tie_rounds_away_from_zero_and_float_rounds_to_even(spark):
    exact = dict(((r[0], r[1], r[2]), r[3]) for r in rate_rows(spark))
    assert exact[(2020, 1, 30)] == "0.0313"
    floats = rates.branch_hourly_rate_float(fx.timesheets_df(spark), fx.employees_df(spark)).collect()
    got = {(r.year, r.month, r.branch_id): r.salary_per_hour for r in floats}
    assert got[(2020, 1, 30)] == pytest.approx(0.0312)
    assert got[(2020, 1, 40)] is None


def test_rate_is_exact_for_large_sums(spark):
    # One employee whose rate needs every digit: 950,000,000.00 over 7 hours.
    emp = [(1, 1, decimal.Decimal("950000000.00"), "2000-01-01", "")]
    ts = [(1, 1, datetime.date(2020, 5, 4), "08:00:00", "15:00:00", fx.LOADED_AT)]
    got = rate_rows(spark, employees=emp, timesheets=ts)
    assert got == [(2020, 5, 1, "135714285.7143")]


def test_strict_mode_names_offending_rows(spark, tmp_path):
    ts = fx.replace_timesheet(fx.timesheet_rows(), 14, checkin="oops")
    with pytest.raises(jobs.MalformedInputError, match="oops"):
        jobs.check_strict(fx.timesheets_df(spark, ts), fx.employees_df(spark))


def test_strict_mode_accepts_blank_values(spark):
    jobs.check_strict(fx.timesheets_df(spark), fx.employees_df(spark))


def test_empty_input_stops_before_writing(spark, tmp_path):
    location = str(tmp_path / "rates")
    with pytest.raises(jobs.EmptyInputError):
        jobs.full_refresh(spark, fx.employees_df(spark, []), fx.timesheets_df(spark), location)
    with pytest.raises(jobs.EmptyInputError):
        jobs.full_refresh(spark, fx.employees_df(spark), fx.timesheets_df(spark, []), location)
