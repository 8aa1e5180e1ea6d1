"""Named reports and jobs over a data folder.

Each function takes a Spark session and a folder holding the staged tables as
Parquet (``employees``, ``timesheets``, ``employee_lines``,
``timesheet_lines``, ``employee_changes``, ``salary_per_hour``) and returns a DataFrame.  Jobs that
write work on a copy of the published table in a new folder below the shared
folder named by ``spark.checkpoint.dir`` and return the table as read back
after the run.
"""

import datetime
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from labourcost import schemas
from labourcost.operators import (
    audit,
    confidential,
    filled,
    forecast,
    history,
    ledger,
    levels,
    partners,
    rates,
    reports,
    returns,
    roster,
    shifts,
    typed,
)
from labourcost.plans import jobs
from labourcost.session import fresh_dir
from labourcost.sinks import published
from labourcost.sources import export_files, tables


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.timesheets(spark, data_dir), tables.employees(spark, data_dir)


def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.branch_hourly_rate(*_inputs(spark, data_dir))


def _written(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Write a result table to a new work folder and return it as read back."""
    location = fresh_dir(spark, purpose)
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def _run_schema(name: str) -> str:
    """A catalog schema for one run; an entry left by an earlier run would keep its old location."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def seed_published_copy(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """Copy the published table into a new partitioned table folder and return its location."""
    location = f"{fresh_dir(spark, purpose)}/salary_per_hour"
    published.ensure_table(spark, location)
    published.append(spark, tables.published_rates(spark, data_dir), location)
    return location


# ------------------------------------------------------------- typing and rates


def typed_timesheets(spark, data_dir):
    return typed.typed_timesheets(tables.timesheets(spark, data_dir))


def typed_employees(spark, data_dir):
    return typed.typed_employees(tables.employees(spark, data_dir))


def clean_roster(spark, data_dir):
    return roster.clean_roster(tables.employees(spark, data_dir))


def repeated_employee_ids(spark, data_dir):
    return roster.repeated_employee_ids(tables.employees(spark, data_dir))


def roster_quarantine(spark, data_dir):
    return _written(spark, roster.roster_quarantine(tables.employees(spark, data_dir)), "roster-quarantine")


def malformed_roster_dates(spark, data_dir):
    return roster.malformed_roster_dates(tables.employees(spark, data_dir))


def invalid_shifts(spark, data_dir):
    return shifts.invalid_shifts(tables.timesheets(spark, data_dir))


def untainted_shifts(spark, data_dir):
    return shifts.untainted_shifts(tables.timesheets(spark, data_dir))


def tainted_employee_months(spark, data_dir):
    return shifts.tainted_employee_months(tables.timesheets(spark, data_dir))


def monthly_hours(spark, data_dir):
    return shifts.monthly_hours(tables.timesheets(spark, data_dir))


def attendance_days(spark, data_dir):
    return shifts.attendance_days(tables.timesheets(spark, data_dir))


def timesheet_quarantine(spark, data_dir):
    return _written(spark, shifts.timesheet_quarantine(tables.timesheets(spark, data_dir)), "timesheet-quarantine")


def malformed_clock_times(spark, data_dir):
    return shifts.malformed_clock_times(tables.timesheets(spark, data_dir))


def duplicate_timesheet_rows(spark, data_dir):
    return shifts.duplicate_timesheet_rows(tables.timesheets(spark, data_dir))


def conflicting_timesheet_ids(spark, data_dir):
    return shifts.conflicting_timesheet_ids(tables.timesheets(spark, data_dir))


def unknown_employee_shifts(spark, data_dir):
    return shifts.unknown_employee_shifts(*_inputs(spark, data_dir))


def overlapping_shifts(spark, data_dir):
    return shifts.overlapping_shifts(tables.timesheets(spark, data_dir))


def employee_months(spark, data_dir):
    return rates.employee_months(*_inputs(spark, data_dir))


def full_employee_months(spark, data_dir):
    return rates.full_employee_months(*_inputs(spark, data_dir))


def branch_totals(spark, data_dir):
    return rates.branch_totals(*_inputs(spark, data_dir))


def branch_hourly_rate(spark, data_dir):
    return rates.branch_hourly_rate(*_inputs(spark, data_dir))


def branch_hourly_rate_float(spark, data_dir):
    return rates.branch_hourly_rate_float(*_inputs(spark, data_dir))


def branch_hourly_rate_employment_range(spark, data_dir):
    return rates.branch_hourly_rate_employment_range(*_inputs(spark, data_dir))


def employee_month_rate(spark, data_dir):
    return rates.employee_month_rate(*_inputs(spark, data_dir))


def branch_yearly_rate(spark, data_dir):
    return rates.branch_yearly_rate(*_inputs(spark, data_dir))


def branch_rate_rolling_quarter(spark, data_dir):
    return rates.branch_rate_rolling_quarter(*_inputs(spark, data_dir))


def branch_rate_rollup(spark, data_dir):
    return rates.branch_rate_rollup(*_inputs(spark, data_dir))


# ---------------------------------------------------------------------- reports


def branch_rate_change_drivers(spark, data_dir):
    return history.branch_rate_change_drivers(*_inputs(spark, data_dir), tables.employee_changes(spark, data_dir))


def branch_rate_forecast(spark, data_dir):
    return forecast.branch_rate_forecast(*_inputs(spark, data_dir))


def branch_rate_levels(spark, data_dir):
    return levels.branch_rate_levels(_batch(spark, data_dir))


def branch_rate_rank(spark, data_dir):
    return reports.branch_rate_rank(*_inputs(spark, data_dir))


def branch_rate_month_change(spark, data_dir):
    return reports.branch_rate_month_change(*_inputs(spark, data_dir))


def top_cost_branch_months(spark, data_dir):
    return reports.top_cost_branch_months(*_inputs(spark, data_dir))


def employee_rate_outliers(spark, data_dir):
    return reports.employee_rate_outliers(*_inputs(spark, data_dir))


def approx_employee_rate_quantiles(spark, data_dir):
    return reports.approx_employee_rate_quantiles(*_inputs(spark, data_dir))


def shift_length_histogram(spark, data_dir):
    return reports.shift_length_histogram(*_inputs(spark, data_dir))


def approx_shift_length_quantiles(spark, data_dir):
    return reports.approx_shift_length_quantiles(*_inputs(spark, data_dir))


def missing_clock_rate_by_branch(spark, data_dir):
    return reports.missing_clock_rate_by_branch(*_inputs(spark, data_dir))


def excluded_salary_share(spark, data_dir):
    return reports.excluded_salary_share(*_inputs(spark, data_dir))


def payroll_cost_by_branch(spark, data_dir):
    return reports.payroll_cost_by_branch(*_inputs(spark, data_dir))


def missing_rate_branch_months(spark, data_dir):
    return reports.missing_rate_branch_months(*_inputs(spark, data_dir))


def branch_active_employees(spark, data_dir):
    return reports.branch_active_employees(*_inputs(spark, data_dir))


def approx_branch_active_employees(spark, data_dir):
    return reports.approx_branch_active_employees(*_inputs(spark, data_dir))


def shifts_outside_employment(spark, data_dir):
    return reports.shifts_outside_employment(*_inputs(spark, data_dir))


def employees_without_shifts(spark, data_dir):
    return reports.employees_without_shifts(*_inputs(spark, data_dir))


def clocking_partners(spark, data_dir):
    return partners.clocking_partners(tables.timesheets(spark, data_dir))


def returned_employees(spark, data_dir):
    return returns.returned_employees(*_inputs(spark, data_dir))


def data_quality_summary(spark, data_dir):
    return reports.data_quality_summary(*_inputs(spark, data_dir))


def late_arrivals(spark, data_dir):
    return reports.late_arrivals(tables.timesheets(spark, data_dir))


def daily_load_volume(spark, data_dir):
    return reports.daily_load_volume(tables.timesheets(spark, data_dir))


# ------------------------------------------------------------------ export files


def timesheet_file_scan(spark, data_dir):
    return export_files.timesheet_file_scan(tables.timesheet_lines(spark, data_dir))


def employee_file_scan(spark, data_dir):
    return export_files.employee_file_scan(tables.employee_lines(spark, data_dir))


def file_header_check(spark, data_dir):
    return export_files.file_header_check(tables.timesheet_lines(spark, data_dir), tables.employee_lines(spark, data_dir))


def malformed_line_quarantine(spark, data_dir):
    location = fresh_dir(spark, "line-quarantine")
    employee_lines, timesheet_lines = tables.employee_lines(spark, data_dir), tables.timesheet_lines(spark, data_dir)
    jobs.write_quarantine(spark, export_files.malformed_line_quarantine(timesheet_lines, employee_lines), location)
    return spark.read.parquet(location)


def empty_input_check(spark, data_dir):
    roster, records = jobs.decode_exports(tables.employee_lines(spark, data_dir), tables.timesheet_lines(spark, data_dir))
    timesheets, employees = _inputs(spark, data_dir)
    return jobs.input_row_counts(
        {"employees": employees, "timesheets": timesheets, "employee_lines": roster, "timesheet_lines": records}
    )


# ----------------------------------------------------------- loads and comparisons


def overwrite_load(spark, data_dir):
    location = seed_published_copy(spark, data_dir, "overwrite-load")
    published.overwrite(spark, _batch(spark, data_dir), location)
    return published.read_table(spark, location)


def append_load(spark, data_dir):
    location = seed_published_copy(spark, data_dir, "append-load")
    published.append(spark, _batch(spark, data_dir), location)
    return published.read_table(spark, location)


def update_load(spark, data_dir):
    location = seed_published_copy(spark, data_dir, "update-load")
    published.update(spark, _batch(spark, data_dir), location)
    return published.read_table(spark, location)


def upsert_load(spark, data_dir):
    location = seed_published_copy(spark, data_dir, "upsert-load")
    published.upsert(spark, _batch(spark, data_dir), location)
    return published.read_table(spark, location)


def load_actions(spark, data_dir):
    return published.load_actions(_batch(spark, data_dir), tables.published_rates(spark, data_dir))


def stale_target_keys(spark, data_dir):
    return published.stale_keys(_batch(spark, data_dir), tables.published_rates(spark, data_dir))


def rate_changes_vs_published(spark, data_dir):
    return published.compare(_batch(spark, data_dir), tables.published_rates(spark, data_dir))


# ------------------------------------------------------------------------- jobs


def full_refresh_job(spark, data_dir):
    location = seed_published_copy(spark, data_dir, "full-refresh")
    timesheets, employees = _inputs(spark, data_dir)
    jobs.full_refresh(spark, employees, timesheets, location, f"{_run_schema('analytics')}.salary_per_hour")
    return published.read_table(spark, location)


def transfer_aware_rate_job(spark, data_dir):
    location = seed_published_copy(spark, data_dir, "transfer-aware-rates")
    timesheets, employees = _inputs(spark, data_dir)
    changes = tables.employee_changes(spark, data_dir)
    name = f"{_run_schema('analytics')}.salary_per_hour"
    jobs.full_refresh(spark, employees, timesheets, location, name, changes=changes)
    return published.read_table(spark, location)


def confidential_rates_job(spark, data_dir):
    return _written(spark, confidential.confidential_rates(*_inputs(spark, data_dir)), "confidential-rates")


def filled_hours_rate_job(spark, data_dir):
    return _written(spark, filled.filled_hours_rate(*_inputs(spark, data_dir)), "filled-hours-rates")


def payroll_audit_sample(spark, data_dir):
    timesheets, employees = _inputs(spark, data_dir)
    sample = _written(spark, audit.audit_sample(timesheets, employees), "audit-sample")
    _written(spark, audit.records_to_audit(timesheets, sample), "audit-records")
    return sample


def month_close_ledger_job(spark, data_dir):
    location = f"{fresh_dir(spark, 'month-close')}/ledger"
    ledger.book_corrections(spark, *_inputs(spark, data_dir), location)
    return ledger.read_ledger(spark, location)


def employee_history_job(spark, data_dir):
    folder = fresh_dir(spark, "employee-history")
    changes = tables.employee_changes(spark, data_dir)
    jobs.write_employee_history(changes, f"{folder}/periods", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/periods")


def staging_repair_job(spark, data_dir):
    folder = fresh_dir(spark, "staging-repair")
    timesheets, employees = _inputs(spark, data_dir)
    jobs.repair_staging(
        spark, employees, timesheets, f"{folder}/employees", f"{folder}/timesheets", f"{folder}/quarantine"
    )
    return tables.read_parquet_table(spark, f"{folder}/timesheets", schemas.TIMESHEETS)


def strict_full_refresh_job(spark, data_dir):
    location = seed_published_copy(spark, data_dir, "strict-full-refresh")
    timesheets, employees = _inputs(spark, data_dir)
    try:
        jobs.full_refresh(spark, employees, timesheets, location, strict=True)
    except jobs.MalformedInputError as refused:
        logging.getLogger(__name__).warning("%s", refused)
    return published.read_table(spark, location)


def upsert_job(spark, data_dir):
    location = seed_published_copy(spark, data_dir, "upsert-job")
    jobs.upsert_from_exports(
        spark,
        tables.employee_lines(spark, data_dir),
        tables.timesheet_lines(spark, data_dir),
        location,
        quarantine_location=f"{location}_quarantine",
    )
    return published.read_table(spark, location)


INCREMENTAL_CUTOFF = datetime.datetime(2021, 9, 1, tzinfo=datetime.timezone.utc)


def incremental_refresh_job(spark, data_dir):
    location = seed_published_copy(spark, data_dir, "incremental-refresh")
    timesheets, employees = _inputs(spark, data_dir)
    jobs.incremental_refresh(spark, employees, timesheets, location, INCREMENTAL_CUTOFF)
    return published.read_table(spark, location)


def staging_load_job(spark, data_dir):
    folder = fresh_dir(spark, "staging-load")
    employees_location = f"{folder}/staging/employees"
    timesheets_location = f"{folder}/staging/timesheets"
    timesheets, employees = _inputs(spark, data_dir)
    employees.write.parquet(employees_location)
    timesheets.write.parquet(timesheets_location)
    jobs.staging_load(
        spark,
        tables.employee_lines(spark, data_dir),
        tables.timesheet_lines(spark, data_dir),
        employees_location,
        timesheets_location,
        quarantine_location=f"{folder}/staging/quarantine",
        rates_location=f"{folder}/analytics/salary_per_hour",
        schema_names=(_run_schema("staging"), _run_schema("analytics")),
    )
    return tables.read_parquet_table(spark, timesheets_location, schemas.TIMESHEETS)
