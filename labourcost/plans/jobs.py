"""Payroll jobs.

Every job checks its inputs before it writes anything: an empty input, or in
strict mode a malformed clock time or roster date, stops the job and leaves
the published table as it was.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourcost.operators.history import employee_history, transfer_aware_months, unusable_changes
from labourcost.operators.rates import branch_hourly_rate, rates_from_months
from labourcost.operators.repair import latest_versions, undecided_records
from labourcost.operators.roster import malformed_roster_dates
from labourcost.operators.shifts import malformed_clock_times
from labourcost.session import fresh_dir
from labourcost.sinks import published
from labourcost.sources import export_files
from labourcost.schemas import EMPLOYEES, TIMESHEETS


class EmptyInputError(RuntimeError):
    """An input of the payroll computation holds no data rows."""


class MalformedInputError(RuntimeError):
    """Strict mode found clock times or roster dates it cannot parse."""


def require_rows(df: DataFrame, name: str) -> None:
    """Raise :class:`EmptyInputError` when ``df`` has no rows (reads at most one row)."""
    if df.isEmpty():
        raise EmptyInputError(f"input '{name}' has no data rows; nothing was written")


def input_row_counts(inputs: dict[str, DataFrame]) -> DataFrame:
    """One row per named input with its row count and whether it is empty.

    The counts are computed in a single job over the union of the inputs.
    """
    parts = [df.select(F.lit(name).alias("input")) for name, df in inputs.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("input").agg(F.count(F.lit(1)).alias("rows"))
    spark = union.sparkSession
    names = spark.createDataFrame([(n,) for n in inputs], "input string")
    joined = names.join(counts, "input", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return joined.select("input", rows.alias("rows"), (rows == 0).alias("empty"))


def check_strict(timesheets: DataFrame, employees: DataFrame, examples: int = 5) -> None:
    """Raise :class:`MalformedInputError` naming offending rows when any time or date is malformed."""
    bad_times = malformed_clock_times(timesheets).limit(examples).collect()
    bad_dates = malformed_roster_dates(employees).limit(examples).collect()
    if bad_times or bad_dates:
        lines = [f"timesheet_id={r.timesheet_id} {r.side}={r.value!r}" for r in bad_times]
        lines += [f"employe_id={r.employe_id} {r.side}={r.value!r}" for r in bad_dates]
        raise MalformedInputError("strict mode rejects malformed values; nothing was written:\n  " + "\n  ".join(lines))


def full_refresh(
    spark: SparkSession,
    employees: DataFrame,
    timesheets: DataFrame,
    location: str,
    table_name: str | None = None,
    strict: bool = False,
    changes: DataFrame | None = None,
) -> None:
    """Recompute every branch-month and replace the published table with the result.

    Keys that are no longer produced disappear, and repeated keys collapse to
    the one computed row.  Rerunning on the same inputs gives the same table.
    With ``changes``, the log of branch and salary changes, every employee-month
    counts with the branch and salary of its time instead of the roster's.
    """
    require_rows(employees, "employees")
    require_rows(timesheets, "timesheets")
    if strict:
        check_strict(timesheets, employees)
    published.ensure_table(spark, location, table_name)
    if changes is None:
        batch = branch_hourly_rate(timesheets, employees)
    else:
        batch = rates_from_months(transfer_aware_months(timesheets, employees, changes))
    published.overwrite(spark, batch, location)


def write_employee_history(changes: DataFrame, location: str, quarantine_location: str) -> None:
    """Write the periods of unchanged branch and salary, and the log entries that give none, to new folders."""
    unusable_changes(changes).write.parquet(quarantine_location)
    employee_history(changes).write.parquet(location)


def repair_staging(
    spark: SparkSession,
    employees: DataFrame,
    timesheets: DataFrame,
    employees_location: str,
    timesheets_location: str,
    quarantine_location: str,
) -> None:
    """Write staging tables without the traces of repeated loads to new folders.

    Each clock record stays once, as last loaded.  Where rows of its last load
    differ, nothing tells which is right: they all go to the quarantine.  So do
    all rows without a ``timesheet_id``, as nothing tells which of them belong
    together.  Roster rows that are equal in every column stay once.  A repaired
    table is left as it is by another repair.
    """
    work = fresh_dir(spark, "record-versions")
    named = timesheets.where("timesheet_id is not null")
    latest_versions(named).write.parquet(work)
    versions = spark.read.parquet(work)
    unnamed = timesheets.where("timesheet_id is null")
    undecided_records(named, versions).union(unnamed).write.parquet(quarantine_location)
    versions.where("decided").select(*[f.name for f in TIMESHEETS.fields]).write.parquet(timesheets_location)
    employees.distinct().write.parquet(employees_location)


def _as_staged(employee_rows: DataFrame, clock_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded export rows shaped as the staged tables; clock records carry no load time."""
    return employee_rows.select(*[f.name for f in EMPLOYEES.fields]), clock_records.select(
        "timesheet_id", "employee_id", "date", "checkin", "checkout", F.lit(None).cast("timestamp").alias("loaded_at")
    )


def decode_exports(employee_lines: DataFrame, timesheet_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roster rows and clock records decoded from export lines, shaped as the staged tables.

    Decoded clock records carry no load time; ``loaded_at`` is NULL.
    """
    return _as_staged(export_files.employee_file_scan(employee_lines), export_files.timesheet_file_scan(timesheet_lines))


def decode_once(
    spark: SparkSession, employee_lines: DataFrame, timesheet_lines: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """As :func:`decode_exports`, and the malformed lines, all from one decoding kept in the work folder."""
    folder = fresh_dir(spark, "classified-lines")
    classified = {
        "employees": export_files.classify_employee_lines(employee_lines),
        "timesheets": export_files.classify_timesheet_lines(timesheet_lines),
    }
    for name, lines in classified.items():
        text = F.when(F.col("kind") == "malformed", F.col("line"))
        lines.withColumn("line", text).write.parquet(f"{folder}/{name}")
    employees, timesheets = (spark.read.parquet(f"{folder}/{name}") for name in classified)
    malformed = export_files.malformed_lines(timesheets.unionByName(employees))
    return *_as_staged(export_files.employee_records(employees), export_files.timesheet_records(timesheets)), malformed


def write_quarantine(spark: SparkSession, malformed: DataFrame, location: str) -> None:
    """Append malformed lines, with their reason, that the quarantine at ``location`` does not hold yet."""
    malformed.limit(0).write.mode("append").parquet(location)
    held = spark.read.schema(malformed.schema).parquet(location)
    malformed.join(held, ["file", "line_no", "line"], "left_anti").select(*malformed.columns).write.mode("append").parquet(location)


def upsert_from_exports(
    spark: SparkSession,
    employee_lines: DataFrame,
    timesheet_lines: DataFrame,
    location: str,
    quarantine_location: str | None = None,
) -> None:
    """Decode the export files, compute rates and merge them into the published table.

    Malformed lines take no part and are written to the quarantine dataset.
    Late records form their own months, which replace published values for
    their keys; nothing is deleted.
    """
    roster, records, malformed = decode_once(spark, employee_lines, timesheet_lines)
    require_rows(roster, "employee_lines")
    require_rows(records, "timesheet_lines")
    published.ensure_table(spark, location)
    if quarantine_location:
        write_quarantine(spark, malformed, quarantine_location)
    published.upsert(spark, branch_hourly_rate(records, roster), location)


def touched_months(timesheets: DataFrame, since: datetime.datetime) -> DataFrame:
    """Work months of the clock records loaded at or after ``since`` (naive means UTC).

    The cutoff is compared with the column itself, so the predicate reaches
    the Parquet scan and skips row groups loaded before it.
    """
    if since.tzinfo is None:
        since = since.replace(tzinfo=datetime.timezone.utc)
    recent = timesheets.filter((F.col("loaded_at") >= F.lit(since)) & F.col("date").isNotNull())
    return recent.select(F.year("date").alias("year"), F.month("date").alias("month")).distinct()


def records_of_months(timesheets: DataFrame, months: DataFrame) -> DataFrame | None:
    """All clock records of the given work months, or None when there are none.

    The months are collected (at most one row per calendar month, so a few
    hundred at most) and become literal filters: a range on the work date,
    which the Parquet scan uses to skip row groups, and an exact month list.
    """
    found = sorted((r.year, r.month) for r in months.collect())
    if not found:
        return None
    start, last = (F.make_date(F.lit(year), F.lit(month), F.lit(1)) for year, month in (found[0], found[-1]))
    in_range = timesheets.filter((F.col("date") >= start) & (F.col("date") < F.add_months(last, 1)))
    return in_range.filter((F.year("date") * 12 + F.month("date")).isin([12 * year + month for year, month in found]))


def incremental_refresh(
    spark: SparkSession,
    employees: DataFrame,
    timesheets: DataFrame,
    location: str,
    since: datetime.datetime,
) -> None:
    """Recompute the months touched by clock records loaded since ``since`` and merge them.

    Each touched month is recomputed from every clock record of that month,
    not only the new ones, because one late invalid shift can withdraw a
    whole employee-month; records of other months are not read beyond the
    Parquet row groups the date range cannot skip.
    """
    require_rows(employees, "employees")
    require_rows(timesheets, "timesheets")
    published.ensure_table(spark, location)
    records = records_of_months(timesheets, touched_months(timesheets, since))
    if records is None:
        return
    published.upsert(spark, branch_hourly_rate(records, employees), location)


def staging_load(
    spark: SparkSession,
    employee_lines: DataFrame,
    timesheet_lines: DataFrame,
    employees_location: str,
    timesheets_location: str,
    quarantine_location: str,
    rates_location: str | None = None,
    schema_names: tuple[str, str] | None = None,
) -> None:
    """Append decoded export records to the staging roster and clock-record tables.

    Nothing is deduplicated: loading the same files twice adds their records
    twice.  Appended clock records get the load time as ``loaded_at``.
    Malformed lines go to the quarantine dataset.  With ``schema_names``
    (staging, output) the schemas and catalog tables are created when absent.
    """
    roster, records, malformed = decode_once(spark, employee_lines, timesheet_lines)
    require_rows(roster, "employee_lines")
    require_rows(records, "timesheet_lines")
    records = records.withColumn("loaded_at", F.current_timestamp())
    if schema_names:
        staging, output = schema_names
        published.name_table(spark, employees_location, f"{staging}.employees", EMPLOYEES)
        published.name_table(spark, timesheets_location, f"{staging}.timesheets", TIMESHEETS)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {output}")
        if rates_location:
            published.ensure_table(spark, rates_location, f"{output}.salary_per_hour")
    write_quarantine(spark, malformed, quarantine_location)
    roster.write.mode("append").parquet(employees_location)
    records.write.mode("append").parquet(timesheets_location)
