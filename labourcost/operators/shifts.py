"""Clock-record validity, monthly hours and clock-record data-quality reports.

One invalid shift removes its employee's whole month.  Months are judged with
an aggregate (``max(invalid)``) computed in the same pass as the worked
seconds, so the clock records are scanned once and every large grouping is
partially aggregated on the map side before it is shuffled; a badge shared by
many people adds many rows but only a few employee-months.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labourcost.functions.clock import clock_is_blank
from labourcost.operators.joins import join_dimension
from labourcost.operators.typed import parse_clock_columns, usable_timesheets, with_clock_columns
from labourcost.schemas import EMPLOYEE_MONTH

TIMESHEET_COLUMNS = ["timesheet_id", "employee_id", "date", "checkin", "checkout", "loaded_at"]


def _reversed() -> F.Column:
    return F.col("checkin_s").isNotNull() & F.col("checkout_s").isNotNull() & (F.col("checkin_s") > F.col("checkout_s"))


def _missing() -> F.Column:
    return F.col("checkin_s").isNull() | F.col("checkout_s").isNull()


def invalid_shifts(timesheets: DataFrame) -> DataFrame:
    """Clock records with a missing or malformed time ('missing') or check-in after check-out ('reversed')."""
    typed = usable_timesheets(timesheets)
    return typed.filter("invalid").select(
        "timesheet_id",
        "employee_id",
        "date",
        "checkin",
        "checkout",
        F.when(_missing(), F.lit("missing")).otherwise(F.lit("reversed")).alias("reason"),
    )


def month_validity(typed: DataFrame) -> DataFrame:
    """Per employee-month: worked seconds, shifts and whether any shift is invalid."""
    return typed.groupBy(*EMPLOYEE_MONTH).agg(
        F.sum("seconds").alias("seconds"),
        F.count(F.lit(1)).alias("shifts"),
        F.max("invalid").alias("tainted"),
    )


def monthly_hours(timesheets: DataFrame) -> DataFrame:
    """Worked seconds and shifts of every employee-month without an invalid shift."""
    return (
        month_validity(usable_timesheets(timesheets))
        .filter(~F.col("tainted"))
        .select(*EMPLOYEE_MONTH, "seconds", "shifts")
    )


def tainted_months(typed: DataFrame) -> DataFrame:
    """Keys of the employee-months that contain an invalid shift; only invalid records are grouped."""
    return typed.filter("invalid").select(*EMPLOYEE_MONTH).distinct()


def untainted_shifts(timesheets: DataFrame) -> DataFrame:
    """Clock records of employee-months that contain no invalid shift.

    The tainted keys are a small aggregate; the anti-join against them is
    broadcast by adaptive execution when its measured size allows, and is
    otherwise a sort-merge anti-join whose skewed partitions AQE splits.
    """
    typed = usable_timesheets(timesheets)
    return typed.join(tainted_months(typed), EMPLOYEE_MONTH, "left_anti").select(
        "timesheet_id", "employee_id", "date", "year", "month", "seconds"
    )


def tainted_employee_months(timesheets: DataFrame) -> DataFrame:
    """Employee-months removed for an invalid shift, with their shifts by kind."""
    typed = usable_timesheets(timesheets)
    return (
        typed.groupBy(*EMPLOYEE_MONTH)
        .agg(
            F.count(F.lit(1)).alias("shifts"),
            F.count(F.when(_missing(), 1)).alias("missing"),
            F.count(F.when(_reversed(), 1)).alias("reversed"),
            F.coalesce(F.sum(F.when(~F.col("invalid"), F.col("seconds"))), F.lit(0)).cast("bigint").alias("valid_seconds"),
            F.max("invalid").alias("_tainted"),
        )
        .filter("_tainted")
        .drop("_tainted")
    )


def attendance_days(timesheets: DataFrame) -> DataFrame:
    """Days attended, shifts and seconds per valid employee-month.

    Two grouping passes: per employee-day, then per employee-month, which both
    counts distinct days and drops tainted months without joining back.
    """
    typed = usable_timesheets(timesheets)
    per_day = typed.groupBy(*EMPLOYEE_MONTH, "date").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.sum("seconds").alias("seconds"),
        F.max("invalid").alias("tainted"),
    )
    return (
        per_day.groupBy(*EMPLOYEE_MONTH)
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("shifts").alias("shifts"),
            F.sum("seconds").alias("seconds"),
            F.max("tainted").alias("tainted"),
        )
        .filter(~F.col("tainted"))
        .select(*EMPLOYEE_MONTH, "days", "shifts", F.col("seconds").cast("bigint"))
    )


def timesheet_quarantine(timesheets: DataFrame) -> DataFrame:
    """Clock records that cannot count toward hours, with the first reason that applies."""
    typed = with_clock_columns(timesheets)
    blank_in, blank_out = clock_is_blank(F.col("checkin")), clock_is_blank(F.col("checkout"))
    reason = (
        F.when(F.col("employee_id").isNull(), F.lit("no_employee"))
        .when(F.col("date").isNull(), F.lit("no_date"))
        .when(~blank_in & F.col("checkin_s").isNull(), F.lit("malformed_checkin"))
        .when(~blank_out & F.col("checkout_s").isNull(), F.lit("malformed_checkout"))
        .when(blank_in, F.lit("missing_checkin"))
        .when(blank_out, F.lit("missing_checkout"))
        .when(F.col("checkin_s") > F.col("checkout_s"), F.lit("reversed"))
    )
    return typed.select(*TIMESHEET_COLUMNS, reason.alias("reason")).filter(F.col("reason").isNotNull())


def malformed_clock_times(timesheets: DataFrame) -> DataFrame:
    """Each clock time that strict parsing rejects: present after removing quotes, yet not a valid time."""
    sides = F.array(
        *[F.struct(F.lit(c).alias("side"), F.col(c).alias("value")) for c in ("checkin", "checkout")]
    )
    unpivoted = timesheets.select("timesheet_id", "employee_id", "date", F.inline(sides))
    parsed = parse_clock_columns(unpivoted, {"value": "_value_s"})
    return parsed.filter(~clock_is_blank(F.col("value")) & F.col("_value_s").isNull()).drop("_value_s")


def duplicate_timesheet_rows(timesheets: DataFrame) -> DataFrame:
    """Groups of clock records identical in all six columns (NULL equal to NULL), two or more rows each."""
    return (
        timesheets.groupBy(*TIMESHEET_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def conflicting_timesheet_ids(timesheets: DataFrame) -> DataFrame:
    """Record ids loaded in more than one version.

    Rows are first grouped by their full content (the versions), then by id;
    both passes aggregate partially, so no id's rows are gathered in one place.
    """
    versions = timesheets.groupBy(*TIMESHEET_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("timesheet_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min("checkout").alias("_min_out"),
        F.max("checkout").alias("_max_out"),
        F.count("checkout").alias("_n_out"),
    )
    changed = (F.col("_min_out") != F.col("_max_out")) | (
        (F.col("_n_out") > 0) & (F.col("_n_out") < F.col("versions"))
    )
    return per_id.filter(F.col("versions") > 1).select(
        "timesheet_id",
        F.col("rows").cast("bigint"),
        "versions",
        "first_loaded_at",
        "last_loaded_at",
        F.coalesce(changed, F.lit(False)).alias("checkout_changed"),
    )


def unknown_employee_shifts(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Employee ids that clock but appear on no roster row at all.

    Clock records are reduced to one row per employee before the anti-join,
    so the join sees ids, not records.
    """
    per_employee = (
        timesheets.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    roster_ids = employees.select(F.col("employe_id").alias("employee_id")).filter(
        F.col("employee_id").isNotNull()
    ).distinct()
    return join_dimension(per_employee, roster_ids, "employee_id", "left_anti")


def overlapping_shifts(timesheets: DataFrame) -> DataFrame:
    """Employee-days whose valid shifts overlap for a positive length.

    Instead of pairing shifts, each day is turned into a histogram of start
    and end seconds: at most 86,401 event points per employee-day however many
    shifts it has, built with partial aggregation.  A point has only its time,
    ``s`` starts and ``e`` ends, as every shift puts two of them into memory.
    The rest follows from the number of shifts ``open`` after each point in time order:

        overlapping pairs = sum(s * (open - s) + s * (s - 1) / 2)

    counts, for every shift, those open when it starts (ties once); ``at * (e - s)``
    adds up to all lengths, and the union of the intervals begins and ends where
    shifts start and stop being open.  Zero-length shifts never overlap: they only
    add to the shift count, in a point without a time.  The clock records are
    scanned once.
    """
    typed = usable_timesheets(timesheets).filter(~F.col("invalid"))
    day = ["employee_id", "date"]

    def event(at, starts, ends):
        return F.struct(at.alias("at"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))

    events = typed.select(
        *day,
        F.inline(
            F.when(F.col("seconds") > 0, F.array(event(F.col("checkin_s"), 1, 0), event(F.col("checkout_s"), 0, 1)))
            .otherwise(F.array(event(F.lit(None).cast("int"), 1, 1)))
        ),
    )
    points = events.groupBy(*day, "at").agg(F.sum("starts").alias("s"), F.sum("ends").alias("e"))
    so_far = Window.partitionBy(*day).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = points.withColumn("open", F.sum(F.col("s") - F.col("e")).over(so_far))
    pairs = F.when(F.col("at").isNotNull(), F.expr("s * (open - s) + s * (s - 1) div 2"))
    opened = (F.col("open") > 0).cast("int") - (F.col("open") - F.col("s") + F.col("e") > 0).cast("int")
    per_day = points.groupBy(*day).agg(
        F.sum("s").alias("shifts"),
        F.sum(pairs).alias("overlaps"),
        F.sum(F.col("at") * (F.col("e") - F.col("s"))).alias("total_seconds"),
        F.sum(-F.col("at") * opened).cast("bigint").alias("covered_seconds"),
    )
    return per_day.filter(F.col("overlaps") > 0).select(*day, "shifts", "overlaps", "total_seconds", "covered_seconds")
