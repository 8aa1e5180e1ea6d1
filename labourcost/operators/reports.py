"""Reports built on the rate chain and on the raw clock records.

Row-level clock records are reduced to one row per employee (or
employee-month) before they meet the roster wherever the report allows it, so
joins see aggregates rather than records and a badge shared by many people
cannot overload a single join task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labourcost.functions.calendar import month_start
from labourcost.functions.clock import clock_is_blank
from labourcost.functions.rates import exact_hourly_rate
from labourcost.operators.rates import boundary_month, branch_hourly_rate, employee_month_rate, full_employee_months, totals
from labourcost.operators.joins import join_dimension
from labourcost.operators.roster import clean_roster
from labourcost.operators.typed import usable_timesheets, with_clock_columns
from labourcost.schemas import EMPLOYEE_MONTH, RATE_KEYS

_DAY_MICROS = 86_400_000_000


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = F.call_function("div", micros - F.pmod(micros, F.lit(_DAY_MICROS)), F.lit(_DAY_MICROS))
    return F.date_from_unix_date(days.cast("int"))


# ---------------------------------------------------------------- rate views


def branch_rate_rank(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Rank of each branch's rate within its month; equal rates share a rank, NULL rates come last.

    The window is partitioned by month, and a month holds one row per branch.
    """
    rates = branch_hourly_rate(timesheets, employees)
    by_month = Window.partitionBy("year", "month").orderBy(F.col("salary_per_hour").desc_nulls_last())
    return rates.withColumn("rank", F.rank().over(by_month))


def branch_rate_month_change(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Each branch-month's rate beside the same branch's rate in the calendar month before."""
    rates = branch_hourly_rate(timesheets, employees)
    prev_month = F.add_months(month_start(F.col("year"), F.col("month")), 1)
    previous = rates.select(
        F.year(prev_month).alias("_year"),
        F.month(prev_month).alias("_month"),
        F.col("branch_id").alias("_branch_id"),
        F.col("salary_per_hour").alias("prev_rate"),
    )
    joined = rates.join(
        previous,
        (rates["year"] == previous["_year"])
        & (rates["month"] == previous["_month"])
        & rates["branch_id"].eqNullSafe(previous["_branch_id"]),
        "left",
    )
    return joined.select(
        *RATE_KEYS,
        "salary_per_hour",
        "prev_rate",
        (F.col("salary_per_hour") - F.col("prev_rate")).cast("decimal(19,4)").alias("change"),
    )


def top_cost_branch_months(timesheets: DataFrame, employees: DataFrame, top: int = 10) -> DataFrame:
    """Branch-months whose rate ranks within the top ``top`` over the whole history, ties kept.

    The threshold is the ``top``-th highest rate, found by a distributed
    top-k; only rows at or above it are ranked, so the final un-partitioned
    window sees ``top`` rows plus ties, never the whole history.
    """
    rates = branch_hourly_rate(timesheets, employees).filter(F.col("salary_per_hour").isNotNull())
    threshold = (
        rates.select("salary_per_hour").orderBy(F.col("salary_per_hour").desc()).limit(top).agg(F.min("salary_per_hour"))
    )
    leaders = rates.filter(F.col("salary_per_hour") >= threshold.scalar())
    return leaders.withColumn("rank", F.rank().over(Window.orderBy(F.col("salary_per_hour").desc())))


def employee_rate_outliers(timesheets: DataFrame, employees: DataFrame, factor: float = 3.0) -> DataFrame:
    """Kept employee-months whose own rate is at least ``factor`` times, or at most
    1/``factor`` of, the rate of their branch-month.

    Branch-month totals are aggregated from the same employee-months (Spark
    reuses the shared shuffle) and joined back; adaptive execution broadcasts
    them when they turn out small and splits large branches otherwise;
    rows without a rate on either side are left out.  ``ratio`` is the
    employee's rate divided by the branch-month's, as a double.
    """
    months = full_employee_months(timesheets, employees)
    per_branch = totals(months, RATE_KEYS).select(
        *[F.col(k).alias(f"_b_{k}") for k in RATE_KEYS],
        exact_hourly_rate(F.col("salary_total"), F.col("seconds")).alias("branch_rate"),
    )
    on = (
        (F.col("year") == F.col("_b_year"))
        & (F.col("month") == F.col("_b_month"))
        & F.col("branch_id").eqNullSafe(F.col("_b_branch_id"))
    )
    joined = months.join(per_branch, on)
    rate = exact_hourly_rate(F.col("salary"), F.col("seconds"))
    ratio = F.col("salary_per_hour").cast("double") / F.col("branch_rate").cast("double")
    rated = joined.select(
        *EMPLOYEE_MONTH, "branch_id", "salary", "seconds", rate.alias("salary_per_hour"), "branch_rate"
    ).filter(F.col("salary_per_hour").isNotNull() & (F.col("branch_rate") > 0))
    return rated.withColumn("ratio", ratio).filter(
        (F.col("ratio") >= F.lit(factor)) | (F.col("ratio") <= F.lit(1.0 / factor))
    )


def approx_employee_rate_quantiles(timesheets: DataFrame, employees: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the individual rates in each month.

    ``percentile_approx`` keeps a mergeable quantile sketch per month whose
    rank error is at most 1/accuracy of the month's rows.
    """
    rates = employee_month_rate(timesheets, employees).filter(F.col("salary_per_hour").isNotNull())
    return rates.groupBy("year", "month").agg(
        F.percentile_approx("salary_per_hour", [0.5, 0.9], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("employee_months"),
    ).select(
        "year",
        "month",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        "employee_months",
    )


# ------------------------------------------------------- roster-joined reports


def _roster_shifts(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Typed clock records of clean-roster employees, with the roster columns attached."""
    return join_dimension(usable_timesheets(timesheets), clean_roster(employees), "employee_id")


def shift_length_histogram(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Valid shifts per branch and whole-hour length bucket (12 = twelve hours or more).

    Shifts are counted per employee and bucket first; only those counts meet
    the roster.
    """
    typed = usable_timesheets(timesheets).filter(~F.col("invalid"))
    bucket = F.least(F.floor(F.col("seconds") / 3600), F.lit(12)).cast("int")
    per_employee = typed.groupBy("employee_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    joined = join_dimension(per_employee, clean_roster(employees).select("employee_id", "branch_id"), "employee_id")
    return joined.groupBy("branch_id", "bucket").agg(F.sum("n").cast("bigint").alias("shifts"))


def approx_shift_length_quantiles(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of valid shift length per branch, to the second.

    Records are counted by employee and length before they meet the roster, and
    quantiles are read from the counts: at most 86,400 lengths per branch.
    """
    valid = usable_timesheets(timesheets).filter(~F.col("invalid"))
    counts = valid.groupBy("employee_id", "seconds").agg(F.count(F.lit(1)).alias("n"))
    joined = join_dimension(counts, clean_roster(employees).select("employee_id", "branch_id"), "employee_id")
    lengths = joined.groupBy("branch_id", "seconds").agg(F.sum("n").alias("n"))
    branch = Window.partitionBy("branch_id")
    ranked = lengths.select(
        "*", F.sum("n").over(branch.orderBy("seconds")).alias("upto"), F.sum("n").over(branch).alias("shifts")
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    reached = [
        F.min(F.when(F.col("upto") >= F.ceil(F.col("shifts") * F.lit(q)), F.col("seconds"))).alias(name)
        for name, q in quantiles.items()
    ]
    return ranked.groupBy("branch_id").agg(*reached, F.max("shifts").alias("shifts"))


def missing_clock_rate_by_branch(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Share of each branch's clock records with a missing, malformed or reversed time."""
    typed = usable_timesheets(timesheets)
    per_employee = typed.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("checkin_s").isNull(), 1)).alias("missing_checkin"),
        F.count(F.when(F.col("checkout_s").isNull(), 1)).alias("missing_checkout"),
        F.count(F.when(F.col("checkin_s") > F.col("checkout_s"), 1)).alias("reversed"),
        F.count(F.when(F.col("invalid"), 1)).alias("bad"),
    )
    joined = join_dimension(per_employee, clean_roster(employees).select("employee_id", "branch_id"), "employee_id")
    counts = ["rows", "missing_checkin", "missing_checkout", "reversed", "bad"]
    per_branch = joined.groupBy("branch_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
    return per_branch.select(
        "branch_id",
        "rows",
        "missing_checkin",
        "missing_checkout",
        "reversed",
        (F.col("bad").cast("double") / F.col("rows").cast("double")).alias("bad_share"),
    )


def _present_employee_months(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Clean-roster employee-months with at least one clock record, valid or not.

    Carries the roster columns, whether the month has an invalid shift, and
    whether it is the employee's join or resign month.
    """
    typed = usable_timesheets(timesheets)
    months = typed.groupBy(*EMPLOYEE_MONTH).agg(F.max("invalid").alias("tainted"))
    joined = join_dimension(months, clean_roster(employees), "employee_id")
    return joined.withColumn(
        "boundary",
        boundary_month(month_start(F.col("year"), F.col("month")), F.col("join_month"), F.col("resign_month")),
    )


def excluded_salary_share(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Per branch-month, the salary present in the clock records and the share the cleaning rules remove."""
    months = _present_employee_months(timesheets, employees)
    counted = ~F.col("tainted") & ~F.col("boundary")
    grouped = months.groupBy(*RATE_KEYS).agg(
        F.sum("salary").cast("decimal(28,2)").alias("salary_present"),
        F.sum(F.when(counted, F.col("salary"))).cast("decimal(28,2)").alias("salary_counted"),
    )
    present = F.col("salary_present").cast("double")
    share = F.lit(1.0) - F.coalesce(F.col("salary_counted").cast("double"), F.lit(0.0)) / present
    return grouped.select(
        *RATE_KEYS,
        "salary_present",
        "salary_counted",
        F.when(F.col("salary_present").isNotNull() & (F.col("salary_present") != 0), share).alias("excluded_share"),
    )


def _month_number(date: str) -> F.Column:
    return F.year(date) * 12 + F.month(date)


def _payroll(employees: DataFrame, months: list[int]) -> DataFrame:
    """Employees and salaries on each branch's payroll in each of the given months (12 * year + month, sorted).

    Joining and leaving are counted in the first listed month they show in; a
    running sum over a branch's months then gives who is there.  One window group
    holds one row per listed month.
    """
    listed = F.array(*[F.lit(m) for m in months])
    staff = clean_roster(employees).select(
        "branch_id",
        "salary",
        F.coalesce(_month_number("join_month"), F.lit(months[0])).alias("start"),
        F.coalesce(_month_number("resign_month"), F.lit(months[-1])).alias("stop"),
    )
    staff = staff.filter("start <= stop")
    joins = F.array_min(F.filter(listed, lambda m: m >= F.col("start")))
    leaves = F.array_min(F.filter(listed, lambda m: m > F.col("stop")))
    one, salary = F.lit(1).alias("people"), F.col("salary").cast("decimal(28,2)").alias("pay")
    known = F.col("salary").isNotNull().cast("int").alias("paid")
    changes = staff.select("branch_id", joins.alias("m"), one, known, salary)
    changes = changes.union(staff.select("branch_id", leaves.alias("m"), -one, -known, -salary)).filter("m IS NOT NULL")
    blank = staff.select("branch_id").distinct().select(
        "branch_id", F.explode(listed).alias("m"), F.lit(0), F.lit(0), F.lit(0).cast("decimal(28,2)")
    )
    sums = changes.union(blank).groupBy("branch_id", "m").agg(*[F.sum(c).alias(c) for c in ("people", "paid", "pay")])
    so_far = Window.partitionBy("branch_id").orderBy("m")
    there = sums.select("branch_id", "m", *[F.sum(c).over(so_far).alias(c) for c in ("people", "paid", "pay")])
    return there.filter("people > 0").select(
        F.floor((F.col("m") - 1) / 12).cast("int").alias("year"),
        ((F.col("m") - 1) % 12 + 1).cast("int").alias("month"),
        "branch_id",
        F.col("people").alias("payroll_employees"),
        F.when(F.col("paid") > 0, F.col("pay")).cast("decimal(28,2)").alias("payroll_salary"),
    )


def payroll_cost_by_branch(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Per branch-month, the salary of everyone employed that month beside the salary the clocks show.

    Only months that occur in the clock records are listed, so a mistyped date
    adds one month and not all those up to it.  A clean-roster employee is on the
    payroll from the join month to the resign month, both included.  A missing
    join date means employed since the first month of the clock records, a
    missing resign date until the last; a join month after the resign month gives
    no payroll months.

    ``payroll_*`` count the employees on the payroll and their salaries,
    ``clocked_*`` the employees with a clock record that month (valid or not,
    inside their employment or not), and ``rate_salary`` the part of that
    salary the rate counts (untainted, not a join or resign month).
    """
    dated = timesheets.filter(F.col("date").isNotNull())
    months = sorted(r[0] for r in dated.select(_month_number("date")).distinct().collect())
    sums = ["payroll_employees", "payroll_salary", "clocked_employees", "clocked_salary", "rate_salary"]
    none_salary = F.lit(None).cast("decimal(28,2)")
    parts = _present_employee_months(timesheets, employees).select(
        *RATE_KEYS,
        F.lit(0).alias("payroll_employees"),
        none_salary.alias("payroll_salary"),
        F.lit(1).alias("clocked_employees"),
        F.col("salary").alias("clocked_salary"),
        F.when(~F.col("tainted") & ~F.col("boundary"), F.col("salary")).alias("rate_salary"),
    )
    if months:
        payroll = _payroll(employees, months).select(
            "*", F.lit(0).alias("clocked_employees"), none_salary.alias("clocked_salary"), none_salary.alias("rate_salary")
        )
        parts = payroll.unionByName(parts)
    grouped = parts.groupBy(*RATE_KEYS).agg(*[F.sum(c).alias(c) for c in sums])
    return grouped.select(
        *RATE_KEYS,
        F.col("payroll_employees").cast("bigint"),
        F.col("payroll_salary").cast("decimal(28,2)"),
        F.col("clocked_employees").cast("bigint"),
        F.col("clocked_salary").cast("decimal(28,2)"),
        F.col("rate_salary").cast("decimal(28,2)"),
    )


def missing_rate_branch_months(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Branch-months whose employees clocked but for which no rate is produced, and why.

    A branch-month has a rate exactly when one of its employee-months is
    untainted and not a boundary month, so no join with the rate is needed.
    """
    months = _present_employee_months(timesheets, employees)
    counted = ~F.col("tainted") & ~F.col("boundary")
    grouped = months.groupBy(*RATE_KEYS).agg(
        F.count(F.lit(1)).alias("employee_months"),
        F.count(F.when(F.col("tainted"), 1)).alias("tainted"),
        F.count(F.when(~F.col("tainted") & F.col("boundary"), 1)).alias("boundary"),
        F.count(F.when(counted, 1)).alias("_counted"),
    )
    return grouped.filter(F.col("_counted") == 0).drop("_counted")


def branch_active_employees(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Exact count of clean-roster employees who clocked in each branch-month, and their records."""
    per_month = timesheets.filter(F.col("employee_id").isNotNull() & F.col("date").isNotNull()).groupBy(
        "employee_id", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.count(F.lit(1)).alias("rows"))
    joined = join_dimension(per_month, clean_roster(employees).select("employee_id", "branch_id"), "employee_id")
    return joined.groupBy(*RATE_KEYS).agg(
        F.count(F.lit(1)).alias("employees"), F.sum("rows").cast("bigint").alias("rows")
    )


def approx_branch_active_employees(timesheets: DataFrame, employees: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct clocking employees per branch-month, from mergeable HLL sketches.

    Each branch-month keeps one HyperLogLog sketch (2^14 registers, about 0.8%
    standard error); small groups stay in the sketch's exact list mode.  The
    per-month sketches can be unioned for coarser dashboards without
    rescanning the clock records.
    """
    rows = timesheets.filter(F.col("employee_id").isNotNull() & F.col("date").isNotNull()).select(
        "employee_id", F.year("date").alias("year"), F.month("date").alias("month")
    )
    rows = rows.groupBy(*EMPLOYEE_MONTH).agg(F.count(F.lit(1)).alias("n"))
    joined = join_dimension(rows, clean_roster(employees).select("employee_id", "branch_id"), "employee_id")
    return joined.groupBy(*RATE_KEYS).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", lg_config_k)).alias("employees"),
        F.sum("n").alias("rows"),
    )


def shifts_outside_employment(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Clock records dated before the join month or after the resign month."""
    shifts = _roster_shifts(timesheets, employees)
    this_month = F.trunc(F.col("date"), "month")
    side = F.when(this_month < F.col("join_month"), F.lit("before_join")).when(
        this_month > F.col("resign_month"), F.lit("after_resign")
    )
    return shifts.select("timesheet_id", "employee_id", "date", "join_month", "resign_month", side.alias("side")).filter(
        F.col("side").isNotNull()
    )


def employees_without_shifts(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Clean-roster employees with no clock record at all."""
    clocking = timesheets.filter(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    return clean_roster(employees).join(clocking, "employee_id", "left_anti")


# ------------------------------------------------------ clock-record monitoring


def data_quality_summary(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Clock-record defects per work month.

    Rows are first grouped by their full content, which gives the exact
    duplicate count; every other measure is a weighted sum over those distinct
    rows.  The unknown-employee test then joins one row per employee and month
    with the roster ids.
    """
    columns = ["timesheet_id", "employee_id", "date", "checkin", "checkout", "loaded_at"]
    distinct_rows = timesheets.filter(F.col("date").isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    typed = distinct_rows.withColumns({"year": F.year("date"), "month": F.month("date")})
    typed = with_clock_columns(typed)
    n = F.col("n")

    def weighted(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, n).otherwise(0))

    both_valid = F.col("checkin_s").isNotNull() & F.col("checkout_s").isNotNull()
    per_employee = typed.groupBy("year", "month", "employee_id").agg(
        F.sum(n).alias("rows"),
        weighted(clock_is_blank(F.col("checkin")) | clock_is_blank(F.col("checkout"))).alias("missing_time"),
        weighted(
            (~clock_is_blank(F.col("checkin")) & F.col("checkin_s").isNull())
            | (~clock_is_blank(F.col("checkout")) & F.col("checkout_s").isNull())
        ).alias("malformed_time"),
        weighted(both_valid & (F.col("checkin_s") > F.col("checkout_s"))).alias("reversed"),
        weighted(both_valid & (F.col("checkin_s") == F.col("checkout_s"))).alias("zero_length"),
        F.sum(n - 1).alias("duplicates"),
    )
    roster_ids = (
        employees.filter(F.col("employe_id").isNotNull())
        .select(F.col("employe_id").alias("employee_id"))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    flagged = join_dimension(per_employee, roster_ids, "employee_id", "left")
    measures = ["rows", "missing_time", "malformed_time", "reversed", "zero_length", "duplicates"]
    summary = flagged.groupBy("year", "month").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("employee_id").isNull(), F.col("rows")).otherwise(0)).alias("null_employee"),
        F.sum(
            F.when(F.col("employee_id").isNotNull() & F.col("known").isNull(), F.col("rows")).otherwise(0)
        ).alias("unknown_employee"),
        *[F.sum(c).alias(c) for c in measures[1:]],
    )
    ordered = ["rows", "null_employee", "unknown_employee", *measures[1:]]
    return summary.select("year", "month", *[F.col(c).cast("bigint").alias(c) for c in ordered])


def late_arrivals(timesheets: DataFrame, grace_days: int = 7) -> DataFrame:
    """Clock records per work month that reached staging after the month was likely published.

    A record is late when it was loaded at or after midnight UTC of the first
    day of the following month plus ``grace_days``.
    """
    rows = with_clock_columns(timesheets.filter(F.col("date").isNotNull()))
    deadline_day = F.unix_date(F.add_months(F.trunc(F.col("date"), "month"), 1)) + F.lit(grace_days)
    late = F.unix_micros(F.col("loaded_at")) >= deadline_day.cast("bigint") * F.lit(_DAY_MICROS)
    invalid = F.col("employee_id").isNotNull() & F.col("invalid")
    delay = F.unix_date(utc_date(F.col("loaded_at"))) - F.unix_date(F.col("date"))
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(late & invalid, 1)).alias("invalid_late"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def daily_load_volume(timesheets: DataFrame, late_after_days: int = 4) -> DataFrame:
    """Rows loaded per UTC day, the months they touch, and how many were late or undated."""
    rows = timesheets.select(
        utc_date(F.col("loaded_at")).alias("load_date"),
        F.trunc(F.col("date"), "month").alias("work_month"),
        "date",
    )
    late = F.date_diff(F.col("load_date"), F.col("date")) > late_after_days
    per_month = rows.groupBy("load_date", "work_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("null_dates"),
    )
    return per_month.groupBy("load_date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("work_month").alias("months_touched"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.sum("null_dates").cast("bigint").alias("null_dates"),
    )
