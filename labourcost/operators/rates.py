"""Salary per hour: from valid employee-months to branch, year and rollup rates.

The rate is a ratio of sums.  Hours are totalled per employee-month before the
roster join, so each employee's salary counts once per month however many
shifts the month has, and every coarser rate divides its own totals rather
than averaging finer rates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labourcost.functions.calendar import month_start
from labourcost.functions.rates import exact_hourly_rate, float_hourly_rate
from labourcost.operators.joins import join_dimension
from labourcost.operators.roster import clean_roster
from labourcost.operators.shifts import monthly_hours
from labourcost.schemas import EMPLOYEE_MONTH, RATE_KEYS

EMPLOYEE_MONTH_COLUMNS = [*EMPLOYEE_MONTH, "branch_id", "salary", "seconds", "join_month", "resign_month"]


def employee_months(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Valid employee-months joined to their unambiguous roster entry.

    Both sides are aggregates: one row per employee-month and one per
    employee.  The roster is broadcast when its counted size allows
    (:func:`labourcost.operators.joins.join_dimension`).
    """
    return join_dimension(monthly_hours(timesheets), clean_roster(employees), "employee_id").select(
        *EMPLOYEE_MONTH_COLUMNS
    )


def boundary_month(month: F.Column, join_month: F.Column, resign_month: F.Column) -> F.Column:
    """True for the employee's join month or resign month; a NULL bound matches nothing."""
    return month.eqNullSafe(join_month) | month.eqNullSafe(resign_month)


def full_employee_months(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Employee-months other than the employee's join month and resign month.

    Months before joining or after resigning are kept.
    """
    months = employee_months(timesheets, employees)
    this_month = month_start(F.col("year"), F.col("month"))
    return months.filter(~boundary_month(this_month, F.col("join_month"), F.col("resign_month")))


def employment_range_months(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Employee-months strictly after the join month and strictly before the resign month."""
    months = employee_months(timesheets, employees)
    this_month = month_start(F.col("year"), F.col("month"))
    after_join = F.col("join_month").isNull() | (this_month > F.col("join_month"))
    before_resign = F.col("resign_month").isNull() | (this_month < F.col("resign_month"))
    return months.filter(after_join & before_resign)


def totals(months: DataFrame, keys: list[str]) -> DataFrame:
    """Employee-months, salary total and seconds per group."""
    return months.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("salary").alias("salary_total"),
        F.sum("seconds").cast("bigint").alias("seconds"),
    )


def branch_totals(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Salary and worked seconds per year, month and branch of the kept employee-months."""
    return totals(full_employee_months(timesheets, employees), RATE_KEYS).select(
        *RATE_KEYS, "employees", F.col("salary_total").cast("decimal(28,2)"), "seconds"
    )


def rates_from_months(months: DataFrame) -> DataFrame:
    """Exact DECIMAL(18,4) rate per year, month and branch of the given employee-months."""
    return totals(months, RATE_KEYS).select(
        *RATE_KEYS, exact_hourly_rate(F.col("salary_total"), F.col("seconds")).alias("salary_per_hour")
    )


def branch_hourly_rate(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Salary paid per hour worked for each branch in each month: the main result."""
    return rates_from_months(full_employee_months(timesheets, employees))


def branch_hourly_rate_float(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """The rate in floating point, rounded half to even, NULL branches dropped."""
    months = full_employee_months(timesheets, employees).filter(F.col("branch_id").isNotNull())
    return totals(months, RATE_KEYS).select(
        *RATE_KEYS, float_hourly_rate(F.col("salary_total"), F.col("seconds")).alias("salary_per_hour")
    )


def branch_hourly_rate_employment_range(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """The rate counting only months strictly inside each employee's employment."""
    return rates_from_months(employment_range_months(timesheets, employees))


def employee_month_rate(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Each kept employee-month with the employee's own salary per hour."""
    months = full_employee_months(timesheets, employees)
    return months.select(
        *EMPLOYEE_MONTH,
        "branch_id",
        "salary",
        "seconds",
        exact_hourly_rate(F.col("salary"), F.col("seconds")).alias("salary_per_hour"),
    )


def branch_yearly_rate(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Salary per hour of each branch over a whole year, from yearly totals."""
    return totals(full_employee_months(timesheets, employees), ["year", "branch_id"]).select(
        "year",
        "branch_id",
        exact_hourly_rate(F.col("salary_total"), F.col("seconds")).alias("salary_per_hour"),
        F.col("employees").alias("employee_months"),
    )


def branch_rate_rolling_quarter(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Salary per hour of each branch over the trailing three calendar months.

    One row per branch-month of :func:`branch_totals`: the rate divides the
    salary and seconds totalled over that month and the two before it (months
    without rows add nothing), so it is a ratio of sums, never an average of
    monthly rates.  The window runs per branch over one row per month.
    """
    monthly = totals(full_employee_months(timesheets, employees), RATE_KEYS)
    index = F.col("year") * 12 + F.col("month") - 1
    quarter = Window.partitionBy("branch_id").orderBy(index).rangeBetween(-2, 0)
    return monthly.select(
        *RATE_KEYS,
        exact_hourly_rate(F.sum("salary_total").over(quarter), F.sum("seconds").over(quarter)).alias("salary_per_hour"),
        F.sum("employees").over(quarter).alias("employee_months"),
    )


ROLLUP_LEVELS = {0: "branch_month", 1: "month", 3: "year", 7: "all"}


def branch_rate_rollup(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Rates per branch-month, per month, per year and over all time in one ROLLUP.

    ``grouping_id`` tells a rolled-up NULL from a NULL branch id.
    """
    months = full_employee_months(timesheets, employees)
    rolled = months.rollup("year", "month", "branch_id").agg(
        F.sum("salary").alias("salary_total"),
        F.sum("seconds").alias("seconds"),
        F.grouping_id().alias("gid"),
    )
    level = F.lit(None).cast("string")
    for gid, name in ROLLUP_LEVELS.items():
        level = F.when(F.col("gid") == gid, F.lit(name)).otherwise(level)
    return rolled.select(
        level.alias("level"),
        "year",
        "month",
        "branch_id",
        exact_hourly_rate(F.col("salary_total"), F.col("seconds")).alias("salary_per_hour"),
    )
