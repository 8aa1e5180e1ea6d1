"""Salary per hour with unusable shifts filled instead of discarding their month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourcost.functions.calendar import month_start
from labourcost.functions.rates import exact_hourly_rate
from labourcost.operators.joins import join_dimension
from labourcost.operators.rates import boundary_month
from labourcost.operators.roster import clean_roster
from labourcost.operators.typed import usable_timesheets
from labourcost.schemas import EMPLOYEE_MONTH, RATE_KEYS


def filled_months(timesheets: DataFrame) -> DataFrame:
    """Employee-months with a valid shift, their seconds with and without filling, and the filling's error.

    An unusable shift counts as long as the month's average valid one.  ``error`` sums, over
    ``tested`` valid shifts, how far each lies from the average of the month's others.

    Shifts are counted by their length first, so a badge with many shifts a month
    still has at most one row per second of the day.
    """
    valid = ~F.col("invalid")
    lengths = usable_timesheets(timesheets).groupBy(*EMPLOYEE_MONTH, F.when(valid, F.col("seconds")).alias("length"))
    month = Window.partitionBy(*EMPLOYEE_MONTH)
    shifts, seconds = F.col("n").cast("decimal(20,0)"), F.col("length").cast("decimal(10,0)")
    lengths = lengths.agg(F.count(F.lit(1)).alias("n")).select(
        "*",
        F.sum(F.when(F.col("length").isNotNull(), F.col("n"))).over(month).alias("valid_shifts"),
        F.sum(seconds * shifts).over(month).cast("decimal(38,0)").alias("valid_seconds"),
    )
    away = F.abs(F.col("length") * F.col("valid_shifts") - F.col("valid_seconds").cast("double")) / (F.col("valid_shifts") - 1)
    tested = (F.col("valid_shifts") > 1) & F.col("length").isNotNull()
    months = lengths.where("valid_shifts > 0").groupBy(*EMPLOYEE_MONTH, "valid_shifts", "valid_seconds").agg(
        F.sum("n").alias("shifts"),
        F.sum(F.when(tested, F.col("n"))).alias("tested"),
        F.sum(F.when(tested, F.col("n") * away)).alias("error"),
    )
    scaled = (F.lit(2) * F.col("valid_seconds") * F.col("shifts") + F.col("valid_shifts")).cast("decimal(38,0)")
    filled = F.call_function("div", scaled, (F.lit(2) * F.col("valid_shifts")).cast("decimal(38,0)"))
    return months.select(
        *EMPLOYEE_MONTH,
        (F.col("shifts") > F.col("valid_shifts")).alias("was_filled"),
        F.col("valid_seconds").cast("bigint").alias("valid_seconds"),
        filled.cast("bigint").alias("filled_seconds"),
        "tested",
        "error",
    )


def filled_hours_rate(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Per branch-month, the main rate, the rate with filled shifts and the filling's mean error in seconds.

    ``employee_months`` are counted with at least one valid shift, ``filled`` of them had an
    unusable one.  The main rate leaves those out and is NULL where no month is left.
    """
    months = join_dimension(filled_months(timesheets), clean_roster(employees), "employee_id")
    this_month = month_start(F.col("year"), F.col("month"))
    months = months.where(~boundary_month(this_month, F.col("join_month"), F.col("resign_month")))
    whole = ~F.col("was_filled")
    sums = months.groupBy(*RATE_KEYS).agg(
        F.count(F.lit(1)).alias("employee_months"),
        F.count(F.when(F.col("was_filled"), 1)).alias("filled"),
        F.sum(F.when(whole, F.col("salary"))).alias("salary"),
        F.sum(F.when(whole, F.col("valid_seconds"))).alias("seconds"),
        F.sum("salary").alias("every_salary"),
        F.sum("filled_seconds").alias("every_second"),
        (F.sum("error") / F.sum("tested")).alias("mean_error"),
    )
    return sums.select(
        *RATE_KEYS,
        "employee_months",
        "filled",
        exact_hourly_rate(F.col("salary"), F.col("seconds")).alias("salary_per_hour"),
        exact_hourly_rate(F.col("every_salary"), F.col("every_second")).alias("filled_salary_per_hour"),
        "mean_error",
    )
