"""How published rates move after their month has closed, as late clock records arrive.

The rate that a month had after any past day follows from the clock records
loaded up to that day.  Instead of computing every day's rates anew, each
employee-month is reduced to what changed on its load days: salary and seconds
that joined the branch's totals, or left them because an invalid shift arrived.
Running sums of the changes are the totals of each day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourcost.functions.calendar import month_start
from labourcost.functions.rates import exact_hourly_rate
from labourcost.operators.joins import join_dimension
from labourcost.operators.rates import boundary_month
from labourcost.operators.reports import utc_date
from labourcost.operators.roster import clean_roster
from labourcost.operators.typed import usable_timesheets
from labourcost.schemas import EMPLOYEE_MONTH, RATE_KEYS

AMOUNTS = ["salaries", "salary", "seconds"]


def arrivals(timesheets: DataFrame) -> DataFrame:
    """What each clock record adds to its employee-month, and the UTC day on which it was loaded."""
    return usable_timesheets(timesheets).select(
        *EMPLOYEE_MONTH, utc_date(F.col("loaded_at")).alias("loaded_on"), "seconds", "invalid"
    )


def branch_changes(arrived: DataFrame, employees: DataFrame) -> DataFrame:
    """Changes of each branch-month's totals by day; those up to the month's closing day count as of that day."""
    this_month = month_start(F.col("year"), F.col("month"))
    closing = F.add_months(this_month, 1)
    days = arrived.groupBy(*EMPLOYEE_MONTH, F.greatest("loaded_on", closing).alias("day")).agg(
        F.sum("seconds").alias("seconds"), F.max("invalid").alias("invalid")
    )
    so_far = Window.partitionBy(*EMPLOYEE_MONTH).orderBy("day")
    states = days.select(
        *EMPLOYEE_MONTH,
        "day",
        (~F.max("invalid").over(so_far)).alias("valid"),
        F.sum("seconds").over(so_far).alias("seconds"),
    )
    kept = join_dimension(states, clean_roster(employees), "employee_id").filter(
        ~boundary_month(this_month, F.col("join_month"), F.col("resign_month"))
    )
    counted = {
        "salaries": F.when(F.col("valid") & F.col("salary").isNotNull(), 1).otherwise(0),
        "salary": F.when(F.col("valid"), F.coalesce("salary", F.lit(0))).otherwise(0),
        "seconds": F.when(F.col("valid"), F.col("seconds")).otherwise(0),
    }
    amounts = kept.select(*RATE_KEYS, "employee_id", "day", *[c.alias(name) for name, c in counted.items()])
    changes = [(F.col(c) - F.coalesce(F.lag(c).over(so_far), F.lit(0))).alias(c) for c in AMOUNTS]
    return (
        amounts.select(*RATE_KEYS, "day", *changes)
        .groupBy(*RATE_KEYS, "day")
        .agg(*[F.sum(c).alias(c) for c in AMOUNTS])
    )


def late_month_revisions(arrived: DataFrame, employees: DataFrame) -> DataFrame:
    """Per month, how often and by how much branch rates changed after the month closed.

    A month closes at the end of the first day (UTC) of the next one.  Every later
    day after which a branch's rate differs from the day before is a revision, also
    when the branch gains or loses its rate.  ``max_revision`` is the greatest change
    between two rates, ``max_drift`` the greatest difference between a branch's rate
    at closing and now, ``last_revised`` the latest day with a revision; they are NULL
    where nothing qualifies.  ``arrived`` comes from :func:`arrivals`.
    """
    in_order = Window.partitionBy(*RATE_KEYS).orderBy("day")
    salaries, salary, seconds = (F.sum(c).over(in_order) for c in AMOUNTS)
    rates = branch_changes(arrived, employees).select(
        *RATE_KEYS, "day", exact_hourly_rate(F.when(salaries > 0, salary), seconds).alias("rate")
    )
    late = F.col("day") > F.add_months(month_start(F.col("year"), F.col("month")), 1)
    revised = late & ~F.col("rate").eqNullSafe(F.col("before"))
    by_branch = (
        rates.withColumn("before", F.lag("rate").over(in_order))
        .groupBy(*RATE_KEYS)
        .agg(
            F.count(F.when(revised, 1)).alias("revisions"),
            F.max(F.when(revised, F.abs(F.col("rate") - F.col("before")))).alias("revision"),
            F.max(F.when(~late, F.col("rate"))).alias("at_closing"),
            F.max(F.struct("day", "rate"))["rate"].alias("now"),
            F.max(F.when(revised, F.col("day"))).alias("revised"),
        )
    )
    by_month = by_branch.groupBy("year", "month").agg(
        F.sum("revisions").alias("revisions"),
        F.max("revision").alias("max_revision"),
        F.max(F.abs(F.col("now") - F.col("at_closing"))).alias("max_drift"),
        F.max("revised").alias("last_revised"),
    )
    months = arrived.select("year", "month").distinct()
    return months.join(by_month, ["year", "month"], "left").select(
        "year",
        "month",
        F.coalesce("revisions", F.lit(0)).cast("bigint").alias("revisions"),
        F.col("max_revision").cast("decimal(19,4)").alias("max_revision"),
        F.col("max_drift").cast("decimal(19,4)").alias("max_drift"),
        "last_revised",
    )
