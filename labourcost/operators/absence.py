"""Employees who stop clocking while they are still on the payroll.

What matters of the clock records is only the latest work date of each employee per
day of loading.  From these sightings every alert follows, with the day on which it
fell due, so it does not matter in which batches they came or whether some came twice.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourcost.operators.joins import join_dimension
from labourcost.operators.reports import utc_date
from labourcost.operators.roster import clean_roster

ABSENCE_DAYS = 28


def sightings(timesheets: DataFrame) -> DataFrame:
    """``latest`` work date of each employee per UTC day of loading.

    Unusable clock times still show presence; work dates after the day of loading show nothing.
    """
    seen = timesheets.select("employee_id", utc_date(F.col("loaded_at")).alias("loaded_on"), "date")
    seen = seen.where(F.col("employee_id").isNotNull() & (F.col("date") <= F.col("loaded_on")))
    return seen.groupBy("employee_id", "loaded_on").agg(F.max("date").alias("latest"))


def absence_alerts(
    seen: DataFrame, employees: DataFrame, through: datetime.date | None = None, days: int = ABSENCE_DAYS
) -> DataFrame:
    """One alert per employee and last work date that lies ``days`` behind the latest work date of anyone.

    ``seen`` has :func:`sightings`, repeats allowed; only days of loading up to ``through``
    count.  ``alerted_on`` is the first day at whose end the alert was due.  Employees who are
    ambiguous on the roster or have resigned by then raise none.
    """
    if through:
        seen = seen.where(F.col("loaded_on") <= F.lit(through))
    # One row per day of loading: when did the latest work date of anyone reach each date?
    by_day = seen.groupBy("loaded_on").agg(F.max("latest").alias("latest"), F.min("latest").alias("earliest"))
    so_far = Window.orderBy("loaded_on").rowsBetween(Window.unboundedPreceding, -1)
    reached = by_day.select(
        "latest",
        F.col("loaded_on").alias("reached_on"),
        F.max("latest").over(so_far).alias("before"),
        F.min("earliest").over(Window.partitionBy()).alias("first"),
    ).where(F.col("before").isNull() | (F.col("latest") > F.col("before")))
    start = F.coalesce(F.date_add("before", 1), F.col("first"))
    reached = reached.select("reached_on", F.explode(F.sequence(start, F.col("latest"))).alias("due_date"))

    order = Window.partitionBy("employee_id").orderBy("loaded_on")
    known = F.max("latest").over(order.rowsBetween(Window.unboundedPreceding, -1))
    last = seen.groupBy("employee_id", "loaded_on").agg(F.max("latest").alias("latest")).withColumn("known", known)
    last = last.where(F.col("known").isNull() | (F.col("latest") > F.col("known"))).select(
        "employee_id",
        F.col("latest").alias("last_worked"),
        F.col("loaded_on").alias("known_from"),
        F.lead("loaded_on").over(order).alias("known_until"),
        F.date_add("latest", days).alias("due_date"),
    )
    due = last.join(reached, "due_date").withColumn("alerted_on", F.greatest("known_from", "reached_on"))
    due = due.where(F.col("known_until").isNull() | (F.col("alerted_on") < F.col("known_until")))
    due = join_dimension(due, clean_roster(employees), "employee_id")
    employed = F.col("resign_month").isNull() | (F.col("resign_month") > F.trunc("alerted_on", "month"))
    return due.where(employed).select("employee_id", "last_worked", "alerted_on")
