"""Corrections to branch salary and hours, booked in the month in which they became known.

A month closes at the end of the first day of the next.  Clock records that come later
change its totals, but reports on it stay: the changes are booked in the month that is open then.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labourcost.functions.calendar import month_start
from labourcost.operators.joins import join_dimension
from labourcost.operators.rates import boundary_month
from labourcost.operators.reports import utc_date
from labourcost.operators.roster import clean_roster
from labourcost.operators.typed import usable_timesheets
from labourcost.schemas import EMPLOYEE_MONTH, RATE_KEYS

LEDGER = (
    "booked_month date, year int, month int, branch_id bigint, salary_delta decimal(28,2), seconds_delta bigint"
)
LEDGER_KEYS = ["booked_month", *RATE_KEYS]


def correction_ledger(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """What each booked month changed in the salary and seconds of every branch-month.

    An employee-month counts from the month that brings its first record and is withdrawn
    by an unusable one, so a change can be negative.  Records without a time of loading
    cannot be booked.  Later records change nothing in earlier booked months.
    """
    booked = F.trunc(F.date_sub(utc_date(F.col("loaded_at")), 1), "month").alias("booked_month")
    typed = usable_timesheets(timesheets.where(F.col("loaded_at").isNotNull()))
    added = typed.groupBy(*EMPLOYEE_MONTH, booked).agg(F.sum("seconds").alias("seconds"), F.max("invalid").alias("tainted"))
    order = Window.partitionBy(*EMPLOYEE_MONTH).orderBy("booked_month")
    known = added.select(
        *EMPLOYEE_MONTH, "booked_month", F.sum("seconds").over(order).alias("seconds"), F.max("tainted").over(order).alias("tainted")
    )
    months = join_dimension(known, clean_roster(employees), "employee_id")
    this_month = month_start(F.col("year"), F.col("month"))
    months = months.where(~boundary_month(this_month, F.col("join_month"), F.col("resign_month")))
    nothing = F.lit(0).cast("decimal(18,2)")
    counted = months.select(
        *EMPLOYEE_MONTH,
        "branch_id",
        "booked_month",
        F.when(F.col("tainted"), nothing).otherwise(F.coalesce("salary", nothing)).alias("salary"),
        F.when(F.col("tainted"), 0).otherwise(F.col("seconds")).alias("seconds"),
    )
    return (
        counted.select(
            *LEDGER_KEYS,
            (F.col("salary") - F.coalesce(F.lag("salary").over(order), nothing)).alias("salary"),
            (F.col("seconds") - F.coalesce(F.lag("seconds").over(order), F.lit(0))).alias("seconds"),
        )
        .groupBy(*LEDGER_KEYS)
        .agg(F.sum("salary").cast("decimal(28,2)").alias("salary_delta"), F.sum("seconds").cast("bigint").alias("seconds_delta"))
        .where((F.col("salary_delta") != 0) | (F.col("seconds_delta") != 0))
    )


def read_ledger(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(location)


def book_corrections(
    spark: SparkSession, timesheets: DataFrame, employees: DataFrame, location: str, through: datetime.date | None = None
) -> None:
    """Append to the ledger what it lacks of the booked months up to the one of ``through``, or of all.

    Entries are recognised by their keys, so a rerun, also after a stop halfway, books nothing twice.
    Give ``through`` as long as the last month is open, since an entry once booked stays.
    """
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(location)
    due = correction_ledger(timesheets, employees)
    if through:
        due = due.where(F.col("booked_month") <= F.lit(through))
    held = read_ledger(spark, location).select(*[F.col(k).alias(f"held_{k}") for k in LEDGER_KEYS])
    same = [F.col(k).eqNullSafe(F.col(f"held_{k}")) for k in LEDGER_KEYS]
    due.join(held, same, "left_anti").write.mode("append").parquet(location)
