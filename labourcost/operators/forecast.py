"""Each branch's salary per hour in the coming month, forecast from its own past.

Monthly rates jump about a level that moves slowly, and single months are far off
through one wrong salary.  The median of the last twelve rates follows the level and
ignores such months.  How far earlier forecasts were off gives the range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labourcost.functions.rates import RATE_TYPE
from labourcost.operators.rates import branch_hourly_rate
from labourcost.schemas import RATE_KEYS
from labourcost.session import fresh_dir

LEAST_HISTORY = 12
LEAST_TRIED = 3
HELD_SHARE = 0.8
# Percentiles are exact up to this many months.
ACCURACY = 10_000


def branch_rate_forecast(timesheets: DataFrame, employees: DataFrame, history: int = LEAST_HISTORY) -> DataFrame:
    """A forecast per branch for the month after the latest one, and for every past rate with ``history`` earlier ones.

    ``low`` and ``high`` are meant to hold the actual rate in 80% of cases.  A row only uses
    earlier months.  ``actual`` is NULL in the coming month.
    """
    rates = branch_hourly_rate(timesheets, employees).where("salary_per_hour is not null")
    rates = rates.select("branch_id", F.make_date("year", "month", F.lit(1)).alias("at"), "salary_per_hour")
    # Written once: the coming month has to be known before the branches' rows for it can be made.
    location = fresh_dir(rates.sparkSession, "branch-rates")
    rates.write.parquet(location)
    rates = rates.sparkSession.read.schema(rates.schema).parquet(location)
    next_month = rates.agg(F.add_months(F.max("at"), 1)).first()[0]
    coming = rates.select("branch_id", F.lit(next_month).cast("date").alias("at")).distinct()
    rows = rates.unionByName(coming, allowMissingColumns=True)

    rate = F.col("salary_per_hour").cast("double")
    order = Window.partitionBy("branch_id").orderBy("at")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "*",
        F.count(F.lit(1)).over(before).alias("earlier"),
        F.percentile_approx(rate, 0.5, ACCURACY).over(order.rowsBetween(-history, -1)).alias("forecast"),
    )
    error = F.when(F.col("earlier") >= LEAST_TRIED, F.abs(rate - F.col("forecast")))
    rows = rows.withColumn("error", error)
    rows = rows.withColumn("reach", F.coalesce(F.percentile_approx("error", HELD_SHARE, ACCURACY).over(before), F.lit(0.0)))
    return rows.where(F.col("earlier") >= history).select(
        F.year("at").alias("year"),
        F.month("at").alias("month"),
        "branch_id",
        F.col("salary_per_hour").alias("actual"),
        F.col("forecast").cast(RATE_TYPE).alias("forecast"),
        F.greatest(F.lit(0.0), F.col("forecast") - F.col("reach")).cast(RATE_TYPE).alias("low"),
        (F.col("forecast") + F.col("reach")).cast(RATE_TYPE).alias("high"),
    ).select(*RATE_KEYS, "actual", "forecast", "low", "high")
