"""Streaming jobs over clock records as they reach staging.

Clock records arrive as Parquet files in a folder, in load order and in any
batch sizes.  Records may arrive months late and may repeat, and one late
invalid shift withdraws an employee-month that looked valid before, so no
watermark can close a month.  The jobs therefore keep one state row per
employee-month (Spark's streaming aggregation, partially aggregated per
micro-batch) rather than per record, and rewrite only the months a
micro-batch touches.

Exactly-once output: the stream's checkpoint records which files each
micro-batch read; the alert sink is Spark's file sink, which commits each
batch once; the table sinks replace whole month partitions from the state
Spark hands to ``foreachBatch``, staged and journaled before they are
published, so a replayed micro-batch writes the same rows again and a stop
during publishing is finished by the next batch.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from labourcost.functions.calendar import month_start
from labourcost.functions.rates import exact_hourly_rate
from labourcost.operators.rates import boundary_month
from labourcost.operators.revisions import arrivals
from labourcost.operators.shifts import invalid_shifts, month_validity
from labourcost.operators.typed import usable_timesheets
from labourcost.schemas import EMPLOYEE_MONTH, RATE_KEYS, TIMESHEETS
from labourcost.sinks import published
from labourcost.sources.tables import conform

MONTH_STATE = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("seconds", T.LongType()),
        T.StructField("shifts", T.LongType()),
        T.StructField("tainted", T.BooleanType()),
    ]
)

ARRIVALS = "employee_id bigint, year int, month int, loaded_on date, seconds bigint, invalid boolean"

RATE_STATE = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("salary_per_hour", T.DecimalType(18, 4)),
        T.StructField("present", T.BooleanType()),
    ]
)


def read_clock_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clock records arriving as Parquet files in ``source``, with the staged table's schema."""
    reader = spark.readStream.schema(TIMESHEETS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_invalid_shift_alerts(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Emit one alert row per arriving unusable clock record, repeats included, each once."""
    alerts = invalid_shifts(stream)
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start(sink)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Alerts written so far (only committed micro-batches are visible)."""
    return spark.read.parquet(sink)


def start_arrival_log(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Log once, for every arriving clock record, what it adds to its employee-month and on which day.

    The log tells what the rates were after any past day
    (:func:`labourcost.operators.revisions.late_month_revisions`), which the
    state table, overwritten as records arrive, no longer does.
    """
    writer = arrivals(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start(sink)


def read_arrival_log(spark: SparkSession, sink: str) -> DataFrame:
    """Arrivals logged so far (only committed micro-batches are visible)."""
    return spark.read.schema(ARRIVALS).parquet(sink)


def month_states(stream: DataFrame) -> DataFrame:
    """Running worked seconds, shifts and taint of every employee-month in the stream."""
    return month_validity(usable_timesheets(stream)).select(
        *EMPLOYEE_MONTH,
        F.col("seconds").cast("bigint").alias("seconds"),
        "shifts",
        "tainted",
    )


def _replace_keys(spark: SparkSession, changed: DataFrame, months: list[Row], location: str) -> None:
    """Put the changed employee-month states into the state table, whole month partitions at a time."""
    table = conform(spark.read.schema(MONTH_STATE).parquet(location), MONTH_STATE)
    kept = table.filter(published.in_months(months)).join(
        changed.select(*EMPLOYEE_MONTH).hint("merge"), EMPLOYEE_MONTH, "left_anti"
    )
    rows = kept.unionByName(conform(changed, MONTH_STATE))
    run_id, pending = published.stage_rows(spark, rows, location)
    published.publish(spark, location, run_id, pending, MONTH_STATE)


def _rates_for_months(spark: SparkSession, months: list[Row], state_location: str, roster: DataFrame) -> DataFrame:
    """Rates of the given months from the current employee-month states, with tombstones for empty months."""
    states = conform(spark.read.schema(MONTH_STATE).parquet(state_location), MONTH_STATE)
    valid = states.filter(published.in_months(months)).filter(~F.col("tainted"))
    joined = valid.join(roster.hint("merge"), "employee_id")
    kept = joined.filter(
        ~boundary_month(month_start(F.col("year"), F.col("month")), F.col("join_month"), F.col("resign_month"))
    )
    rates = kept.groupBy(*RATE_KEYS).agg(F.sum("salary").alias("s"), F.sum("seconds").alias("t")).select(
        *RATE_KEYS, exact_hourly_rate(F.col("s"), F.col("t")).alias("salary_per_hour"), F.lit(True).alias("present")
    )
    empty = spark.createDataFrame(months, "year int, month int").join(rates.select("year", "month"), ["year", "month"], "left_anti").select(
        "year",
        "month",
        F.lit(None).cast("bigint").alias("branch_id"),
        F.lit(None).cast("decimal(18,4)").alias("salary_per_hour"),
        F.lit(False).alias("present"),
    )
    return rates.unionByName(empty)


def start_monthly_hours(
    stream: DataFrame,
    state_location: str,
    checkpoint: str,
    rates_location: str | None = None,
    roster: DataFrame | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Maintain the employee-month state table, and optionally the branch-month rate table.

    ``roster`` is the static clean roster (see
    :func:`labourcost.operators.roster.clean_roster`); it is needed only
    for rates.  Each micro-batch receives the employee-months whose state
    changed; their months are rewritten in the state table, then the rates
    of those months are recomputed from the state table and rewritten,
    withdrawing groups that no longer have a valid employee-month.

    Joins shuffle both sides: a broadcast would send the roster or the changed
    keys through the driver again with every micro-batch.
    """
    spark = stream.sparkSession
    published.ensure_table(spark, state_location, schema=MONTH_STATE)
    if rates_location:
        published.ensure_table(spark, rates_location, schema=RATE_STATE)

    started = {"recovered": False}

    def apply(changed: DataFrame, batch_id: int) -> None:
        # A run that stopped while publishing is finished before the first new
        # batch; within one run every batch publishes completely before the next.
        if not started["recovered"]:
            published.recover(spark, state_location, MONTH_STATE)
            if rates_location:
                published.recover(spark, rates_location, RATE_STATE)
            started["recovered"] = True
        # Every action on ``changed`` itself would load and update the stream's state again.
        with published.computed_once(spark, changed, state_location) as changed:
            months = changed.select("year", "month").distinct().collect()
            if not months:
                return
            _replace_keys(spark, changed, months, state_location)
            if rates_location:
                rows = _rates_for_months(spark, months, state_location, roster)
                run_id, pending = published.stage_rows(spark, rows, rates_location)
                published.publish(spark, rates_location, run_id, pending, RATE_STATE)

    writer = month_states(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _trigger(writer, available_now, interval).start()


def read_monthly_hours(spark: SparkSession, state_location: str) -> DataFrame:
    """Worked seconds and shifts of the currently valid employee-months."""
    states = conform(spark.read.schema(MONTH_STATE).parquet(state_location), MONTH_STATE)
    return states.filter(~F.col("tainted")).select(*EMPLOYEE_MONTH, "seconds", "shifts")


def read_branch_rates(spark: SparkSession, rates_location: str) -> DataFrame:
    """The current salary per hour of every branch-month that has one."""
    rates = conform(spark.read.schema(RATE_STATE).parquet(rates_location), RATE_STATE)
    return rates.filter("present").select(*RATE_KEYS, "salary_per_hour")
