"""Alerts about employees who stop clocking, while clock records stream in.

Each micro-batch adds its sightings to a log.  Once records of a later day arrive, a
day is over and its alerts are appended to the alert table, those that it already has
left out.  A micro-batch that runs again after a stop therefore changes nothing: its
sightings say the same twice, and its alerts are known.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labourcost.operators.absence import absence_alerts, sightings

SIGHTINGS = "employee_id bigint, loaded_on date, latest date"
ALERTS = "employee_id bigint, last_worked date, alerted_on date"
ALERT_KEY = ["employee_id", "last_worked"]


def read_absence_alerts(spark: SparkSession, location: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERTS).parquet(location)


def raise_absence_alerts(
    spark: SparkSession, log: str, employees: DataFrame, location: str, through: datetime.date | None = None
) -> None:
    """Append the alerts of all days up to ``through`` that the table lacks; without it, also of the last day.

    A running stream does this for every day but the last, which only the calendar can end.
    """
    due = absence_alerts(spark.read.schema(SIGHTINGS).parquet(log), employees, through)
    due.join(read_absence_alerts(spark, location), ALERT_KEY, "left_anti").write.mode("append").parquet(location)


def start_absence_alerts(
    stream: DataFrame,
    employees: DataFrame,
    log: str,
    location: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Log sightings from ``stream``, which brings clock records in order of loading, and raise alerts day by day."""
    spark = stream.sparkSession
    spark.createDataFrame([], SIGHTINGS).write.mode("append").parquet(log)
    spark.createDataFrame([], ALERTS).write.mode("append").parquet(location)
    raised: list[datetime.date] = []

    def apply(records: DataFrame, _: int) -> None:
        session = records.sparkSession
        sightings(records).write.mode("append").parquet(log)
        latest = session.read.schema(SIGHTINGS).parquet(log).agg(F.max("loaded_on")).first()[0]
        if latest and latest not in raised:
            raise_absence_alerts(session, log, employees, location, latest - datetime.timedelta(days=1))
            raised[:] = [latest]

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
