"""Finding the version of each clock record that counts after repeated loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labourcost.operators.joins import join_dimension
from labourcost.schemas import TIMESHEETS

VALUES = [f.name for f in TIMESHEETS.fields if f.name not in ("timesheet_id", "loaded_at")]


def latest_versions(timesheets: DataFrame) -> DataFrame:
    """One row per ``timesheet_id``: its last loaded version, and ``decided``, whether all rows of that load agree.

    The greatest and the smallest row of the last load come from one
    aggregation; they are equal only if all its rows are.
    """
    earliness = F.coalesce(-F.unix_micros("loaded_at"), F.lit(2**63 - 1))
    grouped = timesheets.groupBy("timesheet_id").agg(
        F.max(F.struct("loaded_at", *VALUES)).alias("high"),
        F.min(F.struct(earliness.alias("earliness"), *VALUES)).alias("low"),
    )
    high, low = (F.struct(*[f"{side}.{c}" for c in VALUES]) for side in ("high", "low"))
    return grouped.select(
        "timesheet_id", *[F.col(f"high.{c}") for c in [*VALUES, "loaded_at"]], high.eqNullSafe(low).alias("decided")
    )


def undecided_records(timesheets: DataFrame, versions: DataFrame) -> DataFrame:
    """All rows of the last load of each record that :func:`latest_versions` could not decide."""
    open_ids = versions.where("not decided").select(F.col("timesheet_id").alias("_id"), F.col("loaded_at").alias("_at"))
    same = F.col("timesheet_id").eqNullSafe(F.col("_id")) & F.col("loaded_at").eqNullSafe(F.col("_at"))
    return join_dimension(timesheets, open_ids, same, "left_semi")
