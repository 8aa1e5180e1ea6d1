"""Relational database tables through Spark's JDBC source.

The rate table is created with year and month as integers, branch_id as
bigint and the rate as numeric(18,4), so a round trip keeps every value.
Writes go through ``df.write.jdbc`` in batches, one transaction per task.
"""

from pyspark.sql import DataFrame, SparkSession

from labourcost.schemas import SALARY_PER_HOUR
from labourcost.sources.tables import conform

RATE_COLUMN_TYPES = "year INTEGER, month INTEGER, branch_id BIGINT, salary_per_hour NUMERIC(18,4)"


def write_rates(batch: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite") -> None:
    """Write the batch to ``table``; overwrite truncates an existing table instead of dropping it."""
    (
        conform(batch, SALARY_PER_HOUR)
        .write.option("createTableColumnTypes", RATE_COLUMN_TYPES)
        .option("truncate", "true")
        .jdbc(url, table, mode=mode, properties=properties or {})
    )


def read_rates(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read the rate table back with the documented types."""
    return conform(spark.read.jdbc(url, table, properties=properties or {}), SALARY_PER_HOUR)
