"""Staged tables.

Each reader selects and casts exactly the declared columns, so a wider or
slightly differently typed staging table still yields the documented schema,
and Catalyst can prune every other column at the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labourcost import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(path), schema)


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(data_dir, "employees"), schemas.EMPLOYEES)


def timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(data_dir, "timesheets"), schemas.TIMESHEETS)


def timesheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(data_dir, "timesheet_lines"), schemas.EXPORT_LINES)


def employee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(data_dir, "employee_lines"), schemas.EXPORT_LINES)


def employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(data_dir, "employee_changes"), schemas.EMPLOYEE_CHANGES)


def published_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(data_dir, "salary_per_hour"), schemas.SALARY_PER_HOUR)
