"""Intermediate tables in the cluster's shared folder, and document input."""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from labourcost.session import fresh_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROWS_TO_PYTHON = "spark.sql.execution.arrow.maxRecordsPerBatch"

_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the written table.

    The result no longer depends on the tasks that produced it, so executors
    can be lost without repeating earlier stages, and the shuffle files behind
    it are freed at once.  ``rows_at_once`` is how many rows Python functions get
    at a time, fewer than usual where rows are long.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    schema = df.schema
    settings = {FREE_SHUFFLES: "true"} | ({ROWS_TO_PYTHON: str(rows_at_once)} if rows_at_once else {})
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    table = spark.read.schema(schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables returned by ``stored``; nothing derived from them may be computed afterwards."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
