"""The published rate table and the ways of writing it.

The table is a Parquet dataset partitioned by ``year`` and ``month``, so an
upsert rewrites only the months a batch touches, and readers of other months
prune the rest.  Keys are ``(year, month, branch_id)`` and always match
null-safely: a NULL branch is a key of its own.

Upserts and updates never rewrite a partition in place from a plan that reads
it.  The merged months are first written in full to a new pending folder, a
journal records that they are staged, and only then are they published over
the table with dynamic partition overwrite.  If a run stops while publishing,
the next write on the table finds the staged run in the journal and publishes
it again before doing anything else, so no month is left half replaced and a
rerun ends in the same table as one uninterrupted run.
"""

import datetime
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labourcost.schemas import RATE_KEYS, SALARY_PER_HOUR, ddl
from labourcost.sources.tables import conform

PARTITIONS = ["year", "month"]
JOURNAL = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("pending", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("mode", T.StringType()),
    ]
)


class RepeatedKeyError(ValueError):
    """A batch holds the same key more than once, so an upsert would be ambiguous."""


def _keys_match(left: DataFrame, right: DataFrame, keys=RATE_KEYS) -> F.Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def ensure_table(spark: SparkSession, location: str, name: str | None = None, schema: T.StructType = SALARY_PER_HOUR) -> None:
    """Create the table's folder, and its catalog entry when named, if absent.

    ``name`` may be ``schema.table``; the schema is created as well.  The
    catalog entry lists partitions from the files, so writes by location and
    reads by name agree.
    """
    if name:
        name_table(spark, location, name, schema, PARTITIONS)
    if not _has_data_folder(spark, location, schema):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*PARTITIONS).parquet(location)


def name_table(spark: SparkSession, location: str, name: str, schema: T.StructType, partitions: list[str] | None = None) -> None:
    """Create the catalog entry of the table at ``location``, and its schema, if absent.

    An entry of that name for another folder is refused: rows would be written to one
    folder and read by name from the other.
    """
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    layout = f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING parquet {layout} LOCATION '{location}'")
    entry = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    if _folder(spark, entry.data_type) != _folder(spark, location):
        raise ValueError(f"table {name} is stored at {entry.data_type}, not at {location}")


def _folder(spark: SparkSession, location: str) -> str:
    """The location's path without its scheme and last slash."""
    return spark._jvm.org.apache.hadoop.fs.Path(location).toUri().getPath()


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling function wrote itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _has_data_folder(spark: SparkSession, location: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(location).limit(0).collect()
        return True
    except Exception as err:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """The published rows with the documented column order and types."""
    return conform(spark.read.schema(SALARY_PER_HOUR).parquet(location), SALARY_PER_HOUR)


def _shape(batch: DataFrame) -> DataFrame:
    return conform(batch, SALARY_PER_HOUR)


def overwrite(spark: SparkSession, batch: DataFrame, location: str) -> None:
    """Replace every row of the table with the batch (static overwrite of all partitions).

    The batch is staged and journaled first, so a failure while the table is
    being replaced is finished by the next write (see :func:`recover`).
    """
    ensure_table(spark, location)
    recover(spark, location)
    run_id, pending = stage_rows(spark, _shape(batch), location, mode="static")
    publish(spark, location, run_id, pending, mode="static")


def append(spark: SparkSession, batch: DataFrame, location: str) -> None:
    """Add the batch's rows by column name; nothing is merged or removed.

    An interrupted write is finished first: done later, it would put its months
    back as they were staged, without these rows.
    """
    recover(spark, location)
    _shape(batch).hint("rebalance", *PARTITIONS).write.mode("append").partitionBy(*PARTITIONS).parquet(location)


def check_unique_keys(batch: DataFrame) -> None:
    """Raise when a key occurs twice in the batch, naming one such key."""
    repeated = batch.groupBy(*RATE_KEYS).count().filter(F.col("count") > 1).limit(1).collect()
    if repeated:
        row = repeated[0]
        raise RepeatedKeyError(
            f"batch repeats key year={row.year} month={row.month} branch_id={row.branch_id} ({row['count']} rows)"
        )


def months_filter(batch: DataFrame) -> F.Column:
    """A predicate on the partition columns selecting the months present in the batch.

    The months are collected (one row per calendar month, so a few hundred
    at most), which makes the predicate a literal partition filter: only the
    touched month folders of the table are listed and read.
    """
    return in_months(batch.select(*PARTITIONS).distinct().collect())


def in_months(months: list[Row]) -> F.Column:
    """A predicate on the partition columns selecting the given months, NULL ones included."""
    codes = [r.year * 100 + r.month for r in months if r.year is not None and r.month is not None]
    cond = (F.col("year") * 100 + F.col("month")).isin(codes) if codes else F.lit(False)
    if len(codes) < len(months):
        cond = cond | F.col("year").isNull() | F.col("month").isNull()
    return cond


def merged_months(spark: SparkSession, batch: DataFrame, location: str, insert: bool = True) -> DataFrame:
    """All rows of the months the batch touches, with the batch applied.

    Target rows whose key is in the batch take the batch rate (every copy,
    NULL rates included); with ``insert`` the batch keys missing from the
    target are added once.  Rows of other months are not read.
    """
    batch = _shape(batch)
    target = read_table(spark, location)
    touched = target.filter(months_filter(batch))
    updates = batch.select(
        *[F.col(k).alias(f"_b_{k}") for k in RATE_KEYS],
        F.col("salary_per_hour").alias("_b_rate"),
        F.lit(True).alias("_b_hit"),
    )
    cond = None
    for k in RATE_KEYS:
        c = touched[k].eqNullSafe(updates[f"_b_{k}"])
        cond = c if cond is None else cond & c
    applied = touched.join(updates, cond, "left").select(
        *RATE_KEYS,
        F.when(F.col("_b_hit").isNotNull(), F.col("_b_rate")).otherwise(F.col("salary_per_hour")).alias("salary_per_hour"),
    )
    if not insert:
        return applied
    new_keys = batch.join(touched, _keys_match(batch, touched), "left_anti")
    return applied.unionByName(new_keys)


def _journal_path(location: str) -> str:
    return f"{location.rstrip('/')}_journal"


def _pending_path(location: str, run_id: str) -> str:
    return f"{location.rstrip('/')}_pending/{run_id}"


def _record(spark: SparkSession, location: str, run_id: str, pending: str, state: str, mode: str) -> None:
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(run_id, pending, state, now, mode)], JOURNAL).coalesce(1).write.mode("append").parquet(
        _journal_path(location)
    )


def _publish(
    spark: SparkSession, pending: str, location: str, schema: T.StructType = SALARY_PER_HOUR, mode: str = "dynamic"
) -> None:
    """Write the staged rows over the table: ``dynamic`` replaces their partitions, ``static`` everything."""
    staged = spark.read.schema(schema).parquet(pending)
    (
        conform(staged, schema)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*PARTITIONS)
        .parquet(location)
    )


def recover(spark: SparkSession, location: str, schema: T.StructType = SALARY_PER_HOUR) -> int:
    """Publish again every staged run the journal does not show as published; return how many."""
    try:
        journal = spark.read.schema(JOURNAL).parquet(_journal_path(location))
        done = journal.where("state = 'published'").select("run_id")
        rows = journal.where("state = 'staged'").join(done, "run_id", "left_anti").collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return 0
        raise
    unfinished = sorted((r.at, r.run_id, r.pending, r.mode or "dynamic") for r in rows)
    for _, run_id, pending, mode in unfinished:
        _publish(spark, pending, location, schema, mode)
        _record(spark, location, run_id, pending, "published", mode)
    return len(unfinished)


def stage_rows(spark: SparkSession, rows: DataFrame, location: str, mode: str = "dynamic") -> tuple[str, str]:
    """Write replacement rows to a new pending folder and journal them as staged.

    ``mode`` says how they will replace the table: ``dynamic`` replaces the
    partitions they contain, ``static`` the whole table.  Rows of one month may
    be written by several tasks, so a month with many rows needs no task of its own.
    """
    run_id = uuid.uuid4().hex
    pending = _pending_path(location, run_id)
    rows.hint("rebalance", *PARTITIONS).write.partitionBy(*PARTITIONS).parquet(pending)
    _record(spark, location, run_id, pending, "staged", mode)
    return run_id, pending


def stage(spark: SparkSession, batch: DataFrame, location: str, insert: bool = True) -> tuple[str, str]:
    """Stage the months the batch touches, merged with the batch."""
    return stage_rows(spark, merged_months(spark, batch, location, insert), location)


def publish(
    spark: SparkSession,
    location: str,
    run_id: str,
    pending: str,
    schema: T.StructType = SALARY_PER_HOUR,
    mode: str = "dynamic",
) -> None:
    """Write the staged rows over the table, journal the run as published and drop the staged copy."""
    _publish(spark, pending, location, schema, mode)
    _record(spark, location, run_id, pending, "published", mode)
    _remove(spark, pending)


@contextmanager
def computed_once(spark: SparkSession, batch: DataFrame, location: str) -> Iterator[DataFrame]:
    """A copy of the batch beside the table, so that steps that read it don't compute it again; removed afterwards."""
    batch_copy = f"{_pending_path(location, uuid.uuid4().hex)}_batch"
    batch.write.parquet(batch_copy)
    try:
        yield spark.read.schema(batch.schema).parquet(batch_copy)
    finally:
        _remove(spark, batch_copy)


def _merge(spark: SparkSession, batch: DataFrame, location: str, insert: bool) -> None:
    ensure_table(spark, location)
    recover(spark, location)
    with computed_once(spark, _shape(batch), location) as batch:
        check_unique_keys(batch)
        run_id, pending = stage(spark, batch, location, insert)
        publish(spark, location, run_id, pending)


def upsert(spark: SparkSession, batch: DataFrame, location: str) -> None:
    """Update keys the table has, insert the others, delete nothing.

    A batch with a repeated key is refused before anything is written to the table.
    """
    _merge(spark, batch, location, insert=True)


def update(spark: SparkSession, batch: DataFrame, location: str) -> None:
    """Set the batch rate on every table row whose key is in the batch; insert nothing."""
    _merge(spark, batch, location, insert=False)


# ------------------------------------------------------------ comparisons


def _target_keys(target: DataFrame) -> DataFrame:
    return target.groupBy(*RATE_KEYS).agg(
        F.count(F.lit(1)).alias("published_rows"),
        F.min("salary_per_hour").alias("_min"),
        F.max("salary_per_hour").alias("_max"),
        F.count("salary_per_hour").alias("_rated"),
    )


def load_actions(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Each batch row as an 'update' of a published key or an 'insert' of a new one."""
    batch = _shape(batch)
    keys = _target_keys(target).select(*[F.col(k).alias(f"_t_{k}") for k in RATE_KEYS], "published_rows")
    cond = None
    for k in RATE_KEYS:
        c = batch[k].eqNullSafe(keys[f"_t_{k}"])
        cond = c if cond is None else cond & c
    joined = batch.join(keys, cond, "left")
    rows = F.coalesce(F.col("published_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        *RATE_KEYS,
        "salary_per_hour",
        F.when(rows > 0, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        rows.alias("published_rows"),
    )


def stale_keys(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Published keys the batch does not produce, with their row counts."""
    batch = _shape(batch)
    counts = target.groupBy(*RATE_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(batch, _keys_match(counts, batch), "left_anti")


def compare(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Every key of the batch or the table, with its published and computed rate and a status."""
    batch = _shape(batch).select(*[F.col(k).alias(f"_b_{k}") for k in RATE_KEYS], F.col("salary_per_hour").alias("computed_rate"), F.lit(True).alias("_in_batch"))
    published = _target_keys(target)
    cond = None
    for k in RATE_KEYS:
        c = published[k].eqNullSafe(batch[f"_b_{k}"])
        cond = c if cond is None else cond & c
    joined = published.join(batch, cond, "full_outer")
    in_target = F.col("published_rows").isNotNull()
    in_batch = F.col("_in_batch").isNotNull()
    all_same = F.when(
        F.col("computed_rate").isNull(), F.col("_rated") == 0
    ).otherwise(
        (F.col("_rated") == F.col("published_rows"))
        & (F.col("_min") == F.col("computed_rate"))
        & (F.col("_max") == F.col("computed_rate"))
    )
    status = (
        F.when(~in_target, F.lit("new"))
        .when(~in_batch, F.lit("stale"))
        .when(all_same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        *[F.when(in_target, F.col(k)).otherwise(F.col(f"_b_{k}")).alias(k) for k in RATE_KEYS],
        F.coalesce(F.col("published_rows"), F.lit(0)).cast("bigint").alias("published_rows"),
        F.when(F.col("published_rows") == 1, F.col("_min")).alias("published_rate"),
        "computed_rate",
        status.alias("status"),
    )
