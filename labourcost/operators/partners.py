"""Employees whose clock-ins coincide suspiciously often.

Two employees are partners if they share enough of the minutes at which they clocked in.
At busy minutes everyone meets everyone, so most pairs of employees share some and are no
partners.  Employees are therefore dealt into groups of bounded size.  Every two groups
meet in a task, which counts in memory what their members share and returns partners alone.
Other pairs are never written or shuffled, and no partner is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labourcost.operators.typed import parse_clock_columns
from labourcost.session import fresh_dir

LEAST_SHARED = 3
SHARE_OF_ALL = 10
EMPLOYEES_AT_ONCE = 1_000
CLOCK_INS_AT_ONCE = 500_000
PAIRS_AT_ONCE = 2_000_000
ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"


def clock_ins(timesheets: DataFrame) -> DataFrame:
    """Distinct days and minutes at which each employee checked in."""
    named = timesheets.where(F.col("employee_id").isNotNull() & F.col("date").isNotNull())
    parsed = parse_clock_columns(named.select("employee_id", "date", "checkin"), {"checkin": "checkin_s"})
    minute = F.floor(F.col("checkin_s") / 60).cast("int").alias("minute")
    return parsed.where(F.col("checkin_s").isNotNull()).select("employee_id", "date", minute).distinct()


def _groups(spark: SparkSession, clocked: DataFrame) -> DataFrame:
    """Employees with enough clock-ins to have partners, in rows of about as many as fit a task."""
    people, size = clocked.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("moments")), F.lit(0))).first()
    groups = 1 + max(people // EMPLOYEES_AT_ONCE, size // CLOCK_INS_AT_ONCE)
    group = F.pmod(F.xxhash64("employee_id"), F.lit(groups)).alias("group")
    dealt = clocked.where(F.size("moments") >= LEAST_SHARED).groupBy(group)
    location = fresh_dir(spark, "clock-in-groups")
    dealt = dealt.agg(F.collect_list(F.struct("employee_id", "moments")).alias("members"))
    dealt.write.parquet(location)
    return spark.read.schema(dealt.schema).parquet(location)


def _shared(sizes: list[np.ndarray], moments: list[np.ndarray]) -> np.ndarray:
    """How many moments each member of one group shares with each of another."""
    who = [np.repeat(np.arange(len(size)), size) for size in sizes]
    order = np.argsort(moments[1])
    others, met = who[1][order], moments[1][order]
    first = np.searchsorted(met, moments[0])
    crowd = np.searchsorted(met, moments[0], "right") - first
    ends = np.cumsum(crowd)
    shared = np.zeros(len(sizes[0]) * len(sizes[1]), np.int64)
    start = 0
    while start < len(crowd):
        before = ends[start] - crowd[start]
        stop = max(start + 1, int(np.searchsorted(ends, before + PAIRS_AT_ONCE, "right")))
        some = crowd[start:stop]
        at = np.arange(some.sum()) + np.repeat(first[start:stop] - (ends[start:stop] - some - before), some)
        shared += np.bincount(np.repeat(who[0][start:stop], some) * len(sizes[1]) + others[at], minlength=len(shared))
        start = stop
    return shared.reshape(len(sizes[0]), len(sizes[1]))


def _partners(spark: SparkSession, groups: DataFrame) -> DataFrame:
    """Every two partners ``a`` and ``b`` once, with the clock-ins they ``shared`` and had ``together``."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for same, *sides in zip(part.column(0).to_pylist(), part.column(1), part.column(2), strict=True):
                (a, held_a), (b, held_b) = (side.values.flatten() for side in sides)
                sizes = [held.value_lengths().to_numpy() for held in (held_a, held_b)]
                shared = _shared(sizes, [held.flatten().to_numpy() for held in (held_a, held_b)])
                together = sizes[0][:, None].astype(np.int64) + sizes[1] - shared
                close = (shared >= LEAST_SHARED) & (shared * SHARE_OF_ALL >= together)
                at, other = np.nonzero(np.triu(close, 1) if same else close)
                columns = [a.take(pa.array(at)), b.take(pa.array(other)), pa.array(shared[at, other]), pa.array(together[at, other])]
                yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "shared", "together"])

    first, second = groups.toDF("group_a", "members_a"), groups.toDF("group_b", "members_b").hint("shuffle_replicate_nl")
    met = first.join(second, F.col("group_a") <= F.col("group_b"))
    met = met.select((F.col("group_a") == F.col("group_b")).alias("same"), "members_a", "members_b")
    found = met.mapInArrow(batches, "a bigint, b bigint, shared bigint, together bigint")
    location = fresh_dir(spark, "clocking-partners")
    before = spark.conf.get(ROWS_AT_ONCE)
    spark.conf.set(ROWS_AT_ONCE, "1")  # each row holds two whole groups
    try:
        found.write.parquet(location)
    finally:
        spark.conf.set(ROWS_AT_ONCE, before)
    return spark.read.schema(found.schema).parquet(location)


def clocking_partners(timesheets: DataFrame) -> DataFrame:
    """Every employee with a clock-in, how many partners they have and the closest one.

    Partners share at least three clock-ins and a tenth of all that the two have together.
    Of equally close partners the smallest id is named; the last three columns are NULL without any.
    """
    spark = timesheets.sparkSession
    moment = F.unix_date("date").cast("bigint") * 1440 + F.col("minute")
    clocked = clock_ins(timesheets).groupBy("employee_id").agg(F.collect_list(moment).alias("moments"))
    location = fresh_dir(spark, "clock-ins")
    clocked.write.parquet(location)
    clocked = spark.read.schema(clocked.schema).parquet(location)
    partners = _partners(spark, _groups(spark, clocked)).withColumn("similarity", F.col("shared") / F.col("together"))
    sides = F.array(*[F.struct(F.col(x).alias("me"), F.col(y).alias("other")) for x, y in ("ab", "ba")])
    closest = F.struct((-F.col("similarity")).alias("distance"), "other", "shared")
    partners = (
        partners.select(F.inline(sides), "shared", "similarity")
        .groupBy("me")
        .agg(F.count(F.lit(1)).alias("partners"), F.min(closest).alias("closest"))
    )
    sizes = clocked.select("employee_id", F.size("moments").cast("bigint").alias("clock_ins"))
    return sizes.join(partners, F.col("employee_id") == F.col("me"), "left").select(
        "employee_id",
        "clock_ins",
        F.coalesce("partners", F.lit(0)).cast("bigint").alias("partners"),
        F.col("closest.other").alias("closest_id"),
        F.col("closest.shared").alias("shared"),
        (-F.col("closest.distance")).alias("similarity"),
    )
