"""Spark session settings and the shared work folder.

Broadcasting is decided only from measured sizes.  Planning-time estimates
(file sizes of compressed Parquet) can understate a table many times over, so
estimate-based broadcasting is switched off; adaptive query execution turns a
sort-merge join into a broadcast join only when the smaller side's actual
shuffle output is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
It also splits skewed join partitions and coalesces small shuffle partitions
towards the advisory size, so ``spark.sql.shuffle.partitions`` can be set
high for the largest stage without producing tiny tasks elsewhere.

Streaming state lives in RocksDB, so the per-employee-month state of a long
history spills to local disk and checkpoints incrementally instead of being
held on the JVM heap.
"""

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.hive.manageFilesourcePartitions": "false",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "labourcost", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When a local session names none, a fresh local folder is made the context's
    checkpoint folder, so later calls agree.  On a cluster the setting is required:
    executors would each write to a folder of that name on their own disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="labourcost-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, for one run's tables."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"

