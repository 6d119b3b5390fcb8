"""Spark session settings and the shared folder used to cut lineage."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every query in this library assumes: UTC wall clock so that
# zone-less timestamps never shift, adaptive execution for runtime re-planning
# and skew splitting, and no web UI. Listing a table partitioned by day runs
# as a Spark job with one task per folder by default; a few dozen tasks each
# listing many folders finish the same listing with far less task overhead.
# Streaming state (the distinct keys inside a watermark) lives in RocksDB off
# the JVM heap, so it can exceed executor memory; changelog checkpointing
# uploads only each micro-batch's changes instead of a state snapshot.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tallyframe", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster pass the cluster's master and a shuffle partition count sized
    so one partition holds roughly 128-256 MB of shuffled data.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must survive lost executors write intermediate tables and
    streaming progress below this folder. It is read from the session
    (``spark.checkpoint.dir``) or the context's checkpoint directory. A session
    in one local process may go without: it gets a new temporary folder, which
    it keeps. On a cluster a missing folder is an error, because executors
    cannot read each other's disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "no checkpoint folder configured: set spark.checkpoint.dir to a shared path")
        root = tempfile.mkdtemp(prefix="tallyframe-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_root(spark: SparkSession, explicit: str | None = None) -> str:
    """Where a job writes its tables and progress: the folder the caller
    passes, or the shared checkpoint folder."""
    return explicit.rstrip("/") if explicit else checkpoint_root(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder, set from the session when missing.

    ``DataFrame.checkpoint`` writes to the context's checkpoint folder. When
    the context has none, it is set below the session's shared folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = f"{checkpoint_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root
