"""Spark session defaults and the shared working folder for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (reading times are instants and
# wall-clock conversions name their zone); adaptive execution for runtime
# re-planning of joins, partition counts and skewed partitions; streaming state
# in RocksDB with changelog checkpoints, so large state (deduplication keys,
# running totals) lives off-heap and only changes are written per batch.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let Spark delete lineage checkpoints once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sizing_for_input(input_bytes: int, target_partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Shuffle settings for an input of ``input_bytes``, to pass to :func:`build_session`.

    Starts shuffles with about one partition per ``target_partition_bytes``
    of input (at least 200), lets adaptive execution coalesce small ones
    towards the same size, and splits scans at the same size, so no task's
    partition outgrows executor memory and every stage can spill.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "shoreflow", **conf: str) -> SparkSession:
    """A session with :data:`SESSION_DEFAULTS` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting must point to shared storage, since executors
    can be lost at any time; a missing setting is an error there. Only a
    local session without one (a laptop run or a test) gets a fresh local
    folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoreflow-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """``df`` computed once and written to the checkpoint folder, with its lineage cut.

    Used where a plan reads the same derived rows twice (a self-join over a
    parsed feed): a reliable checkpoint on shared storage survives lost
    executors, unlike a cache or a local checkpoint.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")  # nothing reads the shuffle files behind a checkpoint again
    try:
        return df.select("*").checkpoint(eager=True)  # the setting holds for frames made under it
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
