"""Session defaults and the shared folder that jobs keep their state and outputs in."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming deduplication keeps every event id seen; RocksDB keeps that state on local
    # disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_settings(total_cores: int, scan_split_mb: int = 256) -> dict[str, str]:
    """Settings for large inputs on a cluster with ``total_cores`` executor cores.

    Shuffles start with enough partitions for every core several times over and adaptive
    execution coalesces them to about 256 MB each, so partitions fit in executor memory
    whatever the data size; skewed join partitions are split; file scans read splits of
    ``scan_split_mb`` so that a task's input stays bounded.
    """
    return {
        "spark.sql.shuffle.partitions": str(total_cores * 3),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(total_cores * 6),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": f"{scan_split_mb}m",
    }


def build_session(
    app_name: str = "shoreline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with UTC time, adaptive execution and no web UI.

    On a cluster leave ``master`` unset so that spark-submit decides; the shuffle
    partition count should then be sized to the data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor reaches (HDFS, S3,
    a network mount); a cluster session without it is refused. Only a local session
    without it, as in tests, gets a private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to storage that every executor reaches")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoreline-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/shoreline/{name}-{uuid.uuid4().hex[:12]}"


def load_table(spark: SparkSession, tables_dir: str, name: str):
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
