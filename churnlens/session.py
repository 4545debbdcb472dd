"""Session helpers: the shared working folder and a session builder for the CLI."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder jobs use for checkpoints, models and run records.

    It is the cluster's checkpoint directory (``spark.checkpoint.dir``).  When
    the setting is absent and Spark runs in local mode, a fresh private folder
    is created and registered as the checkpoint directory; on a cluster an
    absent setting is an error, because a machine-local folder is not shared
    between executors and does not survive their loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnlens-"))
    return sc.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The shared folder for what later sessions continue, such as the state of streams.

    Spark gives each session a folder of its own under ``spark.checkpoint.dir``;
    this is the setting itself, or ``work_dir`` where it is unset.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else work_dir(spark)


def build_session(app_name: str = "churnlens", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time from measured sizes, and splits skewed join partitions.  Streaming
    state (one entry per subscriber or request id) lives in RocksDB off the
    JVM heap, so large state does not pressure executor memory.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
