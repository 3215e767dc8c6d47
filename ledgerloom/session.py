"""Spark session configuration and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Use UTC for day, week and month boundaries.
    "spark.sql.session.timeZone": "UTC",
    # Raise on overflow instead of returning null, and format decimals without scientific notation.
    "spark.sql.ansi.enabled": "true",
    # The exact arithmetic in functions.decimals relies on Spark's default result types.
    "spark.sql.decimalOperations.allowPrecisionLoss": "true",
    # Unlike INT96, these timestamps have column statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed partitions in shuffle joins, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Defaults for sessions created by the library; callers may override them.
DEFAULT_SETTINGS = {
    # Unattended jobs do not need the Spark UI.
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch compiles more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

TASK_ROWS_SETTING = "spark.ledgerloom.taskRows"
DEFAULT_TASK_ROWS = 250_000


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("ledgerloom").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return prepare(builder.getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    # Cap file listing parallelism; Spark would otherwise launch one task per path.
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism(spark)
    )
    return spark


def parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows to process sequentially in a single task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives the loss of any executor.

    Only a local session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, scoped to this application."""
    return f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"
