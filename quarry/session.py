"""Session settings shared by jobs, tests and the command line."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew-join
# splitting, and Arrow for the few pandas stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "quarry") -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("QUARRY_DRIVER_MEMORY", "8g"))
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """For local sessions: use ``spark.checkpoint.dir`` if set, else a fresh private folder."""
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="quarry-checkpoint-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that ``checkpoint()`` writes to.

    On a cluster this is the folder the cluster names in ``spark.checkpoint.dir``;
    it must be set, since a folder local to one machine would not survive the
    loss of that machine.  A local-mode session without the setting gets a
    private folder, as everything then runs on one machine anyway.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if spark.sparkContext.master.startswith("local"):
        return ensure_checkpoint_dir(spark)
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def table_path(folder: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str):
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(folder, name))
