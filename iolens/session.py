"""Session helpers: a configured local session for tests and tools, and the
reliable checkpoint folder used to cut lineage.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library should carry.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "iolens") -> SparkSession:
    """A local session with UTC time, AQE on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in SESSION_DEFAULTS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Uses the folder the session already names (``spark.checkpoint.dir`` or one set
    on the context). Only a local-mode session without one gets a fresh private
    folder; a cluster session without a shared folder is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="iolens-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder; reliable checkpoints need one")


def materialize(df: DataFrame) -> DataFrame:
    """Write df to the reliable checkpoint folder and return a DataFrame reading it.

    This both cuts lineage (so a lost executor re-reads rather than recomputes)
    and pins any run-time decision made while producing df, such as range bounds.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write df as Parquet below the reliable checkpoint folder and return a DataFrame reading it.

    For intermediate tables whose order and partitions don't matter. The files are smaller
    than a checkpoint's, and the optimizer starts afresh: a checkpoint hands on every
    condition known of its rows, and in loops these grow until planning takes longer than the work.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: int = 1 << 22) -> Iterator[None]:
    """Let Spark hand rows to Python in Arrow batches of about `size` bytes, for queries run inside the block.

    Batches are limited by rows otherwise, so long texts would take much memory, in the
    executor's own process and in Python.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(size))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def session_timezone_utc(spark: SparkSession) -> None:
    """Times are reported in UTC; calendar functions follow the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
