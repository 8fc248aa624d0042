"""Cleaning landed telemetry as a stream, in arrival order.

Each micro-batch is parsed, rows that cannot be trusted in arrival order are
quarantined (no parseable event time, an event time more than five minutes after the
row's arrival or before the year 2000, or one more than two hours before the arrival), and
the rest are merged into the cleaned table by :class:`KeyedCleanTable`: the first arrival of a
``(device_id, event_ts)`` key wins and later repeats are dropped however late
they come. The stream's checkpoint records which input each batch id covers;
the table's commit markers make re-running a batch id after a restart a no-op,
so a restart neither repeats nor loses rows.

Late rows can be merged afterwards with :func:`merge_late_rows`; rows with missing or
faulty times stay in quarantine with their reason.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import TS
from ..operators.quality import OLDEST
from ..plans.incremental import LATE, KeyedCleanTable
from ..sources.landing import LANDED_SCHEMA

LATE_SECONDS = 2 * 3600
EARLY_SECONDS = 5 * 60


def quarantine_split(parsed: DataFrame, late_s: int = LATE_SECONDS, early_s: int = EARLY_SECONDS) -> tuple[DataFrame, DataFrame]:
    """(eligible rows, quarantined rows with a reason)."""
    lag = F.unix_micros("ingested_at") - F.unix_micros(TS)
    reason = (
        F.when(F.col(TS).isNull(), F.lit("missing_event_ts"))
        .when(F.col(TS) < F.lit(OLDEST), F.lit("clock_fault"))
        .when(lag > F.lit(late_s * 1_000_000), F.lit(LATE))
        .when(lag < F.lit(-early_s * 1_000_000), F.lit("clock_fault"))
    )
    tagged = parsed.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def landed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Landed Parquet files as a stream, oldest first."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_stream_clean(
    spark: SparkSession,
    source: DataFrame,
    table_root: str,
    checkpoint: str,
) -> StreamingQuery:
    """Start (or resume) cleaning ``source`` into the cleaned table under ``table_root``.

    Spark numbers batches from 0 for every checkpoint, so a batch is known by its checkpoint
    and its number: a resumed stream skips what it committed, and another stream adds its rows.
    """
    table = KeyedCleanTable(spark, table_root)
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id=f"{stream}-{batch_id:020d}", quarantine=quarantine_split)

    return (
        source.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def cleaned_table(spark: SparkSession, table_root: str) -> DataFrame:
    return KeyedCleanTable(spark, table_root).table()


def merge_late_rows(spark: SparkSession, table_root: str) -> bool:
    """Bring the rows held back for lateness into the cleaned table; False when there were none.

    The table is then what cleaning all rows but the faulty ones at once would give.
    """
    return KeyedCleanTable(spark, table_root).backfill(LATE)


def quarantine_summary(quarantined: DataFrame, landed: DataFrame) -> DataFrame:
    """Per arrival day and reason: the rows held back, and their share of all rows that landed that day."""
    day = F.to_date("ingested_at").alias("arrival_date")
    held = quarantined.groupBy(day, "reason").agg(F.count(F.lit(1)).alias("rows"))
    arrived = landed.groupBy(day).agg(F.count(F.lit(1)).alias("landed"))
    return held.join(arrived, "arrival_date").select("arrival_date", "reason", "rows", (F.col("rows") / F.col("landed")).alias("share"))
