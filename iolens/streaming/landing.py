"""Incremental landing of collector CSV files with Structured Streaming.

The file source remembers which files it has read in its checkpoint, and the
Parquet file sink commits each micro-batch in its own metadata log, so a job
stopped at any moment and restarted lands every line exactly once: a file is
either in a committed batch or is read again. Readers of the landing table
(``spark.read.parquet``) see only committed batches. ``availableNow`` processes
whatever has arrived and stops, which suits a scheduled job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.landing import CSV_OPTIONS, LANDED_SCHEMA, na_to_null


def landing_stream(spark: SparkSession, incoming_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines of every CSV file that appears under ``incoming_dir``, oldest files first."""
    reader = spark.readStream.options(**CSV_OPTIONS).schema(LANDED_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return na_to_null(reader.csv(incoming_dir))


def start_landing(
    spark: SparkSession,
    incoming_dir: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start (or resume) landing new files into the Parquet table at ``table_dir``."""
    return (
        landing_stream(spark, incoming_dir, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_dir)
    )


def landed_per_file(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per source file: lines landed and the smallest and largest record_id."""
    landed = spark.read.parquet(table_dir)
    return (
        landed.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows_landed"), F.min("record_id").alias("first_record_id"), F.max("record_id").alias("last_record_id"))
        .orderBy("source_file")
    )
