"""Streaming hourly counts of kept telemetry rows and rule-flagged anomalies per device group.

Rows are flagged as the batch rules do, with z-score statistics fitted
beforehand on the whole kept table and applied as a one-row broadcast. Counts
are an event-time windowed aggregation whose state Spark keeps in the
checkpoint. Every kept row's event time lies within two hours of its arrival
and rows arrive in order, so a watermark of two hours (plus a margin) never
drops a kept row, and an hour is final once the watermark passes its end.

Only final hours are published, and a published hour never changes: a batch run
again after a stop finds its hours there and adds nothing. The last hours stay open
until :func:`close_hours` is told that the input is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import TS, ZSCORE_COLUMNS
from ..functions.exprs import count_true, round_half_even
from ..operators.detectors import fit_moments, rule_anomaly
from ..operators.features import total_iops
from ..operators.fleet import device_group_of
from ..sources.publish import publish, read_published

WATERMARK = "2 hours 6 minutes"
TARGET = "hourly_rule_counts"
TARGET_SCHEMA = "hour_start timestamp, device_group string, rows bigint, anomaly_rows bigint"


def fit_stream_moments(kept: DataFrame) -> DataFrame:
    """One-row z-score statistics of the kept rows, for :func:`start_hourly_counts`."""
    return fit_moments(kept.withColumn("total_iops", total_iops()), ZSCORE_COLUMNS)


def hourly_counts(kept_stream: DataFrame, models: DataFrame, moments: DataFrame) -> DataFrame:
    """The windowed aggregate: rows and rule anomalies per (hour, device group)."""
    flagged = rule_anomaly(kept_stream.withColumn("total_iops", total_iops()), moments=moments)
    grouped = device_group_of(flagged, models)
    return (
        grouped.withWatermark(TS, WATERMARK)
        .groupBy(F.window(TS, "1 hour").alias("w"), "device_group")
        .agg(F.count(F.lit(1)).alias("rows"), count_true(F.col("is_anomaly")).alias("anomaly_rows"))
        .select(F.col("w.start").alias("hour_start"), "device_group", "rows", "anomaly_rows")
    )


def _publish_new_hours(counts: DataFrame, target_root: str) -> None:
    """Add the hours of ``counts`` that the target doesn't have yet."""
    published = _published_hours(counts.sparkSession, target_root)
    new = counts.join(published.select("hour_start").distinct(), "hour_start", "left_anti")
    publish(published.unionByName(new), target_root, TARGET)


def _published_hours(spark: SparkSession, target_root: str) -> DataFrame:
    try:
        return read_published(spark, target_root, TARGET)
    except FileNotFoundError:
        return spark.createDataFrame([], TARGET_SCHEMA)


def start_hourly_counts(
    spark: SparkSession,
    kept_stream: DataFrame,
    models: DataFrame,
    moments: DataFrame,
    target_root: str,
    checkpoint: str,
) -> StreamingQuery:
    """Start (or resume) the hourly counter, adding final hours to the target under ``target_root``."""

    return (
        hourly_counts(kept_stream, models, moments)
        .writeStream.outputMode("append")
        .foreachBatch(lambda batch, _: _publish_new_hours(batch, target_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def close_hours(kept: DataFrame, models: DataFrame, moments: DataFrame, target_root: str) -> None:
    """Publish the hours still open in the stream, once all its input is in ``kept``.

    Hours become final in order, so the open ones are those after the last published hour;
    only their rows are read.
    """
    last = _published_hours(kept.sparkSession, target_root).agg(F.max("hour_start")).first()[0]
    if last is not None:
        kept = kept.where(F.col(TS) >= F.lit(last) + F.expr("INTERVAL 1 HOUR"))
    _publish_new_hours(hourly_counts(kept, models, moments), target_root)


def hourly_rule_counts(spark: SparkSession, target_root: str) -> DataFrame:
    """The merged hourly counts with the anomaly rate."""
    counts = read_published(spark, target_root, TARGET)
    return counts.select(
        "hour_start",
        "device_group",
        "rows",
        "anomaly_rows",
        round_half_even(F.col("anomaly_rows") / F.col("rows"), 4).alias("anomaly_rate"),
    ).orderBy("hour_start", "device_group")
