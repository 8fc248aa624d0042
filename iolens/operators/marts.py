"""Star schema and reporting marts over the scored telemetry table.

Every mart is one grouping with map-side partial aggregation. ``row_count``
and ``total_rows`` count rows with a ``run_id``, as the marts have always
reported; rates and means use every row of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LATENCY, ROW_ID, TS
from ..functions.exprs import count_true, round_half_even

FACT_COLUMNS = (
    ROW_ID,
    "run_id",
    TS,
    "device_id",
    "read_iops",
    "write_iops",
    "total_iops",
    "read_throughput_mb_s",
    "write_throughput_mb_s",
    "latency_read_p99_ms",
    LATENCY,
    "utilization_pct",
    "nvme_queue_depth",
    "cpu_usage_pct",
    "memory_usage_pct",
    "io_wait_pct",
    "host_writes_mb",
    "nand_writes_mb",
    "thermal_throttling_events",
    "write_amplification",
    "throughput_per_iop",
    "saturation_score",
    "io_mix",
    "cpu_to_io_ratio",
    "io_wait_to_latency_ratio",
    "burstiness",
    "anomaly_score",
    "if_anomaly",
    "mz_anomaly",
    "detected_anomaly",
    "root_cause_label",
    "confidence_score",
    "latency_trend",
    "latency_trend_flag",
    "latency_spike",
    "iops_spike",
)
DEVICE_KEYS = ("device_id", "device_name", "storage_tier", "soc_model")
OVERVIEW_MEANS = (
    "latency_read_p99_ms",
    LATENCY,
    "total_iops",
    "cpu_usage_pct",
    "io_wait_pct",
    "utilization_pct",
    "write_amplification",
    "saturation_score",
    "anomaly_score",
)


def _require(df: DataFrame, cols) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def _rate(flag_col: str, df: DataFrame):
    if flag_col in df.columns:
        return F.avg(F.when(F.col(flag_col), 1.0).otherwise(0.0))
    return F.lit(None).cast("double")


def fact_device_metrics(scored: DataFrame) -> DataFrame:
    """One row per scored row that has a device and a time; only the fact columns."""
    _require(scored, ["device_id", TS])
    cols = [c for c in FACT_COLUMNS if c in scored.columns]
    return scored.where(F.col("device_id").isNotNull() & F.col(TS).isNotNull()).select(*cols)


def dim_device(clean: DataFrame) -> DataFrame:
    """One row per device: name, tier and SoC of its first report (by event_ts, then record_id)."""
    _require(clean, ["device_id", TS, ROW_ID])
    first = F.min_by(
        F.struct(*[F.col(c) for c in DEVICE_KEYS[1:]]),
        F.struct(F.col(TS).isNull(), F.col(TS), F.col(ROW_ID)),
    )
    return clean.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(first.alias("_f")).select("device_id", "_f.*")


def dim_time(clean: DataFrame) -> DataFrame:
    """Calendar attributes of every distinct event time (UTC session time zone)."""
    _require(clean, [TS])
    ts = F.col(TS)
    return (
        clean.select(TS)
        .where(ts.isNotNull())
        .distinct()
        .select(
            TS,
            F.to_date(ts).alias("date"),
            F.hour(ts).alias("hour"),
            F.date_format(ts, "EEEE").alias("day_of_week"),
            F.weekofyear(ts).alias("week"),
            F.month(ts).alias("month"),
            F.year(ts).alias("year"),
        )
    )


def mart_device_overview(scored: DataFrame) -> DataFrame:
    """Per device and its attributes: rounded means, anomaly rate and row count."""
    _require(scored, DEVICE_KEYS)
    means = [round_half_even(F.avg(c), 4).alias(c) for c in OVERVIEW_MEANS if c in scored.columns]
    out = scored.groupBy(*DEVICE_KEYS).agg(
        *means,
        round_half_even(_rate("detected_anomaly", scored), 4).alias("anomaly_rate"),
        F.count("run_id").alias("row_count"),
    )
    return out.orderBy(F.desc_nulls_last("anomaly_rate"), *[F.asc_nulls_last(k) for k in DEVICE_KEYS])


def mart_anomaly_timeline(scored: DataFrame) -> DataFrame:
    """Hourly fleet counts of rows and of rows flagged by each detector, with the combined rate."""
    _require(scored, [TS])
    flags = [c for c in ("detected_anomaly", "if_anomaly", "mz_anomaly", "is_anomaly") if c in scored.columns]
    out = (
        scored.where(F.col(TS).isNotNull())
        .groupBy(F.date_trunc("hour", F.col(TS)).alias("hour_bucket"))
        .agg(F.count("run_id").alias("total_rows"), *[count_true(F.col(f)).alias(f) for f in flags])
    )
    return out.withColumn(
        "anomaly_rate", round_half_even(F.try_divide(F.col("detected_anomaly").cast("double"), F.nullif(F.col("total_rows"), F.lit(0))), 4)
    ).orderBy("hour_bucket")


def mart_root_cause(scored: DataFrame) -> DataFrame:
    """Per root-cause label: row count, mean confidence, anomaly rate and mean anomaly score."""
    _require(scored, ["root_cause_label"])
    out = (
        scored.where(F.col("root_cause_label").isNotNull())
        .groupBy("root_cause_label")
        .agg(
            F.count("run_id").alias("row_count"),
            round_half_even(F.avg("confidence_score"), 4).alias("confidence_score"),
            round_half_even(_rate("detected_anomaly", scored), 4).alias("anomaly_rate"),
            round_half_even(F.avg("anomaly_score") if "anomaly_score" in scored.columns else F.lit(None), 4).alias("anomaly_score"),
        )
    )
    return out.orderBy(F.desc("row_count"), "root_cause_label")
