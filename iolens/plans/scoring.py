"""From landed telemetry to the featured and scored tables.

``featured_table`` is clean telemetry with the row-wise, rolling and
time-series features. ``scored_table`` adds the rule flags, the multivariate
z-score detector, root causes and forest columns. The forest is either trained
(``forest="train"``) or replaced by a deterministic stand-in derived from write
latency (``forest="standin"``), which makes every reporting aggregate exactly
reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DETECTOR_FEATURES, LATENCY, ROW_ID, ForestParams, RollingParams
from ..functions.exprs import flag
from ..operators.cleaning import clean_telemetry
from ..operators.detectors import root_cause_label, rule_anomaly, zscore_detect
from ..operators.features import build_features, row_features, select_features
from ..operators.forest import fit_forest
from ..session import materialize
from ..sources.tables import read_raw

SCORED_COLUMNS = (
    "record_id",
    "run_id",
    "event_ts",
    "device_id",
    "device_name",
    "storage_tier",
    "soc_model",
    "read_iops",
    "write_iops",
    "total_iops",
    "read_throughput_mb_s",
    "write_throughput_mb_s",
    "latency_read_p99_ms",
    "latency_write_p99_ms",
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
    "mz_max_zscore",
    "mz_anomaly",
    "detected_anomaly",
    "is_anomaly",
    "root_cause_label",
    "confidence_score",
    "latency_trend",
    "latency_trend_flag",
    "latency_spike",
    "iops_spike",
)


def utc(spark: SparkSession) -> None:
    """Calendar parts and hour buckets are reported in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def clean_from(spark: SparkSession, data_dir: str) -> DataFrame:
    utc(spark)
    return clean_telemetry(read_raw(spark, data_dir))


def row_features_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean telemetry with the row-wise features of a data folder, for results without rolling columns.

    Nothing is written on the way, so Spark reads and computes only the columns a result uses.
    """
    return row_features(clean_from(spark, data_dir))


def featured_table(clean: DataFrame, params: RollingParams = RollingParams(), block_rows: int | None = None) -> DataFrame:
    """Clean telemetry with the twelve features and the time-series columns."""
    return build_features(clean, params, trend=True, block_rows=block_rows)


def featured_from(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The featured table of a data folder, or the named columns of it, written once.

    Results that need a few columns name them, so that only these are sorted for the rolling
    frames and written. The whole table starts from a written copy of the cleaned rows, which
    feed the range sort, its sampling pass and the join back of the rolling columns.
    """
    if columns is not None:
        return materialize(select_features(clean_from(spark, data_dir), columns))
    return materialize(featured_table(materialize(clean_from(spark, data_dir))))


def labelled(featured: DataFrame) -> DataFrame:
    """Rule flags, is_anomaly and root-cause labels on the featured table."""
    return root_cause_label(rule_anomaly(featured))


def standin_forest(df: DataFrame) -> DataFrame:
    """A deterministic stand-in for the forest: score = min(1, write latency / 200)."""
    score = F.least(F.lit(1.0), F.col(LATENCY) / F.lit(200.0))
    return df.withColumn("anomaly_score", score).withColumn("if_anomaly", flag(F.col("anomaly_score") > F.lit(0.5)))


def detect(featured: DataFrame, forest: str = "standin", forest_params: ForestParams = ForestParams(), zscore_threshold: float = 3.0) -> DataFrame:
    """Both detectors and ``detected_anomaly`` (either flag); a trained forest reads ``featured`` several times."""
    z = zscore_detect(featured, DETECTOR_FEATURES, zscore_threshold)
    if forest == "train":
        _, scores = fit_forest(featured, forest_params)
        z = z.join(scores, ROW_ID)
    else:
        z = standin_forest(z)
    return z.withColumn("detected_anomaly", F.col("if_anomaly") | F.col("mz_anomaly"))


def scored_table(featured: DataFrame, forest: str = "standin", forest_params: ForestParams = ForestParams()) -> DataFrame:
    """The enriched table behind the star schema, marts and dashboards."""
    out = detect(labelled(featured), forest, forest_params)
    return out.select(*[c for c in SCORED_COLUMNS if c in out.columns])


def scored_from(spark: SparkSession, data_dir: str, forest: str = "standin", columns: Sequence[str] | None = None) -> DataFrame:
    """The enriched table of a data folder; with ``columns``, only these and what the detectors use or add."""
    needed = None if columns is None else (ROW_ID, *DETECTOR_FEATURES, *columns)
    return scored_table(featured_from(spark, data_dir, needed), forest)
