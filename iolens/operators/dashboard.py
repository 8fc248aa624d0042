"""The tables behind the fleet dashboard's charts.

Each chart table is an aggregate over the enriched table or a projection of a
mart; only small results leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import LATENCY, TS
from ..functions.exprs import count_true
from .quantiles import approx_quantiles, exact_quantiles

NO_NAME = "(no device name)"


def _rate(c: str):
    return F.avg(F.when(F.col(c), 1.0).otherwise(0.0))


def device_anomaly_rate(scored: DataFrame) -> DataFrame:
    """Per device name: anomaly rate, row count, mean write latency and a severity band."""
    out = scored.groupBy("device_name").agg(
        _rate("detected_anomaly").alias("anomaly_rate"),
        F.count("run_id").alias("row_count"),
        F.avg(LATENCY).alias("mean_latency"),
    )
    severity = F.when(F.col("anomaly_rate") > 0.15, "high").when(F.col("anomaly_rate") > 0.05, "medium").otherwise("low")
    return out.select(
        F.coalesce(F.col("device_name"), F.lit(NO_NAME)).alias("device_name"),
        "anomaly_rate",
        "row_count",
        "mean_latency",
        severity.alias("severity"),
    ).orderBy("anomaly_rate", "device_name")


def device_latency_vs_iops(scored: DataFrame) -> DataFrame:
    """Per device name: mean total IOPS, mean write latency and anomaly rate; incomplete groups dropped."""
    out = scored.groupBy("device_name").agg(
        F.avg("total_iops").alias("total_iops"),
        F.avg(LATENCY).alias(LATENCY),
        _rate("detected_anomaly").alias("anomaly_rate"),
    )
    return out.dropna(subset=["total_iops", LATENCY, "anomaly_rate"]).select(
        "device_name", F.substring("device_name", 1, 14).alias("label"), "total_iops", LATENCY, "anomaly_rate"
    )


def soc_breakdown(overview: DataFrame) -> DataFrame:
    """Per SoC: plain means of the overview mart's latency, IOPS and anomaly rate."""
    return (
        overview.where(F.col("soc_model").isNotNull())
        .groupBy("soc_model")
        .agg(F.avg(LATENCY).alias(LATENCY), F.avg("total_iops").alias("total_iops"), F.avg("anomaly_rate").alias("anomaly_rate"))
        .orderBy(F.desc_nulls_last("anomaly_rate"), "soc_model")
    )


def storage_tier_breakdown(overview: DataFrame) -> DataFrame:
    """Per storage tier: plain mean of the overview mart's latency and anomaly rate in percent."""
    return (
        overview.where(F.col("storage_tier").isNotNull())
        .groupBy("storage_tier")
        .agg(F.avg(LATENCY).alias(LATENCY), (F.avg("anomaly_rate") * F.lit(100.0)).alias("anomaly_rate_pct"))
        .orderBy("storage_tier")
    )


def detector_timeline(timeline: DataFrame) -> DataFrame:
    """Hourly anomaly rate in percent with the forest and z-score counts."""
    return timeline.select(
        "hour_bucket", (F.col("anomaly_rate") * F.lit(100.0)).alias("anomaly_rate_pct"), "if_anomaly", "mz_anomaly"
    ).orderBy("hour_bucket")


def root_cause_breakdown(mart: DataFrame) -> DataFrame:
    """Per label: row count, anomaly rate in percent and mean confidence, by count ascending."""
    return mart.select(
        "root_cause_label", "row_count", (F.col("anomaly_rate") * F.lit(100.0)).alias("anomaly_rate_pct"), "confidence_score"
    ).orderBy("row_count", "root_cause_label")


def box_stats(
    long: DataFrame, group_by: Sequence[str], approximate: bool = False, accuracy: int = 1000, few_groups: bool = False
) -> DataFrame:
    """Box-plot statistics of ``value`` per group: n, quartiles, whiskers within 1.5 IQR, outliers.

    Say ``few_groups`` if a fixed list bounds the groups: their quartiles are then sent to the
    values, and a group with most of the rows is not gathered for the join.
    """
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    if approximate:
        qs = approx_quantiles(long, probs, group_by, accuracy=accuracy)
    else:
        qs = exact_quantiles(long, probs, group_by)
    fences = qs.withColumns(
        {
            "_lo": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
        }
    )
    # One row per group joins back to its values; AQE broadcasts it when it is small.
    bounds = fences.select(*group_by, "_lo", "_hi")
    joined = long.join(F.broadcast(bounds) if few_groups else bounds, list(group_by))
    v = F.col("value")
    ends = joined.groupBy(*group_by).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
        count_true((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"),
    )
    return fences.drop("_lo", "_hi").join(ends, list(group_by))


def _hourly_scores(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("anomaly_score").isNotNull() & F.col(TS).isNotNull()).select(
        F.date_trunc("hour", F.col(TS)).alias("hour_bucket"), F.col("anomaly_score").cast("double").alias("value")
    )


def score_box_by_hour(scored: DataFrame) -> DataFrame:
    """Box-plot statistics of the anomaly score for every hour, labelled MM-dd HH:mm."""
    box = box_stats(_hourly_scores(scored), ["hour_bucket"])
    return box.select(
        "hour_bucket",
        F.date_format("hour_bucket", "MM-dd HH:mm").alias("label"),
        "n",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "outliers",
    ).orderBy("hour_bucket")


def approx_score_box_by_hour(scored: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Hourly box-plot statistics with sketch quartiles, for long histories."""
    box = box_stats(_hourly_scores(scored), ["hour_bucket"], approximate=True, accuracy=accuracy)
    return box.select("hour_bucket", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers").orderBy("hour_bucket")


def score_box_by_cause(scored: DataFrame, mart: DataFrame) -> DataFrame:
    """Box-plot statistics of the anomaly score and the largest z-score per root-cause label."""
    metrics = [m for m in ("anomaly_score", "mz_max_zscore") if m in scored.columns]
    long = (
        scored.where(F.col("root_cause_label").isNotNull())
        .select("root_cause_label", *[F.col(m).cast("double").alias(m) for m in metrics])
        .unpivot(["root_cause_label"], metrics, "metric", "value")
        .where(F.col("value").isNotNull())
    )
    box = box_stats(long, ["root_cause_label", "metric"], few_groups=True)
    # The mart has one row per label: a bounded table.
    ranks = mart.select(
        "root_cause_label",
        F.row_number().over(Window.orderBy(F.desc("row_count"), "root_cause_label")).cast("int").alias("rank"),
    )
    return box.join(ranks, "root_cause_label", "left").select(
        "root_cause_label", "metric", "rank", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    ).orderBy("rank", "metric")


def flag_heatmap(scored: DataFrame) -> DataFrame:
    """Share of rows with a latency spike and with a trend flag, by root-cause label and UTC hour of day."""
    return (
        scored.where(F.col(TS).isNotNull())
        .groupBy("root_cause_label", F.hour(TS).alias("hour"))
        .agg(_rate("latency_spike").alias("latency_spike_rate"), _rate("latency_trend_flag").alias("trend_flag_rate"))
        .orderBy("root_cause_label", "hour")
    )
