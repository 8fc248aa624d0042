"""Batch jobs that read a landed table, run the whole analysis and write their outputs.

* ``publish_star_schema``: fact, both dimensions, three marts and the enriched table.
* ``batch_quality_run``: validate, clean, derive features, run both detectors,
  label root causes, write every output and per-stage row counts and durations.
* ``analysis_run``: validation, profiling, rules, time-series flags, both
  detectors, root causes and the star schema, over the parsed table.
* ``dashboard_refresh``: reload the published marts and enriched table and
  rebuild the dashboard's chart tables.
* ``legacy_quality_run``: the batch job for the older typed feed.

Outputs are published as committed versions (see :mod:`sources.publish`), so a
rerun replaces the previous outputs without readers ever seeing half a table.
The enriched table is checkpointed once and every output reads it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ROW_ID, TELEMETRY_COLUMNS, ForestParams, RollingParams
from ..functions.exprs import round_half_even
from ..operators import cleaning as C
from ..operators import dashboard as D
from ..operators import marts as M
from ..operators import profiling as P
from ..operators import quality as Q
from ..operators.detectors import root_cause_label, rule_anomaly
from ..operators.features import build_features
from ..session import materialize
from ..sources.landing import read_landed
from ..sources.publish import publish, read_published
from .scoring import SCORED_COLUMNS, detect, utc

STAR_TABLES = (
    "enriched",
    "fact_device_metrics",
    "dim_device",
    "dim_time",
    "mart_device_overview",
    "mart_anomaly_timeline",
    "mart_root_cause",
)


def _counts_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    # One row per written table or stage: bounded by the job's fixed outputs.
    return spark.createDataFrame(rows, schema)


def publish_star_schema(scored: DataFrame, root: str) -> DataFrame:
    """Write the seven star-schema tables under ``root``; (table_name, rows_written) from fresh reads."""
    spark = scored.sparkSession
    enriched = materialize(scored)
    tables = {
        "enriched": enriched,
        "fact_device_metrics": M.fact_device_metrics(enriched),
        "dim_device": M.dim_device(enriched),
        "dim_time": M.dim_time(enriched),
        "mart_device_overview": M.mart_device_overview(enriched),
        "mart_anomaly_timeline": M.mart_anomaly_timeline(enriched),
        "mart_root_cause": M.mart_root_cause(enriched),
    }
    rows = []
    for name, df in tables.items():
        sort = ["device_id", "event_ts"] if name == "fact_device_metrics" else None
        publish(df, root, name, sort_within=sort)
        back = read_published(spark, root, name, schema=df.schema)
        rows.append((name, back.count()))
    return _counts_frame(spark, rows, "table_name string, rows_written long")


@dataclass
class StageClock:
    """Rows passed on and seconds spent per stage."""

    rows: list = field(default_factory=list)
    last: float = field(default_factory=time.time)

    def mark(self, stage: str, rows_out: int) -> None:
        now = time.time()
        self.rows.append((stage, int(rows_out), round(now - self.last, 3)))
        self.last = now


def batch_quality_run(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    contamination: float = 0.1,
    zscore_threshold: float = 3.0,
    seed: int = 42,
    input_format: str = "parquet",
) -> DataFrame:
    """The batch job; returns (stage, rows_out) and writes score, cleaned, final and stage tables."""
    utc(spark)
    clock = StageClock()
    raw = read_landed(spark, input_path, input_format)
    n = raw.count()
    clock.mark("read_data", n)

    publish(Q.dq_score(raw), output_dir, "data_quality_score")
    clock.mark("validate_data", n)

    clean = materialize(C.clean_telemetry(raw))
    publish(clean, output_dir, "cleaned")
    n_clean = clean.count()
    clock.mark("clean_data", n_clean)

    featured = materialize(build_features(clean, RollingParams(), trend=False))
    clock.mark("feature_engineering", featured.count())

    params = ForestParams(contamination=contamination, seed=seed)
    detected = materialize(detect(featured, forest="train", forest_params=params, zscore_threshold=zscore_threshold))
    clock.mark("anomaly_detection", detected.count())

    final = root_cause_label(detected)
    publish(final, output_dir, "final")
    clock.mark("root_cause", read_published(spark, output_dir, "final").count())

    stages = _counts_frame(spark, clock.rows, "stage string, rows_out long, seconds double")
    publish(stages, output_dir, "stage_metrics")
    return stages.select("stage", "rows_out")


def analysis_run(spark: SparkSession, data_dir: str, output_dir: str, seed: int = 42) -> DataFrame:
    """Validate, profile, flag, detect, label and publish the star schema; (artifact, rows) of every output."""
    utc(spark)
    raw = read_landed(spark, data_dir, "table")
    report = Q.dq_report(raw)
    parsed = materialize(report.parsed)
    featured = materialize(build_features(parsed, RollingParams(), trend=True))
    prof = P.profile_report(featured, output_path=f"{output_dir}/profile_distribution")
    flagged = root_cause_label(rule_anomaly(featured))
    scored = detect(flagged, forest="train", forest_params=ForestParams(seed=seed))
    scored = scored.select(*[c for c in SCORED_COLUMNS if c in scored.columns])
    published = publish_star_schema(scored, output_dir)
    parts = [
        ("quality_checks", report.long_view().count()),
        ("profile_distribution", prof.distribution.count()),
        ("profile_skew", prof.skew.count()),
        ("profile_correlation", prof.correlation.count()),
        ("profile_groups", prof.groups.count()),
    ] + [(r["table_name"], r["rows_written"]) for r in published.collect()]
    return _counts_frame(spark, parts, "artifact string, rows long")


CHARTS = (
    "device_anomaly_rate",
    "device_latency_vs_iops",
    "soc_breakdown",
    "storage_tier_breakdown",
    "detector_timeline",
    "score_box_by_hour",
    "root_cause_breakdown",
    "score_box_by_cause",
    "flag_heatmap",
)


def dashboard_tables(root: str, spark: SparkSession) -> dict[str, DataFrame]:
    """The nine chart tables from the published marts and enriched table."""
    enriched = read_published(spark, root, "enriched")
    overview = read_published(spark, root, "mart_device_overview")
    timeline = read_published(spark, root, "mart_anomaly_timeline")
    causes = read_published(spark, root, "mart_root_cause")
    return {
        "device_anomaly_rate": D.device_anomaly_rate(enriched),
        "device_latency_vs_iops": D.device_latency_vs_iops(enriched),
        "soc_breakdown": D.soc_breakdown(overview),
        "storage_tier_breakdown": D.storage_tier_breakdown(overview),
        "detector_timeline": D.detector_timeline(timeline),
        "score_box_by_hour": D.score_box_by_hour(enriched),
        "root_cause_breakdown": D.root_cause_breakdown(causes),
        "score_box_by_cause": D.score_box_by_cause(enriched, causes),
        "flag_heatmap": D.flag_heatmap(enriched),
    }


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and publish the chart tables; (chart, rows) of each."""
    utc(spark)
    rows = []
    for name, df in dashboard_tables(root, spark).items():
        publish(df, f"{root}/dashboard", name)
        rows.append((name, read_published(spark, f"{root}/dashboard", name).count()))
    return _counts_frame(spark, rows, "chart string, rows long")


def legacy_feed_union(raw: DataFrame, legacy: DataFrame) -> DataFrame:
    """Coerced current telemetry and the typed legacy feed in one typed table, by column name."""
    current = C.coerce(raw).select(F.lit("current").alias("feed"), ROW_ID, *TELEMETRY_COLUMNS)
    old = C.coerce(legacy).withColumn("feed", F.lit("legacy"))
    old = old.select("feed", ROW_ID, *[c for c in TELEMETRY_COLUMNS if c in old.columns])
    return current.unionByName(old, allowMissingColumns=True).select("feed", ROW_ID, *TELEMETRY_COLUMNS)


def legacy_quality_run(spark: SparkSession, legacy: DataFrame, output_dir: str) -> DataFrame:
    """Schema and quality checks, cleaning and root causes for the legacy feed."""
    utc(spark)
    publish(Q.dq_schema_diff(spark, {"telemetry_legacy": legacy}), output_dir, "schema_diff")
    publish(Q.dq_score(legacy), output_dir, "data_quality_score")
    clean = C.clean_telemetry(legacy, unique_ids=False)
    publish(clean, output_dir, "cleaned")
    labelled = root_cause_label(read_published(spark, output_dir, "cleaned"))
    return (
        labelled.groupBy("root_cause_label")
        .agg(F.count(F.lit(1)).alias("count"), round_half_even(F.avg("confidence_score"), 3).alias("mean_confidence"))
        .orderBy(F.desc("count"), "root_cause_label")
    )


def profile_summary(spark: SparkSession, featured: DataFrame, output_path: str) -> DataFrame:
    """Run the profiling report, writing the distribution; (section, rows) of each part."""
    prof = P.profile_report(featured, output_path=output_path)
    rows = [
        ("distribution", prof.distribution.count()),
        ("skew", prof.skew.count()),
        ("correlation", prof.correlation.count()),
        ("groups", prof.groups.count()),
    ]
    return _counts_frame(spark, rows, "section string, rows long")

