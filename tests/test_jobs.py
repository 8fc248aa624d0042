"""Jobs that write: committed versions read back unchanged, stage counts, legacy feed."""

import pytest
from pyspark.sql import functions as F

from frames import differences, duck
from iolens.operators import reference_sql as R
from iolens.plans import jobs as J
from iolens.plans.scoring import clean_from, scored_from
from iolens.sources.publish import fresh_output_dir, publish, read_published
from iolens.sources.tables import read_legacy


def test_publish_replaces_versions_atomically(spark):
    root = fresh_output_dir(spark, "test-publish")
    publish(spark.range(3), root, "t")
    publish(spark.range(5), root, "t")
    assert read_published(spark, root, "t").count() == 5
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, "missing")


def test_star_schema_counts_match_fresh_reads(spark, small_dir):
    root = fresh_output_dir(spark, "test-star")
    scored = scored_from(spark, small_dir)
    counts = {r.table_name: r.rows_written for r in J.publish_star_schema(scored, root).collect()}
    assert counts["enriched"] == scored.count() == counts["fact_device_metrics"] + scored.where(F.col("device_id").isNull()).count()
    again = {r.table_name: r.rows_written for r in J.publish_star_schema(scored, root).collect()}
    assert again == counts
    enriched = read_published(spark, root, "enriched")
    assert dict(enriched.dtypes)["event_ts"] == "timestamp"


def test_batch_run_stage_counts(spark, small_dir):
    out = fresh_output_dir(spark, "test-batch")
    stages = {r.stage: r.rows_out for r in J.batch_quality_run(spark, f"{small_dir}/telemetry_raw.parquet", out).collect()}
    n_clean = clean_from(spark, small_dir).count()
    assert stages["read_data"] == stages["validate_data"] == 743
    assert stages["clean_data"] == stages["feature_engineering"] == stages["anomaly_detection"] == stages["root_cause"] == n_clean
    final = read_published(spark, out, "final")
    assert {"anomaly_score", "if_anomaly", "detected_anomaly", "root_cause_label"} <= set(final.columns)


def test_legacy_run_matches_sql(spark, small_dir):
    out = fresh_output_dir(spark, "test-legacy")
    got = J.legacy_quality_run(spark, read_legacy(spark, small_dir), out).toPandas()
    assert differences(got, duck(small_dir).execute(R.LEGACY_QUALITY_RUN).df()) == []
    diff = {r.column_name for r in read_published(spark, out, "schema_diff").collect()}
    assert diff == {"cpu_usage_pct", "memory_usage_pct", "io_wait_pct"}


def test_dashboard_refresh_builds_nine_charts(spark, small_dir):
    root = fresh_output_dir(spark, "test-dash")
    J.publish_star_schema(scored_from(spark, small_dir), root)
    charts = {r.chart for r in J.dashboard_refresh(spark, root).collect()}
    assert charts == set(J.CHARTS)
