"""Every SQL-stated result table equals its Spark query on the supplied tables."""

import pytest

from frames import differences, duck
from iolens.operators import reference_sql as R
from iolens.plans import views as V

CASES = {
    "coerce_numeric": (V.coerced_numbers, R.COERCE_NUMERIC),
    "coerce_timestamp": (V.coerced_times, R.COERCE_TIMESTAMP),
    "dedupe_keep_first": (V.first_rows, R.DEDUPE_KEEP_FIRST),
    "drop_incomplete": (V.complete_rows, R.DROP_INCOMPLETE),
    "clamp_ranges": (V.clamped_values, R.CLAMP_RANGES),
    "fill_unknown": (V.filled_categories, R.FILL_UNKNOWN),
    "clean_telemetry": (V.cleaned, R.CLEAN_TELEMETRY),
    "clean_rejects": (V.rejected, R.CLEAN_REJECTS),
    "build_features": (V.features, R.BUILD_FEATURES),
    "rolling_stats_by_device": (V.device_rolling, R.ROLLING_STATS_BY_DEVICE),
    "rolling_slope": (V.latency_slope, R.ROLLING_SLOPE),
    "ts_features": (V.time_series_features, R.TS_FEATURES),
    "ts_summary": (V.time_series_summary, R.TS_SUMMARY),
    "sigma_spikes": (V.latency_sigma_spikes, R.SIGMA_SPIKES),
    "rolling_profile": (V.latency_rolling_profile, R.ROLLING_PROFILE),
    "flagged_timeline": (V.flagged_rows_timeline, R.FLAGGED_TIMELINE),
    "median_impute": (V.imputed_features, R.MEDIAN_IMPUTE),
    "zscore_fit": (V.zscore_model, R.ZSCORE_FIT),
    "column_zscores": (V.column_zscore_flags, R.COLUMN_ZSCORES),
    "rule_anomaly_rate": (V.rule_rate, R.RULE_ANOMALY_RATE),
    "detector_comparison": (V.detector_counts, R.DETECTOR_COMPARISON),
    "root_cause_summary": (V.root_cause_counts, R.ROOT_CAUSE_SUMMARY),
    "value_counts": (V.cause_value_counts, R.VALUE_COUNTS),
    "describe_confidence": (V.confidence_description, R.DESCRIBE_CONFIDENCE),
    "profile_distribution": (V.distribution_profile, R.PROFILE_DISTRIBUTION),
    "profile_skew": (V.skew_profile, R.PROFILE_SKEW),
    "profile_correlation": (V.correlation_profile, R.PROFILE_CORRELATION),
    "profile_groups": (V.group_profile, R.PROFILE_GROUPS),
    "profile_top_groups": (V.top_group_profile, R.PROFILE_TOP_GROUPS),
    "dq_coercion_report": (V.coercion_report, R.DQ_COERCION_REPORT),
    "dq_null_by_column": (V.null_percentages, R.DQ_NULL_BY_COLUMN),
    "dq_null_summary": (V.null_summary, R.DQ_NULL_SUMMARY),
    "dq_exact_duplicates": (V.exact_duplicates, R.DQ_EXACT_DUPLICATES),
    "dq_key_duplicates": (V.key_duplicates, R.DQ_KEY_DUPLICATES),
    "dq_near_duplicates": (V.near_duplicates, R.DQ_NEAR_DUPLICATES),
    "dq_range_violations": (V.range_violations, R.DQ_RANGE_VIOLATIONS),
    "dq_category_violations": (V.category_violations, R.DQ_CATEGORY_VIOLATIONS),
    "dq_timestamp_checks": (V.timestamp_checks, R.DQ_TIMESTAMP_CHECKS),
    "dq_score": (V.quality_score, R.DQ_SCORE),
    "dq_score_by_file": (V.quality_score_by_file, R.DQ_SCORE_BY_FILE),
    "scored_telemetry": (V.scored, R.SCORED_TELEMETRY),
    "fact_device_metrics": (V.fact_table, R.FACT_DEVICE_METRICS),
    "dim_device": (V.device_dimension, R.DIM_DEVICE),
    "dim_time": (V.time_dimension, R.DIM_TIME),
    "mart_device_overview": (V.device_overview, R.MART_DEVICE_OVERVIEW),
    "mart_anomaly_timeline": (V.anomaly_timeline, R.MART_ANOMALY_TIMELINE),
    "mart_root_cause": (V.root_cause_mart, R.MART_ROOT_CAUSE),
    "device_anomaly_rate": (V.device_anomaly_chart, R.DEVICE_ANOMALY_RATE),
    "device_latency_vs_iops": (V.latency_vs_iops_chart, R.DEVICE_LATENCY_VS_IOPS),
    "soc_breakdown": (V.soc_chart, R.SOC_BREAKDOWN),
    "storage_tier_breakdown": (V.storage_tier_chart, R.STORAGE_TIER_BREAKDOWN),
    "detector_timeline": (V.detector_timeline_chart, R.DETECTOR_TIMELINE),
    "score_box_by_hour": (V.hourly_score_box, R.SCORE_BOX_BY_HOUR),
    "root_cause_breakdown": (V.root_cause_chart, R.ROOT_CAUSE_BREAKDOWN),
    "score_box_by_cause": (V.cause_score_box, R.SCORE_BOX_BY_CAUSE),
    "flag_heatmap": (V.spike_heatmap, R.FLAG_HEATMAP),
    "anomaly_rate_by_device_group": (V.device_group_rates, R.ANOMALY_RATE_BY_DEVICE_GROUP),
    "run_health_summary": (V.run_health, R.RUN_HEALTH_SUMMARY),
    "arrival_lag_daily": (V.arrival_lag, R.ARRIVAL_LAG_DAILY),
    "device_daily_health": (V.device_daily, R.DEVICE_DAILY_HEALTH),
    "fault_window_latency_profile": (V.fault_window_profile, R.FAULT_WINDOW_LATENCY_PROFILE),
    "root_cause_vs_injected_faults": (V.cause_vs_faults, R.ROOT_CAUSE_VS_INJECTED_FAULTS),
    "anomaly_rate_by_firmware": (V.firmware_rates, R.ANOMALY_RATE_BY_FIRMWARE),
    "rolling_stats_by_device_time": (V.device_time_rolling, R.ROLLING_STATS_BY_DEVICE_TIME),
    "landing_order_ts_features": (V.landing_order_features, R.LANDING_ORDER_TS_FEATURES),
    "feature_drift_weekly": (V.weekly_drift, R.FEATURE_DRIFT_WEEKLY),
    "incident_log": (V.incidents, R.INCIDENT_LOG),
    "own_rules_quality_run": (V.quality_by_own_rules, R.OWN_RULES_QUALITY),
    "signal_threshold_tuning": (V.tuned_thresholds, R.SIGNAL_THRESHOLD_TUNING),
    "device_wear_daily": (V.device_wear, R.DEVICE_WEAR_DAILY),
    "device_attribute_repair": (V.repaired_attributes, R.DEVICE_ATTRIBUTE_REPAIR),
    "device_peer_outliers": (V.peer_outliers, R.DEVICE_PEER_OUTLIERS),
    "run_reporting_gaps": (V.reporting_gaps, R.RUN_REPORTING_GAPS),
    "run_regression_check": (V.run_regressions, R.RUN_REGRESSION_CHECK),
    "detection_summary": (V.detection_counts, R.DETECTION_SUMMARY),
    "score_statistics": (V.score_stats, R.SCORE_STATISTICS),
    "dq_null_mask": (V.null_mask, R.DQ_NULL_MASK),
    "dq_score_by_collector": (V.quality_score_by_collector, R.DQ_SCORE_BY_COLLECTOR),
    "profile_report": (V.profile_job, R.PROFILE_REPORT),
    "legacy_feed_union": (V.legacy_union, R.LEGACY_FEED_UNION),
    "legacy_quality_run": (V.legacy_job, R.LEGACY_QUALITY_RUN),
}


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, con, name):
    query, sql = CASES[name]
    got = query(spark, small_dir).toPandas()
    want = con.execute(sql).df()
    assert differences(got, want) == []


@pytest.mark.parametrize("name", ["clean_telemetry", "build_features", "scored_telemetry", "dq_near_duplicates", "rolling_stats_by_device", "rolling_stats_by_device_time", "feature_drift_weekly", "incident_log"])
def test_matches_reference_sql_mid_scale(spark, mid_dir, name):
    query, sql = CASES[name]
    got = query(spark, mid_dir).toPandas()
    want = duck(mid_dir).execute(sql).df()
    assert differences(got, want) == []
