"""Named result tables over a data folder: each function takes (spark, data_dir).

These are the entry points a scheduler or a notebook calls. Each builds one
lazy plan from the landed telemetry in ``data_dir``; nothing is computed until
the caller acts on the returned DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CLAMP_RULES, DETECTOR_FEATURES, LATENCY, NUMERIC_COLUMNS, PROFILE_COLUMNS, ROW_ID, TELEMETRY_COLUMNS, TS, RollingParams
from ..operators import cleaning as C
from ..operators import dashboard as D
from ..operators import detectors as A
from ..operators import devices as DV
from ..operators import features as FE
from ..operators import marts as M
from ..operators import profiling as P
from ..operators import quality as Q
from ..operators import runs as RU
from ..operators.drift import feature_drift_weekly
from ..operators.forest import fit_forest, median_impute
from ..operators.incidents import incident_log
from ..operators.saved_detectors import fit_detectors, load_detectors, save_detectors
from ..session import materialize
from ..sources.publish import fresh_output_dir, publish, read_published
from ..sources.tables import read_legacy, read_raw
from .scoring import clean_from, detect, featured_from, labelled, row_features_from, scored_from, standin_forest, utc

FEATURE_TABLE_COLUMNS = (ROW_ID, *FE.FEATURE_ORDER)
DETECTOR_TABLE_COLUMNS = (ROW_ID, *DETECTOR_FEATURES)
# Telemetry before this time trains the detectors that score what comes later.
TRAINED_UNTIL = datetime(2026, 4, 15, tzinfo=timezone.utc)
# Stricter rules than the fleet's own, for a line of high-end devices.
HIGH_END_RULES = Q.QualityRules(
    expected_columns=(*[c for c in TELEMETRY_COLUMNS if c != "run_id"], "firmware_version"),
    numeric_columns=(LATENCY, "cpu_usage_pct", "nvme_queue_depth"),
    ranges={LATENCY: (1.0, 100.0), "cpu_usage_pct": (None, 90.0), "nvme_queue_depth": (2.0, None)},
    categories={"soc_model": ("M1", "M2"), "storage_tier": ("512GB", "1TB")},
)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    utc(spark)
    return read_raw(spark, data_dir)


# ------------------------------------------------------------------ cleaning
def coerced_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and the fourteen numeric fields parsed to double."""
    return C.coerce_numeric(_raw(spark, data_dir)).select(ROW_ID, *NUMERIC_COLUMNS)


def coerced_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and the event time parsed to a UTC instant."""
    return C.coerce_timestamp(_raw(spark, data_dir)).select(ROW_ID, TS)


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first landed row of each (device_id, event_ts) key."""
    parsed = C.coerce_timestamp(_raw(spark, data_dir).select(ROW_ID, "device_id", TS))
    return C.dedupe_keep_first(parsed)


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that have both an event time and a write latency."""
    parsed = C.coerce(_raw(spark, data_dir))
    return C.drop_incomplete(parsed).select(ROW_ID, TS, LATENCY)


def clamped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven range-clipped numeric columns of every row."""
    parsed = C.coerce_numeric(_raw(spark, data_dir))
    return C.clamp_ranges(parsed).select(ROW_ID, *CLAMP_RULES.keys())


def filled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device categories with missing or empty text labelled unknown."""
    return C.fill_unknown(_raw(spark, data_dir)).select(ROW_ID, "device_name", "storage_tier", "soc_model")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, typed telemetry table."""
    return clean_from(spark, data_dir)


def rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row that cleaning removes, with its reason."""
    return C.clean_rejects(_raw(spark, data_dir))


# ------------------------------------------------------------------ features
def efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.disk_efficiency(clean_from(spark, data_dir)).select(ROW_ID, "write_amplification", "throughput_per_iop")


def saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.saturation_score(clean_from(spark, data_dir)).select(ROW_ID, "saturation_score")


def workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.workload_behavior(clean_from(spark, data_dir)).select(
        ROW_ID, "total_iops", "io_mix", "cpu_to_io_ratio", "io_wait_to_latency_ratio"
    )


def fleet_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide trailing 30-row statistics of write latency and total IOPS."""
    clean = FE.workload_behavior(clean_from(spark, data_dir))
    return FE.rolling_table(clean, trend=False).select(ROW_ID, *FE.ROLLING_FEATURES)


def device_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device trailing 30-row statistics of write latency and total IOPS."""
    clean = FE.workload_behavior(clean_from(spark, data_dir))
    return FE.rolling_table(clean, partition_by=["device_id"], trend=False).select(ROW_ID, "device_id", *FE.ROLLING_FEATURES)


def device_time_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device statistics of write latency and total IOPS over the last 30 minutes."""
    return FE.rolling_by_time(clean_from(spark, data_dir))


def landing_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time-series features in the order telemetry landed, as someone watching the feed saw them."""
    return FE.select_features(clean_from(spark, data_dir), [ROW_ID, *FE.TS_COLUMNS], order_by=[ROW_ID])


def weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each detector feature has moved, week by week, from the period the detectors were trained on."""
    return feature_drift_weekly(featured_from(spark, data_dir, [TS, *DETECTOR_FEATURES]), TRAINED_UNTIL)


def burstiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return featured_from(spark, data_dir, [ROW_ID, "burstiness"])


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and the twelve engineered features."""
    return featured_from(spark, data_dir, FEATURE_TABLE_COLUMNS)


def latency_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = FE.workload_behavior(clean_from(spark, data_dir))
    return FE.rolling_table(clean, value_cols={"latency": LATENCY}, trend=True).select(ROW_ID, "latency_trend")


def trend_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return featured_from(spark, data_dir, [ROW_ID, "latency_trend_flag"])


def spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return featured_from(spark, data_dir, [ROW_ID, "latency_spike", "iops_spike"])


def time_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return featured_from(spark, data_dir, [ROW_ID, *FE.TS_COLUMNS])


def time_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.ts_summary(featured_from(spark, data_dir, ["latency_trend_flag", "latency_spike", "iops_spike"]))


def latency_sigma_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.sigma_spikes(C.coerce(_raw(spark, data_dir)), RollingParams())


def latency_rolling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.rolling_profile(C.coerce(_raw(spark, data_dir)), RollingParams())


def flagged_rows_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.flagged_timeline(featured_from(spark, data_dir, [ROW_ID, TS, "device_id", LATENCY, "total_iops", *FE.TS_COLUMNS]))


# ------------------------------------------------------------------ detection
def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    featured = featured_from(spark, data_dir, DETECTOR_TABLE_COLUMNS)
    return median_impute(featured, DETECTOR_FEATURES).select(ROW_ID, *DETECTOR_FEATURES)


def forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained forest's node table with each split's feature name and the score cut-off."""
    model, _ = fit_forest(featured_from(spark, data_dir, DETECTOR_TABLE_COLUMNS))
    return model.node_frame(spark)


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scores = fit_forest(featured_from(spark, data_dir, DETECTOR_TABLE_COLUMNS))
    return scores.select(ROW_ID, "anomaly_score", "if_anomaly")


def zscore_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.zscore_fit(featured_from(spark, data_dir, DETECTOR_TABLE_COLUMNS))


def zscore_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.zscore_detect(featured_from(spark, data_dir, DETECTOR_TABLE_COLUMNS)).select(ROW_ID, "mz_max_zscore", "mz_anomaly")


def both_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    out = detect(featured_from(spark, data_dir, DETECTOR_TABLE_COLUMNS), forest="train")
    return out.select(ROW_ID, "anomaly_score", "if_anomaly", "mz_max_zscore", "mz_anomaly", "detected_anomaly")


def saved_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both detectors fitted on past telemetry, saved, loaded again and applied to later telemetry."""
    featured = featured_from(spark, data_dir, [TS, *DETECTOR_TABLE_COLUMNS])
    root = fresh_output_dir(spark, "detectors")
    save_detectors(fit_detectors(featured.where(F.col(TS) < F.lit(TRAINED_UNTIL))), spark, root)
    return load_detectors(spark, root).score(featured.where(F.col(TS) >= F.lit(TRAINED_UNTIL)))


def detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.detection_summary(scored_from(spark, data_dir, columns=[]))


def score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.score_statistics(scored_from(spark, data_dir, columns=[]))


def threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.threshold_rules(row_features_from(spark, data_dir)).select(
        ROW_ID, "rule_high_write_latency", "rule_high_cpu", "rule_io_contention"
    )


def column_zscore_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..config import ZSCORE_COLUMNS

    out = A.column_zscores(row_features_from(spark, data_dir))
    return out.select(ROW_ID, *[f"z_{c}" for c in ZSCORE_COLUMNS], "zscore_anomaly")


def compound_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.compound_rules(row_features_from(spark, data_dir)).select(
        ROW_ID, "disk_issue", "compute_issue", "suspicious_low_signal_high_latency"
    )


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rule_anomaly(row_features_from(spark, data_dir)).select(ROW_ID, "is_anomaly")


def rule_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rule_anomaly_rate(A.rule_anomaly(row_features_from(spark, data_dir)))


def detector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.detector_comparison(scored_from(spark, data_dir, columns=[]))


# ------------------------------------------------------------------ root cause
def root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.root_cause_label(row_features_from(spark, data_dir)).select(ROW_ID, "root_cause_label", "confidence_score")


def root_cause_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.root_cause_summary(A.root_cause_label(row_features_from(spark, data_dir)))


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-latency reports gathered into one row per disturbance of a device."""
    return incident_log(A.root_cause_label(clean_from(spark, data_dir)))


def coarse_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.coarse_root_cause(row_features_from(spark, data_dir)).select(ROW_ID, "root_cause")


def cause_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = A.coarse_root_cause(labelled(row_features_from(spark, data_dir)))
    return P.value_counts(df, ["root_cause_label", "root_cause"])


def confidence_description(spark: SparkSession, data_dir: str) -> DataFrame:
    df = A.root_cause_label(row_features_from(spark, data_dir))
    return P.describe_column(df, "confidence_score", "root_cause_label")


# ------------------------------------------------------------------ profiling
def distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_distribution(featured_from(spark, data_dir, PROFILE_COLUMNS))


def approx_distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_distribution(featured_from(spark, data_dir, PROFILE_COLUMNS), approximate=True)


def skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_skew(P.profile_distribution(featured_from(spark, data_dir, PROFILE_COLUMNS)))


def correlation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_correlation(row_features_from(spark, data_dir))


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_groups(row_features_from(spark, data_dir))


def top_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profile_top_groups(P.profile_groups(row_features_from(spark, data_dir)))


# ------------------------------------------------------------------ quality
def schema_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_schema_diff(
        spark, {"telemetry_raw": read_raw(spark, data_dir), "telemetry_legacy": read_legacy(spark, data_dir)}
    )


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_coercion_report(_raw(spark, data_dir))


def null_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_null_by_column(Q.coerced_table(_raw(spark, data_dir)))


def null_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_null_summary(Q.coerced_table(_raw(spark, data_dir)))


def null_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_null_mask(Q.coerced_table(_raw(spark, data_dir)))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_exact_duplicates(Q.coerced_table(_raw(spark, data_dir), keep_id=False))


def key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_key_duplicates(Q.coerced_table(_raw(spark, data_dir)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_near_duplicates(Q.coerced_table(_raw(spark, data_dir)))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_range_violations(_raw(spark, data_dir))


def category_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_category_violations(_raw(spark, data_dir))


def timestamp_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_timestamp_checks(_raw(spark, data_dir))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_score(_raw(spark, data_dir))


def quality_score_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_score_by_file(_raw(spark, data_dir))


def quality_score_by_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dq_score_by_collector(_raw(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validation result as (check, subject, value) rows."""
    return Q.dq_report(_raw(spark, data_dir)).long_view()


def quality_by_own_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry checked and scored against the rules of high-end devices."""
    report, _ = Q.check_by_rules(_raw(spark, data_dir).select(*TELEMETRY_COLUMNS), HIGH_END_RULES)
    return report


# ------------------------------------------------------------------ marts
def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_from(spark, data_dir)


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table as published: sorted by device and time within each file."""
    fact = M.fact_device_metrics(scored_from(spark, data_dir))
    work = fresh_output_dir(spark, "fact-table")
    publish(fact, work, "fact_device_metrics", sort_within=["device_id", TS])
    return read_published(spark, work, "fact_device_metrics")


def device_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_device(clean_from(spark, data_dir))


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_time(clean_from(spark, data_dir))


def device_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mart_device_overview(scored_from(spark, data_dir, columns=["run_id", *M.DEVICE_KEYS, "utilization_pct"]))


def anomaly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mart_anomaly_timeline(scored_from(spark, data_dir, columns=["run_id", TS]))


def root_cause_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mart_root_cause(scored_from(spark, data_dir, columns=["run_id"]))


# ------------------------------------------------------------------ dashboard
def device_anomaly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.device_anomaly_rate(scored_from(spark, data_dir, columns=["run_id", "device_name"]))


def latency_vs_iops_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.device_latency_vs_iops(scored_from(spark, data_dir, columns=["run_id", "device_name"]))


def soc_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.soc_breakdown(M.mart_device_overview(scored_from(spark, data_dir, columns=["run_id", *M.DEVICE_KEYS, "utilization_pct"])))


def storage_tier_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.storage_tier_breakdown(M.mart_device_overview(scored_from(spark, data_dir, columns=["run_id", *M.DEVICE_KEYS, "utilization_pct"])))


def detector_timeline_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.detector_timeline(M.mart_anomaly_timeline(scored_from(spark, data_dir, columns=["run_id", TS])))


def hourly_score_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.score_box_by_hour(materialize(standin_forest(clean_from(spark, data_dir)).select(TS, "anomaly_score")))


def approx_hourly_score_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.approx_score_box_by_hour(materialize(standin_forest(clean_from(spark, data_dir)).select(TS, "anomaly_score")))


def root_cause_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.root_cause_breakdown(M.mart_root_cause(scored_from(spark, data_dir, columns=["run_id"])))


def cause_score_box(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_from(spark, data_dir, columns=["run_id"])
    return D.score_box_by_cause(s, M.mart_root_cause(s))


def spike_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.flag_heatmap(scored_from(spark, data_dir, columns=[TS, "latency_spike", "latency_trend_flag"]))



# ------------------------------------------------------------------ fleet, runs and fault log
def device_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.fleet import anomaly_rate_by_device_group
    from ..sources.tables import read_models

    return anomaly_rate_by_device_group(labelled(row_features_from(spark, data_dir)), read_models(spark, data_dir))


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.fleet import run_health_summary
    from ..sources.tables import read_runs

    return run_health_summary(labelled(row_features_from(spark, data_dir)), read_runs(spark, data_dir))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.fleet import arrival_lag_daily

    return arrival_lag_daily(C.coerce_timestamp(_raw(spark, data_dir)))


def device_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.fleet import device_daily_health

    return device_daily_health(labelled(row_features_from(spark, data_dir)))


def _with_scenario(spark: SparkSession, data_dir: str, frame: DataFrame) -> DataFrame:
    from ..operators.fleet import with_fault_scenario
    from ..sources.tables import read_faults

    return with_fault_scenario(frame, read_faults(spark, data_dir))


def fault_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.fleet import fault_window_latency_profile

    return fault_window_latency_profile(_with_scenario(spark, data_dir, clean_from(spark, data_dir)))


def cause_vs_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.fleet import root_cause_vs_injected_faults

    labelled_clean = A.root_cause_label(clean_from(spark, data_dir))
    return root_cause_vs_injected_faults(_with_scenario(spark, data_dir, labelled_clean))


def forest_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.fleet import detector_recall

    detected = detect(featured_from(spark, data_dir, [*DETECTOR_TABLE_COLUMNS, "run_id", "device_id", TS]), forest="train")
    return detector_recall(_with_scenario(spark, data_dir, detected))


def firmware_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.fleet import anomaly_rate_by_firmware
    from ..sources.tables import read_runs

    return anomaly_rate_by_firmware(labelled(row_features_from(spark, data_dir)), read_runs(spark, data_dir))


def device_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Megabytes written per device and day, and its write amplification to date."""
    return DV.device_wear_daily(clean_from(spark, data_dir))


def repaired_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device names, storage tiers and SoCs with invalid values replaced by the device's usual ones."""
    from ..sources.tables import read_models

    return DV.device_attribute_repair(clean_from(spark, data_dir), read_models(spark, data_dir))


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's median feature values against those of its device group."""
    from ..sources.tables import read_models

    return DV.device_peer_outliers(row_features_from(spark, data_dir), read_models(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of a test run in which a device sent no usable report."""
    from ..sources.tables import read_runs

    return RU.run_reporting_gaps(C.coerce_timestamp(_raw(spark, data_dir)), read_runs(spark, data_dir))


def run_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each completed run against the previous one of its kind, without rows of injected faults."""
    from ..operators.fleet import NONE_SCENARIO
    from ..sources.tables import read_runs

    rows = _with_scenario(spark, data_dir, row_features_from(spark, data_dir))
    return RU.run_regression_check(rows.where(F.col("scenario") == NONE_SCENARIO), read_runs(spark, data_dir))


def tuned_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thresholds at which each signal finds injected faults best."""
    from ..operators.fault_learning import signal_threshold_tuning

    scored = A.zscore_detect(featured_from(spark, data_dir, [*DETECTOR_TABLE_COLUMNS, "run_id", "device_id", TS]))
    return signal_threshold_tuning(_with_scenario(spark, data_dir, scored))


def fault_recall_by_device_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each detector catches injected faults, per device group and scenario."""
    from ..operators.fault_learning import fault_recall_by_group
    from ..operators.fleet import device_group_of
    from ..sources.tables import read_models

    featured = featured_from(spark, data_dir, [*DETECTOR_TABLE_COLUMNS, "run_id", "device_id", "device_name", TS])
    detected = _with_scenario(spark, data_dir, detect(A.rule_anomaly(featured), forest="train"))
    return fault_recall_by_group(device_group_of(detected, read_models(spark, data_dir)))


def learned_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later telemetry labelled by a saved model that learned from earlier fault injections.

    The model's precision and recall per scenario are written beside it.
    """
    from pyspark.ml import PipelineModel

    from ..operators.fault_learning import CAUSE_FEATURES, cause_accuracy, fit_cause_model, label_causes

    featured = featured_from(spark, data_dir, [ROW_ID, "run_id", "device_id", TS, *CAUSE_FEATURES])
    known = _with_scenario(spark, data_dir, featured)
    root = fresh_output_dir(spark, "causes")
    fit_cause_model(known.where(F.col(TS) < F.lit(TRAINED_UNTIL))).write().save(f"{root}/model")
    later = known.where(F.col(TS) >= F.lit(TRAINED_UNTIL))
    predicted = materialize(label_causes(PipelineModel.load(f"{root}/model"), later))
    cause_accuracy(predicted.join(later.select(ROW_ID, "scenario"), ROW_ID)).write.parquet(f"{root}/accuracy")
    return predicted


# ------------------------------------------------------------------ dirty test copies
def _clean_with_count(spark: SparkSession, data_dir: str):
    clean = materialize(clean_from(spark, data_dir))
    return clean, clean.count()


def planted_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.faults import SCENARIO_COLUMNS, inject_scenarios

    clean, n = _clean_with_count(spark, data_dir)
    return inject_scenarios(clean, 42, n).select(ROW_ID, "scenario", *SCENARIO_COLUMNS)


def planted_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.cleaning import CLEAN_COLUMNS
    from ..operators.faults import inject_nulls

    clean, n = _clean_with_count(spark, data_dir)
    return inject_nulls(clean, 42, n=n).select(*CLEAN_COLUMNS)


def planted_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.faults import inject_bad_tokens

    clean, n = _clean_with_count(spark, data_dir)
    return inject_bad_tokens(clean, 42, n=n).select(ROW_ID, *NUMERIC_COLUMNS)


def planted_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.faults import OUT_OF_RANGE, inject_out_of_range

    clean, n = _clean_with_count(spark, data_dir)
    return inject_out_of_range(clean, 42, n=n).select(ROW_ID, *OUT_OF_RANGE.keys())


def planted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.faults import inject_bad_categories

    clean, n = _clean_with_count(spark, data_dir)
    return inject_bad_categories(clean, 42, n=n).select(ROW_ID, "device_name", "storage_tier", "soc_model")


def planted_bad_times(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.faults import inject_bad_timestamps

    clean, n = _clean_with_count(spark, data_dir)
    return inject_bad_timestamps(clean, 42, n=n).select(ROW_ID, TS)


def planted_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.faults import inject_duplicates

    clean, n = _clean_with_count(spark, data_dir)
    return inject_duplicates(clean, 42, n=n).select(ROW_ID, "copy_of")


def shuffled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.faults import shuffle_rows

    return shuffle_rows(clean_from(spark, data_dir), 42).select("old_record_id", ROW_ID)


def corrupted_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.faults import corrupt_table

    clean, _ = _clean_with_count(spark, data_dir)
    return corrupt_table(clean, 42)


# ------------------------------------------------------------------ jobs that write outputs
def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and marts into a fresh output folder; rows per written table."""
    from .jobs import publish_star_schema

    return publish_star_schema(scored_from(spark, data_dir), fresh_output_dir(spark, "star-schema"))


def batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch quality job over the landing table; rows passed on per stage."""
    from ..sources.tables import RAW, table_path
    from .jobs import batch_quality_run

    return batch_quality_run(spark, table_path(data_dir, RAW), fresh_output_dir(spark, "batch-run"))


def analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from .jobs import analysis_run

    return analysis_run(spark, data_dir, fresh_output_dir(spark, "analysis-run"))


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts, then rebuild the dashboard's chart tables from the published copies."""
    from .jobs import dashboard_refresh, publish_star_schema

    root = fresh_output_dir(spark, "dashboard")
    publish_star_schema(scored_from(spark, data_dir), root)
    return dashboard_refresh(spark, root)


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from .jobs import profile_summary

    out = fresh_output_dir(spark, "profile")
    return profile_summary(spark, featured_from(spark, data_dir), f"{out}/profile_distribution")


def legacy_union(spark: SparkSession, data_dir: str) -> DataFrame:
    from .jobs import legacy_feed_union

    return legacy_feed_union(_raw(spark, data_dir), read_legacy(spark, data_dir))


def legacy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from .jobs import legacy_quality_run

    utc(spark)
    return legacy_quality_run(spark, read_legacy(spark, data_dir), fresh_output_dir(spark, "legacy-run"))
