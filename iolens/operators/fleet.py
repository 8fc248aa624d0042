"""Fleet reports that join telemetry with the lab's run registry, fault log and model catalog.

* The model catalog is a fixed, tiny table and is broadcast.
* The run registry and the fault log grow with the data, so they are joined
  with ordinary shuffle joins; AQE turns them into broadcasts at run time when
  they are small and splits skewed partitions (the bench rig's run) otherwise.
* Fault windows are an equi-join on (device_id, run_id) with a range condition
  on the event time; the lowest injection_id wins where windows overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import LATENCY, ROW_ID, TS
from ..functions.exprs import count_true, round_half_even, safe_ratio

NONE_SCENARIO = "none"


def _top_non_normal(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, the most frequent root_cause_label other than normal; ties to the alphabetically first."""
    counts = (
        df.where(F.col("root_cause_label").isNotNull() & (F.col("root_cause_label") != F.lit("normal")))
        .groupBy(*keys, "root_cause_label")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return counts.groupBy(*keys).agg(
        F.min_by("root_cause_label", F.struct((-F.col("_c")).alias("c"), F.col("root_cause_label").alias("l"))).alias("top_cause")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on keys where NULL equals NULL; the right side's keys are renamed first so none is ambiguous."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def device_group_of(df: DataFrame, models: DataFrame, name_col: str = "device_name") -> DataFrame:
    """The catalog's device_group of the exactly matching model name, else 'unknown'."""
    catalog = models.select(F.col("model_name").alias("_model"), F.col("device_group").alias("_group"))
    # The model catalog is a fixed, small table.
    joined = df.join(F.broadcast(catalog), df[name_col] == catalog["_model"], "left")
    return joined.withColumn("device_group", F.coalesce(F.col("_group"), F.lit("unknown"))).drop("_model", "_group")


def anomaly_rate_by_device_group(labelled: DataFrame, models: DataFrame) -> DataFrame:
    """Rule-based anomaly rate and high-latency share per catalog device group."""
    grouped = device_group_of(labelled, models)
    out = grouped.groupBy("device_group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("device_id").alias("devices"),
        count_true(F.col("is_anomaly")).alias("anomaly_rows"),
        count_true(F.col("root_cause_label") != F.lit("normal")).alias("high_latency_rows"),
    )
    return out.withColumn("anomaly_rate", round_half_even(F.col("anomaly_rows") / F.col("rows"), 4)).orderBy("device_group")


def run_health_summary(labelled: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: registration details, telemetry volume, devices, time span, anomalies and top cause."""
    with_run = labelled.where(F.col("run_id").isNotNull())
    stats = with_run.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("device_id").alias("devices"),
        F.min(TS).alias("first_event_ts"),
        F.max(TS).alias("last_event_ts"),
        count_true(F.col("is_anomaly")).alias("anomaly_rows"),
    )
    top = _top_non_normal(with_run, ["run_id"])
    reg = runs.select("run_id", "status", "test_type", "firmware_version")
    out = reg.join(stats, "run_id", "full").join(top, "run_id", "left")
    return out.select(
        "run_id",
        "status",
        "test_type",
        "firmware_version",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("devices"), F.lit(0)).cast("long").alias("devices"),
        "first_event_ts",
        "last_event_ts",
        F.coalesce(F.col("anomaly_rows"), F.lit(0)).cast("long").alias("anomaly_rows"),
        "top_cause",
    ).orderBy("run_id")


def arrival_lag_daily(parsed: DataFrame, late_after_s: int = 7200, early_before_s: int = 300) -> DataFrame:
    """Per UTC arrival day: lines, lines with a usable time, late and early lines, largest delay."""
    lag = F.unix_micros("ingested_at") - F.unix_micros(TS)
    has_ts = F.col(TS).isNotNull()
    early = has_ts & (lag < F.lit(-early_before_s * 1_000_000))
    late = has_ts & (lag > F.lit(late_after_s * 1_000_000))
    out = parsed.groupBy(F.to_date("ingested_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        count_true(has_ts).alias("parsed_rows"),
        count_true(late).alias("late_rows"),
        count_true(early).alias("early_rows"),
        F.max(F.when(has_ts & ~early, lag)).alias("_max_lag"),
    )
    # Whole seconds, truncated toward zero.
    secs = F.when(F.col("_max_lag") >= 0, F.floor(F.col("_max_lag") / 1_000_000)).otherwise(F.ceil(F.col("_max_lag") / 1_000_000))
    return out.withColumn("max_lag_seconds", secs.cast("long")).drop("_max_lag").orderBy("arrival_date")


def device_daily_health(labelled: DataFrame) -> DataFrame:
    """Per device and UTC day: reports, mean and max write latency, rule anomalies, dominant non-normal cause."""
    day = labelled.withColumn("day", F.to_date(TS))
    stats = day.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(LATENCY).alias("mean_latency"),
        F.max(LATENCY).alias("max_latency"),
        count_true(F.col("is_anomaly")).alias("anomaly_rows"),
    )
    top = _top_non_normal(day, ["device_id", "day"])
    return _null_safe_join(stats, top, ["device_id", "day"]).select(
        "device_id", "day", "rows", "mean_latency", "max_latency", "anomaly_rows", "top_cause"
    )


def fault_window_membership(clean: DataFrame, faults: DataFrame) -> DataFrame:
    """record_id, injection_id and scenario of every cleaned row inside a logged fault window."""
    windows = faults.where(F.col("window_end").isNotNull()).select(
        F.col("device_id").alias("_dev"), F.col("run_id").alias("_run"), "injection_id", "scenario", "window_start", "window_end"
    )
    rows = clean.select(ROW_ID, "device_id", "run_id", TS)
    cond = (
        (rows["device_id"] == windows["_dev"])
        & (rows["run_id"] == windows["_run"])
        & (rows[TS] >= windows["window_start"])
        & (rows[TS] < windows["window_end"])
    )
    hits = rows.join(windows, cond)
    return hits.groupBy(ROW_ID).agg(
        F.min("injection_id").alias("injection_id"), F.min_by("scenario", "injection_id").alias("scenario")
    )


def with_fault_scenario(clean: DataFrame, faults: DataFrame) -> DataFrame:
    """clean with ``scenario``: the window's scenario, or 'none' outside every window."""
    member = fault_window_membership(clean, faults).select(ROW_ID, "scenario")
    return clean.join(member, ROW_ID, "left").withColumn("scenario", F.coalesce(F.col("scenario"), F.lit(NONE_SCENARIO)))


def root_cause_vs_injected_faults(labelled_with_scenario: DataFrame) -> DataFrame:
    """Confusion table of logged scenario against rule-based root-cause label."""
    return (
        labelled_with_scenario.groupBy("scenario", "root_cause_label")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("scenario", "root_cause_label")
    )


def fault_window_latency_profile(with_scenario: DataFrame) -> DataFrame:
    """Per scenario: rows and mean latency, io wait, cpu and memory."""
    return (
        with_scenario.groupBy("scenario")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(LATENCY).alias("mean_write_latency"),
            F.avg("io_wait_pct").alias("mean_io_wait"),
            F.avg("cpu_usage_pct").alias("mean_cpu"),
            F.avg("memory_usage_pct").alias("mean_memory"),
        )
        .orderBy("scenario")
    )


def detector_recall(detected_with_scenario: DataFrame) -> DataFrame:
    """Per detector: rows in windows, caught, flagged, recall and precision."""
    inside: Column = F.col("scenario") != F.lit(NONE_SCENARIO)
    flags = {"isolation_forest": "if_anomaly", "multivariate_zscore": "mz_anomaly", "combined": "detected_anomaly"}
    aggs = [count_true(inside).alias("in_window")]
    for i, c in enumerate(flags.values()):
        aggs.append(count_true(inside & F.col(c)).alias(f"_c{i}"))
        aggs.append(count_true(F.col(c)).alias(f"_f{i}"))
    agg = detected_with_scenario.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("detector"),
            F.col("in_window").alias("in_window"),
            F.col(f"_c{i}").alias("caught"),
            F.col(f"_f{i}").alias("flagged"),
            safe_ratio(F.col(f"_c{i}"), F.col("in_window")).alias("recall"),
            safe_ratio(F.col(f"_c{i}"), F.col(f"_f{i}")).alias("precision"),
        )
        for i, name in enumerate(flags)
    ]
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def anomaly_rate_by_firmware(labelled: DataFrame, runs: DataFrame) -> DataFrame:
    """Rule-based anomaly and high-latency rates by the run's firmware version and test type.

    Rows are counted per run before the join, so a run with very many rows joins as one.
    """
    counted = ("rows", "anomaly_rows", "high_latency_rows")
    per_run = labelled.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        count_true(F.col("is_anomaly")).alias("anomaly_rows"),
        count_true(F.col("root_cause_label") != F.lit("normal")).alias("high_latency_rows"),
    )
    kinds = ("firmware_version", "test_type")
    joined = per_run.join(runs.select("run_id", *kinds), "run_id", "left")
    registered = joined.withColumns({c: F.coalesce(F.col(c), F.lit("unregistered")) for c in kinds})
    out = registered.groupBy(*kinds).agg(*[F.sum(c).alias(c) for c in counted])
    return out.withColumn("anomaly_rate", round_half_even(F.col("anomaly_rows") / F.col("rows"), 4)).orderBy(*kinds)
