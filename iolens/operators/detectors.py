"""Rule flags, z-score detectors and root-cause labels.

Statistics (means and standard deviations) are one global aggregate whose
result has one row; it is joined back to every row as a broadcast of that
single row, so scoring is a narrow projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import (
    DETECTOR_FEATURES,
    LATENCY,
    ZSCORE_COLUMNS,
    RootCauseThresholds,
    RuleThresholds,
)
from ..functions.exprs import any_true, count_true, flag, round_half_even

RULE_FLAGS = (
    "rule_high_write_latency",
    "rule_high_cpu",
    "rule_io_contention",
    "zscore_anomaly",
    "disk_issue",
    "compute_issue",
    "suspicious_low_signal_high_latency",
)


# ---------------------------------------------------------------- rules
def threshold_rules(df: DataFrame, t: RuleThresholds = RuleThresholds()) -> DataFrame:
    """Very high write latency, very high cpu, io contention; strict, false on NULL."""
    return df.withColumns(
        {
            "rule_high_write_latency": flag(F.col(LATENCY) > F.lit(t.high_write_latency)),
            "rule_high_cpu": flag(F.col("cpu_usage_pct") > F.lit(t.high_cpu)),
            "rule_io_contention": flag(F.col("io_wait_pct") > F.lit(t.io_contention)),
        }
    )


def compound_rules(df: DataFrame, t: RuleThresholds = RuleThresholds()) -> DataFrame:
    """High write latency together with high io wait, high cpu, or neither."""
    lat = F.col(LATENCY) > F.lit(t.compound_latency)
    return df.withColumns(
        {
            "disk_issue": flag(lat & (F.col("io_wait_pct") > F.lit(t.compound_io_wait))),
            "compute_issue": flag(lat & (F.col("cpu_usage_pct") > F.lit(t.compound_cpu))),
            "suspicious_low_signal_high_latency": flag(
                lat & (F.col("cpu_usage_pct") < F.lit(t.low_signal_cpu)) & (F.col("io_wait_pct") < F.lit(t.low_signal_io_wait))
            ),
        }
    )


# ---------------------------------------------------------------- z-scores
def fit_moments(df: DataFrame, features: Sequence[str] = DETECTOR_FEATURES) -> DataFrame:
    """One row: ``<f>__mean`` and ``<f>__std`` per feature; std NULL when 0 or undefined."""
    aggs = []
    for f in features:
        aggs.append(F.avg(f).alias(f"{f}__mean"))
        aggs.append(F.nullif(F.stddev_samp(f), F.lit(0.0)).alias(f"{f}__std"))
    return df.agg(*aggs)


def zscore_fit(df: DataFrame, features: Sequence[str] = DETECTOR_FEATURES) -> DataFrame:
    """(feature, mean, std) per detector feature."""
    moments = fit_moments(df, features)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("feature"), F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__std").alias("std"))
                for f in features
            ]
        )
    ).alias("r")
    return moments.select(rows).select("r.feature", "r.mean", "r.std")


def _with_moments(df: DataFrame, moments: DataFrame) -> DataFrame:
    # The moments table has exactly one row.
    return df.crossJoin(F.broadcast(moments))


def _z(f: str) -> Column:
    return (F.col(f) - F.col(f"{f}__mean")) / F.col(f"{f}__std")


def zscore_detect(
    df: DataFrame,
    features: Sequence[str] = DETECTOR_FEATURES,
    threshold: float = 3.0,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Largest absolute z-score across features (NULL terms skipped) and its flag.

    Fits on ``df`` itself unless fitted ``moments`` are given.
    """
    feats = [f for f in features if f in df.columns]
    if not feats:
        return df.withColumns({"mz_max_zscore": F.lit(None).cast("double"), "mz_anomaly": F.lit(False)})
    m = moments if moments is not None else fit_moments(df, feats)
    zs = [F.abs(_z(f)) for f in feats]
    biggest = zs[0] if len(zs) == 1 else F.greatest(*zs)
    joined = _with_moments(df, m)
    out = joined.withColumn("mz_max_zscore", biggest).withColumn(
        "mz_anomaly", flag(F.col("mz_max_zscore") > F.lit(threshold))
    )
    return out.drop(*[c for c in m.columns])


def column_zscores(
    df: DataFrame, columns: Sequence[str] = ZSCORE_COLUMNS, threshold: float = 3.0, moments: DataFrame | None = None
) -> DataFrame:
    """Signed ``z_<col>`` per column and ``zscore_anomaly`` when any |z| exceeds the threshold.

    Fits on ``df`` itself unless fitted ``moments`` (from :func:`fit_moments`) are given,
    which is how a stream applies statistics fitted on a whole table.
    """
    m = moments if moments is not None else fit_moments(df, columns)
    joined = _with_moments(df, m)
    joined = joined.withColumns({f"z_{c}": _z(c) for c in columns})
    zs = [F.abs(F.col(f"z_{c}")) for c in columns]
    biggest = zs[0] if len(zs) == 1 else F.greatest(*zs)
    return joined.withColumn("zscore_anomaly", flag(biggest > F.lit(threshold))).drop(*m.columns)


def rule_anomaly(df: DataFrame, t: RuleThresholds = RuleThresholds(), moments: DataFrame | None = None) -> DataFrame:
    """All seven rule and z-score flags and ``is_anomaly``, their OR."""
    out = compound_rules(column_zscores(threshold_rules(df, t), threshold=t.zscore, moments=moments), t)
    return out.withColumn("is_anomaly", any_true([F.col(c) for c in RULE_FLAGS]))


def rule_anomaly_rate(flagged: DataFrame) -> DataFrame:
    """total_rows, anomaly_rows and the anomaly rate in percent."""
    agg = flagged.agg(F.count(F.lit(1)).alias("total_rows"), count_true(F.col("is_anomaly")).alias("anomaly_rows"))
    return agg.select(
        "total_rows",
        "anomaly_rows",
        round_half_even(F.try_divide(F.col("anomaly_rows") * F.lit(100.0), F.col("total_rows")), 2).alias("anomaly_rate_pct"),
    )


def flag_counts(df: DataFrame, flags: dict[str, str]) -> DataFrame:
    """(detector, flagged, pct) per named flag column."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[count_true(F.col(c)).alias(f"_{i}") for i, c in enumerate(flags.values())])
    rows = F.explode(
        F.array(*[F.struct(F.lit(name).alias("detector"), F.col(f"_{i}").alias("flagged")) for i, name in enumerate(flags)])
    ).alias("r")
    return agg.select("_n", rows).select(
        "r.detector",
        "r.flagged",
        round_half_even(F.try_divide(F.col("r.flagged") * F.lit(100.0), F.col("_n")), 2).alias("pct"),
    )


def detection_summary(scored: DataFrame) -> DataFrame:
    """Rows flagged by the forest, the z-score detector and their union."""
    return flag_counts(
        scored,
        {"isolation_forest": "if_anomaly", "multivariate_zscore": "mz_anomaly", "combined (union)": "detected_anomaly"},
    )


def detector_comparison(scored: DataFrame) -> DataFrame:
    """True and false counts of each anomaly flag (marginal counts, not an agreement matrix)."""
    flags = {"rule_based": "is_anomaly", "isolation_forest": "if_anomaly", "multivariate_z": "mz_anomaly", "combined": "detected_anomaly"}
    aggs = []
    for i, c in enumerate(flags.values()):
        aggs.append(count_true(F.col(c)).alias(f"_t{i}"))
        aggs.append(count_true(~F.col(c)).alias(f"_f{i}"))
    agg = scored.agg(*aggs)
    rows = []
    for i, name in enumerate(flags):
        rows.append(F.struct(F.lit(name).alias("detector"), F.lit(True).alias("flag_value"), F.col(f"_t{i}").alias("rows")))
        rows.append(F.struct(F.lit(name).alias("detector"), F.lit(False).alias("flag_value"), F.col(f"_f{i}").alias("rows")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.detector", "r.flag_value", "r.rows")


def score_statistics(scored: DataFrame) -> DataFrame:
    """Mean and maximum of the forest score and of the largest z-score, 3 decimals."""
    return scored.agg(
        round_half_even(F.avg("anomaly_score"), 3).alias("anomaly_score_mean"),
        round_half_even(F.max("anomaly_score"), 3).alias("anomaly_score_max"),
        round_half_even(F.avg("mz_max_zscore"), 3).alias("mz_max_zscore_mean"),
        round_half_even(F.max("mz_max_zscore"), 3).alias("mz_max_zscore_max"),
    )


# ---------------------------------------------------------------- root cause
ROOT_CAUSE_LABELS = ("disk_bottleneck", "cpu_bottleneck", "memory_pressure", "suspicious_unknown", "normal")


def root_cause_label(df: DataFrame, t: RootCauseThresholds = RootCauseThresholds()) -> DataFrame:
    """Likely cause of high write latency and a confidence from the raised signals.

    Signals missing from the table (e.g. a feed without cpu) never fire.
    """

    def signal(c: str, v: float) -> Column:
        return flag(F.col(c) > F.lit(v)) if c in df.columns else F.lit(False)

    lat = signal(LATENCY, t.latency_write_p99_ms)
    io = signal("io_wait_pct", t.io_wait_pct)
    cpu = signal("cpu_usage_pct", t.cpu_usage_pct)
    mem = signal("memory_usage_pct", t.memory_usage_pct)
    label = (
        F.when(lat & io, "disk_bottleneck")
        .when(lat & cpu, "cpu_bottleneck")
        .when(lat & mem, "memory_pressure")
        .when(lat, "suspicious_unknown")
        .otherwise("normal")
    )
    confidence = sum(s.cast("double") for s in (lat, io, cpu, mem)) / F.lit(4.0)
    return df.withColumns({"root_cause_label": label, "confidence_score": confidence})


def root_cause_summary(labelled: DataFrame) -> DataFrame:
    """Per label: count, mean confidence (3 dp) and share of all rows in percent (2 dp)."""
    per = labelled.groupBy("root_cause_label").agg(
        F.count(F.lit(1)).alias("count"), F.avg("confidence_score").alias("_conf")
    )
    total = labelled.agg(F.count(F.lit(1)).alias("_n"))
    # Both sides are tiny: one row per label and one row.
    return (
        per.crossJoin(F.broadcast(total))
        .select(
            "root_cause_label",
            "count",
            round_half_even("_conf", 3).alias("mean_confidence"),
            round_half_even(F.col("count") * F.lit(100.0) / F.col("_n"), 2).alias("pct"),
        )
        .orderBy(F.desc("count"), "root_cause_label")
    )


def coarse_root_cause(df: DataFrame) -> DataFrame:
    """disk, compute, suspicious or other_or_normal from the compound rules; first match wins."""
    if "disk_issue" not in df.columns:
        df = compound_rules(df)
    return df.withColumn(
        "root_cause",
        F.when(F.col("disk_issue"), "disk")
        .when(F.col("compute_issue"), "compute")
        .when(F.col("suspicious_low_signal_high_latency"), "suspicious")
        .otherwise("other_or_normal"),
    )
