"""Column lists, rule sets and default parameters of the telemetry model.

Every operator takes these as keyword defaults, so a caller can swap in its
own columns or thresholds without touching the operator.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The twenty telemetry columns of a landed line, in landing order.
TELEMETRY_COLUMNS = (
    "run_id",
    "event_ts",
    "device_id",
    "device_name",
    "storage_tier",
    "soc_model",
    "read_iops",
    "write_iops",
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
)

# Columns the landing area adds to each line; never part of quality checks.
LANDING_COLUMNS = ("record_id", "source_file", "ingested_at")

# The fourteen measures that arrive as text and are parsed to double.
NUMERIC_COLUMNS = (
    "read_iops",
    "write_iops",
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
)

CATEGORY_COLUMNS = ("device_name", "storage_tier", "soc_model")
TEXT_COLUMNS = ("run_id", "device_id") + CATEGORY_COLUMNS

KEY_COLUMNS = ("device_id", "event_ts")
ROW_ID = "record_id"
TS = "event_ts"
LATENCY = "latency_write_p99_ms"

# Allowed category values.
VALID_STORAGE_TIERS = ("128GB", "256GB", "512GB", "1TB")
VALID_SOCS = ("A15", "A16", "A17", "M1", "M2")

# Validity range rules: column -> (low, high); None means unbounded.
RANGE_RULES = {
    "cpu_usage_pct": (0.0, 100.0),
    "memory_usage_pct": (0.0, 100.0),
    "utilization_pct": (0.0, 100.0),
    "io_wait_pct": (0.0, 100.0),
    "latency_read_p99_ms": (0.0, None),
    "latency_write_p99_ms": (0.0, None),
    "read_iops": (0.0, None),
    "write_iops": (0.0, None),
    "nvme_queue_depth": (0.0, None),
}

# Cleaning clips the range rules plus the two write counters.
CLAMP_RULES = {
    "utilization_pct": (0.0, 100.0),
    "cpu_usage_pct": (0.0, 100.0),
    "memory_usage_pct": (0.0, 100.0),
    "io_wait_pct": (0.0, 100.0),
    "latency_read_p99_ms": (0.0, None),
    "latency_write_p99_ms": (0.0, None),
    "read_iops": (0.0, None),
    "write_iops": (0.0, None),
    "nvme_queue_depth": (0.0, None),
    "host_writes_mb": (0.0, None),
    "nand_writes_mb": (0.0, None),
}

# Text the CSV reader treats as a missing value (exact, case-sensitive).
NA_TOKENS = ("", "N/A", "NA", "n/a", "null", "NULL", "NaN", "nan", "None", "<NA>", "#N/A")

# Columns summarised by the distribution profile.
PROFILE_COLUMNS = (
    "read_iops",
    "write_iops",
    "latency_read_p99_ms",
    "latency_write_p99_ms",
    "cpu_usage_pct",
    "io_wait_pct",
    "total_iops",
    "io_mix",
    "write_amplification",
    "throughput_per_iop",
    "saturation_score",
    "cpu_to_io_ratio",
    "io_wait_to_latency_ratio",
    "burstiness",
)

# Columns of the correlation matrix.
CORRELATION_COLUMNS = (
    "latency_read_p99_ms",
    "latency_write_p99_ms",
    "nvme_queue_depth",
    "io_wait_pct",
    "cpu_usage_pct",
    "memory_usage_pct",
    "total_iops",
)

GROUP_PROFILE_KEYS = ("device_name", "soc_model", "storage_tier")
GROUP_PROFILE_METRICS = ("total_iops", "latency_read_p99_ms", "latency_write_p99_ms", "write_amplification")

# Features seen by both multivariate detectors.
DETECTOR_FEATURES = (
    "latency_write_p99_ms",
    "latency_read_p99_ms",
    "cpu_usage_pct",
    "io_wait_pct",
    "memory_usage_pct",
    "nvme_queue_depth",
    "total_iops",
    "write_amplification",
    "saturation_score",
    "io_mix",
    "cpu_to_io_ratio",
    "io_wait_to_latency_ratio",
    "burstiness",
)

# Columns with per-column z-scores in the rule set.
ZSCORE_COLUMNS = ("latency_write_p99_ms", "latency_read_p99_ms", "cpu_usage_pct", "io_wait_pct", "total_iops")


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds of the single-signal and compound anomaly rules."""

    high_write_latency: float = 100.0
    high_cpu: float = 95.0
    io_contention: float = 30.0
    compound_latency: float = 80.0
    compound_io_wait: float = 20.0
    compound_cpu: float = 85.0
    low_signal_cpu: float = 40.0
    low_signal_io_wait: float = 10.0
    zscore: float = 3.0


@dataclass(frozen=True)
class RootCauseThresholds:
    """Signals behind the root-cause label; strict greater-than comparisons."""

    latency_write_p99_ms: float = 80.0
    io_wait_pct: float = 20.0
    cpu_usage_pct: float = 85.0
    memory_usage_pct: float = 85.0


@dataclass(frozen=True)
class RollingParams:
    """Trailing row-frame settings shared by features and time-series flags."""

    window: int = 30
    min_periods: int = 5
    trend_threshold: float = 0.5
    spike_multiplier: float = 2.0


@dataclass(frozen=True)
class ForestParams:
    """Isolation forest settings."""

    n_trees: int = 100
    sample_size: int = 256
    contamination: float = 0.1
    seed: int = 42
    features: tuple = field(default=DETECTOR_FEATURES)
