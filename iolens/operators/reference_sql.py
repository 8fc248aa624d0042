"""Reference SQL (DuckDB dialect) stating what the core tables contain.

Each constant is a complete query over the landed tables registered as views
under their own names (``telemetry_raw``, ``test_runs``, ...). They are written
the plain way, with single-partition windows and exact aggregates, to serve as
an independent statement of the results the Spark operators produce at scale.
Run them with the session time zone set to UTC.
"""

from __future__ import annotations

from ..config import CLAMP_RULES, NUMERIC_COLUMNS, RANGE_RULES, TELEMETRY_COLUMNS, VALID_SOCS, VALID_STORAGE_TIERS
from ..functions.parse import DECIMAL_LITERAL as DECIMAL_PATTERN
from ..functions.parse import ISO_INSTANT as INSTANT_PATTERN
from ..functions.parse import OFFSET_SUFFIX as OFFSET_PATTERN


def _num(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{DECIMAL_PATTERN}') AND isfinite(TRY_CAST({c} AS DOUBLE)) "
        f"THEN TRY_CAST({c} AS DOUBLE) END"
    )


def _ts(c: str) -> str:
    zoned = f"CASE WHEN regexp_matches({c}, '{OFFSET_PATTERN}') THEN {c} ELSE {c} || 'Z' END"
    return f"CASE WHEN regexp_full_match({c}, '{INSTANT_PATTERN}') THEN timezone('UTC', TRY_CAST({zoned} AS TIMESTAMPTZ)) END"


def _clamp(c: str, lo, hi) -> str:
    e = c
    if lo is not None:
        e = f"CASE WHEN {e} < {lo} THEN {float(lo)} ELSE {e} END"
    if hi is not None:
        e = f"CASE WHEN {e} > {hi} THEN {float(hi)} ELSE {e} END"
    return e


def _ratio(a: str, b: str) -> str:
    r = f"(({a}) / NULLIF(({b}), 0))"
    return f"CASE WHEN isfinite({r}) THEN {r} END"


def _flag(cond: str) -> str:
    return f"COALESCE({cond}, false)"


def _round(e: str, d: int) -> str:
    return f"(round_even(({e}) * {10 ** d}.0, 0) / {10 ** d}.0)"


# The parsed table: record_id, the twenty telemetry columns typed, and the landing columns.
PARSED = (
    "SELECT record_id, run_id, "
    + _ts("event_ts")
    + " AS event_ts, device_id, device_name, storage_tier, soc_model, "
    + ", ".join(f"{_num(c)} AS {c}" for c in NUMERIC_COLUMNS)
    + ", source_file, ingested_at FROM telemetry_raw"
)

# First landed row of every (device_id, event_ts) key, NULLs equal.
FIRST_ROWS = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, event_ts ORDER BY record_id) AS _rn FROM ({PARSED})
) WHERE _rn = 1
"""

_CLEAN_SELECT = ", ".join(
    ["record_id", "run_id", "event_ts", "device_id"]
    + [f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'unknown' ELSE {c} END AS {c}" for c in ("device_name", "storage_tier", "soc_model")]
    + [f"{_clamp(c, *CLAMP_RULES[c])} AS {c}" if c in CLAMP_RULES else c for c in NUMERIC_COLUMNS]
)

# The cleaned telemetry table.
CLEAN_TELEMETRY = f"""
SELECT {_CLEAN_SELECT} FROM ({FIRST_ROWS})
WHERE event_ts IS NOT NULL AND latency_write_p99_ms IS NOT NULL
"""

# Rows cleaning removes, with the first reason that applies.
CLEAN_REJECTS = f"""
SELECT record_id,
  CASE WHEN _rn > 1 THEN 'duplicate_key'
       WHEN event_ts IS NULL THEN 'missing_event_ts'
       ELSE 'missing_write_latency' END AS reason,
  source_file
FROM (SELECT *, row_number() OVER (PARTITION BY device_id, event_ts ORDER BY record_id) AS _rn FROM ({PARSED}))
WHERE _rn > 1 OR event_ts IS NULL OR latency_write_p99_ms IS NULL
"""

_FRAME = "(ORDER BY event_ts, record_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"

# The featured table: clean rows, twelve features and the time-series columns.
FEATURED = f"""
WITH c AS ({CLEAN_TELEMETRY}),
r AS (
  SELECT *,
    {_ratio("nand_writes_mb", "host_writes_mb")} AS write_amplification,
    {_ratio("read_throughput_mb_s + write_throughput_mb_s", "read_iops + write_iops")} AS throughput_per_iop,
    nvme_queue_depth * latency_write_p99_ms AS saturation_score,
    read_iops + write_iops AS total_iops,
    {_ratio("read_iops", "read_iops + write_iops")} AS io_mix,
    {_ratio("cpu_usage_pct", "io_wait_pct")} AS cpu_to_io_ratio,
    {_ratio("io_wait_pct", "latency_write_p99_ms")} AS io_wait_to_latency_ratio,
    CAST(row_number() OVER (ORDER BY event_ts, record_id) AS DOUBLE) AS _pos
  FROM c
),
w AS (
  SELECT *,
    CASE WHEN count(latency_write_p99_ms) OVER {_FRAME} >= 5 THEN avg(latency_write_p99_ms) OVER {_FRAME} END AS rolling_mean_latency,
    CASE WHEN count(latency_write_p99_ms) OVER {_FRAME} >= 5 THEN stddev_samp(latency_write_p99_ms) OVER {_FRAME} END AS rolling_std_latency,
    CASE WHEN count(total_iops) OVER {_FRAME} >= 5 THEN avg(total_iops) OVER {_FRAME} END AS rolling_mean_iops,
    CASE WHEN count(total_iops) OVER {_FRAME} >= 5 THEN stddev_samp(total_iops) OVER {_FRAME} END AS rolling_std_iops,
    CASE WHEN count(latency_write_p99_ms) OVER {_FRAME} >= 5 AND count(*) OVER {_FRAME} > 1
         THEN regr_sxy(latency_write_p99_ms, _pos) OVER {_FRAME}
              / (count(*) OVER {_FRAME} * (count(*) OVER {_FRAME} * count(*) OVER {_FRAME} - 1) / 12.0) END AS latency_trend
  FROM r
)
SELECT * EXCLUDE (_pos),
  {_ratio("rolling_std_iops", "rolling_mean_iops")} AS burstiness,
  {_flag("latency_trend > 0.5")} AS latency_trend_flag,
  {_flag("latency_write_p99_ms > 2.0 * rolling_mean_latency")} AS latency_spike,
  {_flag("total_iops > 2.0 * rolling_mean_iops")} AS iops_spike
FROM w
"""

_DETECTOR_FEATURES = (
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
_ZCOLS = ("latency_write_p99_ms", "latency_read_p99_ms", "cpu_usage_pct", "io_wait_pct", "total_iops")


def _stats(cols) -> str:
    return ", ".join(f"avg({c}) AS m_{c}, NULLIF(stddev_samp({c}), 0) AS s_{c}" for c in cols)


# Featured rows with rule flags, column and multivariate z-scores, root causes and the stand-in forest.
SCORED = f"""
WITH f AS ({FEATURED}),
s AS (SELECT {_stats(sorted(set(_DETECTOR_FEATURES) | set(_ZCOLS)))} FROM f),
z AS (
  SELECT f.*,
    {", ".join(f"(f.{c} - s.m_{c}) / s.s_{c} AS z_{c}" for c in _ZCOLS)},
    greatest({", ".join(f"abs((f.{c} - s.m_{c}) / s.s_{c})" for c in _DETECTOR_FEATURES)}) AS mz_max_zscore
  FROM f CROSS JOIN s
),
g AS (
  SELECT *,
    {_flag("latency_write_p99_ms > 100")} AS rule_high_write_latency,
    {_flag("cpu_usage_pct > 95")} AS rule_high_cpu,
    {_flag("io_wait_pct > 30")} AS rule_io_contention,
    {_flag("greatest(" + ", ".join(f"abs(z_{c})" for c in _ZCOLS) + ") > 3")} AS zscore_anomaly,
    {_flag("latency_write_p99_ms > 80 AND io_wait_pct > 20")} AS disk_issue,
    {_flag("latency_write_p99_ms > 80 AND cpu_usage_pct > 85")} AS compute_issue,
    {_flag("latency_write_p99_ms > 80 AND cpu_usage_pct < 40 AND io_wait_pct < 10")} AS suspicious_low_signal_high_latency,
    {_flag("mz_max_zscore > 3.0")} AS mz_anomaly,
    {_flag("latency_write_p99_ms > 80")} AS _lat,
    {_flag("io_wait_pct > 20")} AS _io,
    {_flag("cpu_usage_pct > 85")} AS _cpu,
    {_flag("memory_usage_pct > 85")} AS _mem,
    least(1.0, latency_write_p99_ms / 200.0) AS anomaly_score
  FROM z
)
SELECT * EXCLUDE (_lat, _io, _cpu, _mem),
  rule_high_write_latency OR rule_high_cpu OR rule_io_contention OR zscore_anomaly
    OR disk_issue OR compute_issue OR suspicious_low_signal_high_latency AS is_anomaly,
  CASE WHEN _lat AND _io THEN 'disk_bottleneck' WHEN _lat AND _cpu THEN 'cpu_bottleneck'
       WHEN _lat AND _mem THEN 'memory_pressure' WHEN _lat THEN 'suspicious_unknown' ELSE 'normal' END AS root_cause_label,
  (CAST(_lat AS INT) + CAST(_io AS INT) + CAST(_cpu AS INT) + CAST(_mem AS INT)) / 4.0 AS confidence_score,
  {_flag("anomaly_score > 0.5")} AS if_anomaly,
  {_flag("anomaly_score > 0.5")} OR mz_anomaly AS detected_anomaly
FROM g
"""

ROOT_CAUSE_SUMMARY = f"""
SELECT root_cause_label, count(*) AS count,
  {_round("avg(confidence_score)", 3)} AS mean_confidence,
  {_round("100.0 * count(*) / sum(count(*)) OVER ()", 2)} AS pct
FROM ({SCORED}) GROUP BY root_cause_label
"""

MART_DEVICE_OVERVIEW = f"""
SELECT device_id, device_name, storage_tier, soc_model,
  {", ".join(_round(f"avg({c})", 4) + f" AS {c}" for c in ("latency_read_p99_ms", "latency_write_p99_ms", "total_iops", "cpu_usage_pct", "io_wait_pct", "utilization_pct", "write_amplification", "saturation_score", "anomaly_score"))},
  {_round("avg(CASE WHEN detected_anomaly THEN 1.0 ELSE 0.0 END)", 4)} AS anomaly_rate,
  count(run_id) AS row_count
FROM ({SCORED}) GROUP BY device_id, device_name, storage_tier, soc_model
"""

MART_ANOMALY_TIMELINE = f"""
SELECT date_trunc('hour', event_ts) AS hour_bucket, count(run_id) AS total_rows,
  count_if(detected_anomaly) AS detected_anomaly, count_if(if_anomaly) AS if_anomaly,
  count_if(mz_anomaly) AS mz_anomaly, count_if(is_anomaly) AS is_anomaly,
  {_round("count_if(detected_anomaly) / NULLIF(count(run_id), 0)", 4)} AS anomaly_rate
FROM ({SCORED}) GROUP BY 1
"""

MART_ROOT_CAUSE = f"""
SELECT root_cause_label, count(run_id) AS row_count,
  {_round("avg(confidence_score)", 4)} AS confidence_score,
  {_round("avg(CASE WHEN detected_anomaly THEN 1.0 ELSE 0.0 END)", 4)} AS anomaly_rate,
  {_round("avg(anomaly_score)", 4)} AS anomaly_score
FROM ({SCORED}) WHERE root_cause_label IS NOT NULL GROUP BY root_cause_label
"""

DIM_DEVICE = f"""
SELECT device_id, arg_min(device_name, (event_ts, record_id)) AS device_name,
  arg_min(storage_tier, (event_ts, record_id)) AS storage_tier, arg_min(soc_model, (event_ts, record_id)) AS soc_model
FROM ({CLEAN_TELEMETRY}) WHERE device_id IS NOT NULL GROUP BY device_id
"""

DIM_TIME = f"""
SELECT DISTINCT event_ts, CAST(event_ts AS DATE) AS date, CAST(hour(event_ts) AS INT) AS hour,
  dayname(event_ts) AS day_of_week, CAST(weekofyear(event_ts) AS INT) AS week,
  CAST(month(event_ts) AS INT) AS month, CAST(year(event_ts) AS INT) AS year
FROM ({CLEAN_TELEMETRY})
"""

_TEXT_NULLS = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in TELEMETRY_COLUMNS)

DQ_NULL_BY_COLUMN = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_round(f'100.0 * count_if({c} IS NULL) / count(*)', 2)} AS null_pct FROM ({PARSED})"
    for c in TELEMETRY_COLUMNS
)

DQ_COERCION_REPORT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if(r.{c} IS NULL) AS null_before, count_if(p.{c} IS NULL) AS null_after, "
    f"count_if(p.{c} IS NULL) - count_if(r.{c} IS NULL) AS bad_token_count "
    f"FROM telemetry_raw r JOIN ({PARSED}) p USING (record_id)"
    for c in NUMERIC_COLUMNS
)

DQ_RANGE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if(COALESCE("
    + " OR ".join(([f"{c} < {lo}"] if lo is not None else []) + ([f"{c} > {hi}"] if hi is not None else []))
    + f", false)) AS violations FROM ({PARSED})"
    for c, (lo, hi) in RANGE_RULES.items()
)

DQ_CATEGORY_VIOLATIONS = (
    "SELECT 'soc_model_invalid' AS check_name, count_if(soc_model IS NULL OR soc_model NOT IN ("
    + ", ".join(f"'{v}'" for v in VALID_SOCS)
    + ")) AS violations FROM telemetry_raw UNION ALL "
    + "SELECT 'storage_tier_invalid', count_if(storage_tier IS NULL OR storage_tier NOT IN ("
    + ", ".join(f"'{v}'" for v in VALID_STORAGE_TIERS)
    + ")) FROM telemetry_raw"
)

DQ_EXACT_DUPLICATES = f"""
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(TELEMETRY_COLUMNS)} FROM ({PARSED}))) AS BIGINT) AS exact_duplicates
FROM ({PARSED})
"""

DQ_KEY_DUPLICATES = f"""
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT device_id, event_ts FROM ({PARSED}))) AS BIGINT) AS key_duplicates
FROM ({PARSED})
"""

DQ_NEAR_DUPLICATES = f"""
SELECT count_if(COALESCE(gap > 0 AND gap <= 5000000, false)) AS near_duplicates FROM (
  SELECT epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY device_id ORDER BY event_ts, record_id) AS gap
  FROM ({PARSED}) WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
)
"""

DQ_TIMESTAMP_CHECKS = f"""
SELECT {_round("100.0 * count(event_ts) / count(*)", 2)} AS parsed_pct,
  count_if(COALESCE(event_ts > TIMESTAMP '2027-01-01 00:00:00', false)) AS future_ts,
  count_if(COALESCE(event_ts < TIMESTAMP '2000-01-01 00:00:00', false)) AS old_ts
FROM ({PARSED})
"""

ARRIVAL_LAG_DAILY = f"""
WITH p AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date, event_ts,
    epoch_us(timezone('UTC', ingested_at)) - epoch_us(event_ts) AS lag
  FROM ({PARSED})
)
SELECT arrival_date, count(*) AS rows, count(event_ts) AS parsed_rows,
  count_if(COALESCE(lag > 7200000000, false)) AS late_rows, count_if(COALESCE(lag < -300000000, false)) AS early_rows,
  CAST(trunc(max(CASE WHEN event_ts IS NOT NULL AND lag >= -300000000 THEN lag END) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM p GROUP BY arrival_date
"""

FAULT_SCENARIOS = f"""
WITH c AS ({CLEAN_TELEMETRY}),
hits AS (
  SELECT c.record_id, arg_min(f.scenario, f.injection_id) AS scenario
  FROM c JOIN fault_injections f
    ON c.device_id = f.device_id AND c.run_id = f.run_id
   AND c.event_ts >= timezone('UTC', f.window_start) AND c.event_ts < timezone('UTC', f.window_end)
  WHERE f.window_end IS NOT NULL
  GROUP BY c.record_id
)
SELECT c.*, COALESCE(hits.scenario, 'none') AS scenario FROM c LEFT JOIN hits USING (record_id)
"""

FAULT_WINDOW_LATENCY_PROFILE = f"""
SELECT scenario, count(*) AS rows, avg(latency_write_p99_ms) AS mean_write_latency, avg(io_wait_pct) AS mean_io_wait,
  avg(cpu_usage_pct) AS mean_cpu, avg(memory_usage_pct) AS mean_memory
FROM ({FAULT_SCENARIOS}) GROUP BY scenario
"""

ANOMALY_RATE_BY_DEVICE_GROUP = f"""
SELECT COALESCE(m.device_group, 'unknown') AS device_group, count(*) AS rows, count(DISTINCT s.device_id) AS devices,
  count_if(s.is_anomaly) AS anomaly_rows, count_if(s.root_cause_label <> 'normal') AS high_latency_rows,
  {_round("count_if(s.is_anomaly) / count(*)", 4)} AS anomaly_rate
FROM ({SCORED}) s LEFT JOIN device_models m ON s.device_name = m.model_name
GROUP BY 1
"""

ANOMALY_RATE_BY_FIRMWARE = f"""
SELECT COALESCE(r.firmware_version, 'unregistered') AS firmware_version, COALESCE(r.test_type, 'unregistered') AS test_type,
  count(*) AS rows, count_if(s.is_anomaly) AS anomaly_rows, count_if(s.root_cause_label <> 'normal') AS high_latency_rows,
  {_round("count_if(s.is_anomaly) / count(*)", 4)} AS anomaly_rate
FROM ({SCORED}) s LEFT JOIN test_runs r ON s.run_id = r.run_id
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- one statement per result table
def _cols(cols) -> str:
    return ", ".join(cols)


def _bigint(e: str) -> str:
    return f"CAST({e} AS BIGINT)"


_FEATURES12 = (
    "write_amplification",
    "throughput_per_iop",
    "saturation_score",
    "total_iops",
    "io_mix",
    "cpu_to_io_ratio",
    "io_wait_to_latency_ratio",
    "rolling_mean_latency",
    "rolling_std_latency",
    "rolling_mean_iops",
    "rolling_std_iops",
    "burstiness",
)
_ROLLING4 = ("rolling_mean_latency", "rolling_std_latency", "rolling_mean_iops", "rolling_std_iops")
_TS8 = _ROLLING4 + ("latency_trend", "latency_trend_flag", "latency_spike", "iops_spike")

COERCE_NUMERIC = f"SELECT record_id, {_cols(NUMERIC_COLUMNS)} FROM ({PARSED})"
COERCE_TIMESTAMP = f"SELECT record_id, event_ts FROM ({PARSED})"
DEDUPE_KEEP_FIRST = f"SELECT record_id, device_id, event_ts FROM ({FIRST_ROWS})"
DROP_INCOMPLETE = (
    f"SELECT record_id, event_ts, latency_write_p99_ms FROM ({PARSED}) "
    "WHERE event_ts IS NOT NULL AND latency_write_p99_ms IS NOT NULL"
)
CLAMP_RANGES = f"SELECT record_id, {_cols(f'{_clamp(c, lo, hi)} AS {c}' for c, (lo, hi) in CLAMP_RULES.items())} FROM ({PARSED})"
FILL_UNKNOWN = (
    "SELECT record_id, "
    + _cols(f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'unknown' ELSE {c} END AS {c}" for c in ("device_name", "storage_tier", "soc_model"))
    + " FROM telemetry_raw"
)

DISK_EFFICIENCY = f"SELECT record_id, write_amplification, throughput_per_iop FROM ({FEATURED})"
SATURATION_SCORE = f"SELECT record_id, saturation_score FROM ({FEATURED})"
WORKLOAD_BEHAVIOR = f"SELECT record_id, total_iops, io_mix, cpu_to_io_ratio, io_wait_to_latency_ratio FROM ({FEATURED})"
ROLLING_STATS = f"SELECT record_id, {_cols(_ROLLING4)} FROM ({FEATURED})"
BURSTINESS = f"SELECT record_id, burstiness FROM ({FEATURED})"
BUILD_FEATURES = f"SELECT record_id, {_cols(_FEATURES12)} FROM ({FEATURED})"
ROLLING_SLOPE = f"SELECT record_id, latency_trend FROM ({FEATURED})"
TREND_FLAG = f"SELECT record_id, latency_trend_flag FROM ({FEATURED})"
RATIO_SPIKES = f"SELECT record_id, latency_spike, iops_spike FROM ({FEATURED})"
TS_FEATURES = f"SELECT record_id, {_cols(_TS8)} FROM ({FEATURED})"
TS_SUMMARY = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {_bigint(f'count_if({c})')} AS count, {_round(f'100.0 * count_if({c}) / count(*)', 2)} AS pct FROM ({FEATURED})"
    for c in ("latency_trend_flag", "latency_spike", "iops_spike")
)
FLAGGED_TIMELINE = f"""
SELECT record_id, event_ts, device_id, latency_write_p99_ms, rolling_mean_latency, total_iops, rolling_mean_iops,
  latency_trend, latency_spike, iops_spike, latency_trend_flag
FROM ({FEATURED}) WHERE latency_spike OR iops_spike OR latency_trend_flag
"""

_DEV_FRAME = "(PARTITION BY device_id ORDER BY event_ts, record_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"
ROLLING_STATS_BY_DEVICE = f"""
WITH c AS (SELECT *, read_iops + write_iops AS total_iops FROM ({CLEAN_TELEMETRY}))
SELECT record_id, device_id,
  CASE WHEN count(latency_write_p99_ms) OVER {_DEV_FRAME} >= 5 THEN avg(latency_write_p99_ms) OVER {_DEV_FRAME} END AS rolling_mean_latency,
  CASE WHEN count(latency_write_p99_ms) OVER {_DEV_FRAME} >= 5 THEN stddev_samp(latency_write_p99_ms) OVER {_DEV_FRAME} END AS rolling_std_latency,
  CASE WHEN count(total_iops) OVER {_DEV_FRAME} >= 5 THEN avg(total_iops) OVER {_DEV_FRAME} END AS rolling_mean_iops,
  CASE WHEN count(total_iops) OVER {_DEV_FRAME} >= 5 THEN stddev_samp(total_iops) OVER {_DEV_FRAME} END AS rolling_std_iops
FROM c
"""

_UNCLEAN = f"(SELECT * FROM ({PARSED}) WHERE event_ts IS NOT NULL)"
SIGMA_SPIKES = f"""
WITH p AS (
  SELECT record_id, event_ts, latency_write_p99_ms,
    CASE WHEN count(latency_write_p99_ms) OVER {_FRAME} >= 10 THEN avg(latency_write_p99_ms) OVER {_FRAME} END AS baseline,
    CASE WHEN count(latency_write_p99_ms) OVER {_FRAME} >= 10 THEN stddev_samp(latency_write_p99_ms) OVER {_FRAME} END AS spread
  FROM {_UNCLEAN}
)
SELECT *, {_flag("latency_write_p99_ms > baseline + 3 * spread")} AS time_spike FROM p
"""
ROLLING_PROFILE = f"""
SELECT record_id, event_ts, latency_write_p99_ms,
  CASE WHEN count(latency_write_p99_ms) OVER {_FRAME} >= 5 THEN avg(latency_write_p99_ms) OVER {_FRAME} END AS roll_mean,
  CASE WHEN count(latency_write_p99_ms) OVER {_FRAME} >= 5 THEN stddev_samp(latency_write_p99_ms) OVER {_FRAME} END AS roll_std
FROM {_UNCLEAN}
"""

MEDIAN_IMPUTE = (
    f"WITH f AS ({FEATURED}), m AS (SELECT "
    + _cols(f"median({c}) AS m_{c}" for c in _DETECTOR_FEATURES)
    + " FROM f) SELECT record_id, "
    + _cols(f"COALESCE({c}, m_{c}) AS {c}" for c in _DETECTOR_FEATURES)
    + " FROM f CROSS JOIN m"
)
ZSCORE_FIT = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, NULLIF(stddev_samp({c}), 0) AS std FROM ({FEATURED})" for c in _DETECTOR_FEATURES
)
ZSCORE_DETECT = f"SELECT record_id, mz_max_zscore, mz_anomaly FROM ({SCORED})"
THRESHOLD_RULES = f"SELECT record_id, rule_high_write_latency, rule_high_cpu, rule_io_contention FROM ({SCORED})"
COLUMN_ZSCORES = f"SELECT record_id, {_cols('z_' + c for c in _ZCOLS)}, zscore_anomaly FROM ({SCORED})"
COMPOUND_RULES = f"SELECT record_id, disk_issue, compute_issue, suspicious_low_signal_high_latency FROM ({SCORED})"
RULE_ANOMALY = f"SELECT record_id, is_anomaly FROM ({SCORED})"
RULE_ANOMALY_RATE = f"""
SELECT count(*) AS total_rows, {_bigint("count_if(is_anomaly)")} AS anomaly_rows,
  {_round("100.0 * count_if(is_anomaly) / NULLIF(count(*), 0)", 2)} AS anomaly_rate_pct
FROM ({SCORED})
"""
ROOT_CAUSE_LABEL = f"SELECT record_id, root_cause_label, confidence_score FROM ({SCORED})"
COARSE_ROOT_CAUSE = f"""
SELECT record_id, CASE WHEN disk_issue THEN 'disk' WHEN compute_issue THEN 'compute'
  WHEN suspicious_low_signal_high_latency THEN 'suspicious' ELSE 'other_or_normal' END AS root_cause
FROM ({SCORED})
"""
VALUE_COUNTS = f"""
WITH s AS ({COARSE_ROOT_CAUSE.replace("SELECT record_id,", "SELECT record_id, root_cause_label,", 1)})
SELECT 'root_cause_label' AS column_name, root_cause_label AS value, count(*) AS count FROM s GROUP BY 2
UNION ALL
SELECT 'root_cause', root_cause, count(*) FROM s GROUP BY 2
"""
DETECTION_SUMMARY = " UNION ALL ".join(
    f"SELECT '{name}' AS detector, {_bigint(f'count_if({c})')} AS flagged, {_round(f'100.0 * count_if({c}) / count(*)', 2)} AS pct FROM ({SCORED})"
    for name, c in (("isolation_forest", "if_anomaly"), ("multivariate_zscore", "mz_anomaly"), ("combined (union)", "detected_anomaly"))
)
DETECTOR_COMPARISON = " UNION ALL ".join(
    f"SELECT '{name}' AS detector, {v} AS flag_value, {_bigint(f'count_if({c} = {v})')} AS rows FROM ({SCORED})"
    for name, c in (("rule_based", "is_anomaly"), ("isolation_forest", "if_anomaly"), ("multivariate_z", "mz_anomaly"), ("combined", "detected_anomaly"))
    for v in ("true", "false")
)
SCORE_STATISTICS = f"""
SELECT {_round("avg(anomaly_score)", 3)} AS anomaly_score_mean, {_round("max(anomaly_score)", 3)} AS anomaly_score_max,
  {_round("avg(mz_max_zscore)", 3)} AS mz_max_zscore_mean, {_round("max(mz_max_zscore)", 3)} AS mz_max_zscore_max
FROM ({SCORED})
"""
DESCRIBE_CONFIDENCE = " UNION ALL ".join(
    f"""SELECT {label} AS root_cause_label, count(confidence_score) AS count,
  {_round("avg(confidence_score)", 3)} AS mean, {_round("stddev_samp(confidence_score)", 3)} AS std,
  {_round("min(confidence_score)", 3)} AS min, {_round("quantile_cont(confidence_score, 0.25)", 3)} AS q1,
  {_round("quantile_cont(confidence_score, 0.5)", 3)} AS median, {_round("quantile_cont(confidence_score, 0.75)", 3)} AS q3,
  {_round("max(confidence_score)", 3)} AS max
FROM ({SCORED}) {group}"""
    for label, group in (("'ALL'", ""), ("root_cause_label", "GROUP BY root_cause_label"))
)

_PROFILE = (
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
PROFILE_DISTRIBUTION = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, avg({c}) AS mean, quantile_cont({c}, 0.5) AS p50, stddev_samp({c}) AS std,
  min({c}) AS min, quantile_cont({c}, 0.95) AS p95, quantile_cont({c}, 0.99) AS p99, max({c}) AS max FROM ({FEATURED})"""
    for c in _PROFILE
)
PROFILE_SKEW = f"""
SELECT column_name, mean, p50 AS median, mean - p50 AS mean_minus_median,
  CASE WHEN p50 <> 0 THEN mean / p50 END AS mean_to_median_ratio
FROM ({PROFILE_DISTRIBUTION})
"""
_CORR = (
    "latency_read_p99_ms",
    "latency_write_p99_ms",
    "nvme_queue_depth",
    "io_wait_pct",
    "cpu_usage_pct",
    "memory_usage_pct",
    "total_iops",
)
PROFILE_CORRELATION = " UNION ALL ".join(
    f"SELECT '{a}' AS column_name_a, '{b}' AS column_name_b, "
    f"CASE WHEN regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS correlation "
    f"FROM ({FEATURED})"
    for a in _CORR
    for b in _CORR
).replace("column_name_a", "column_a").replace("column_name_b", "column_b")
_GROUP_METRICS = ("total_iops", "latency_read_p99_ms", "latency_write_p99_ms", "write_amplification")
PROFILE_GROUPS = (
    "SELECT device_name, soc_model, storage_tier, "
    + _cols(f"avg({m}) AS {m}_mean, quantile_cont({m}, 0.5) AS {m}_median, count({m}) AS {m}_count" for m in _GROUP_METRICS)
    + f" FROM ({FEATURED}) GROUP BY device_name, soc_model, storage_tier"
)
PROFILE_TOP_GROUPS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_iops_mean DESC NULLS LAST, device_name ASC NULLS LAST,
    soc_model ASC NULLS LAST, storage_tier ASC NULLS LAST) AS INT) AS rank,
  device_name, soc_model, storage_tier, total_iops_mean, total_iops_count, latency_write_p99_ms_mean
FROM ({PROFILE_GROUPS})
ORDER BY rank LIMIT 20
"""

SCORED_TELEMETRY = (
    "SELECT record_id, run_id, event_ts, device_id, device_name, storage_tier, soc_model, read_iops, write_iops, total_iops, "
    "read_throughput_mb_s, write_throughput_mb_s, latency_read_p99_ms, latency_write_p99_ms, utilization_pct, nvme_queue_depth, "
    "cpu_usage_pct, memory_usage_pct, io_wait_pct, host_writes_mb, nand_writes_mb, thermal_throttling_events, write_amplification, "
    "throughput_per_iop, saturation_score, io_mix, cpu_to_io_ratio, io_wait_to_latency_ratio, burstiness, anomaly_score, if_anomaly, "
    "mz_max_zscore, mz_anomaly, detected_anomaly, is_anomaly, root_cause_label, confidence_score, latency_trend, latency_trend_flag, "
    f"latency_spike, iops_spike FROM ({SCORED})"
)
FACT_DEVICE_METRICS = (
    "SELECT record_id, run_id, event_ts, device_id, read_iops, write_iops, total_iops, read_throughput_mb_s, write_throughput_mb_s, "
    "latency_read_p99_ms, latency_write_p99_ms, utilization_pct, nvme_queue_depth, cpu_usage_pct, memory_usage_pct, io_wait_pct, "
    "host_writes_mb, nand_writes_mb, thermal_throttling_events, write_amplification, throughput_per_iop, saturation_score, io_mix, "
    "cpu_to_io_ratio, io_wait_to_latency_ratio, burstiness, anomaly_score, if_anomaly, mz_anomaly, detected_anomaly, root_cause_label, "
    f"confidence_score, latency_trend, latency_trend_flag, latency_spike, iops_spike FROM ({SCORED}) "
    "WHERE device_id IS NOT NULL AND event_ts IS NOT NULL"
)

_RATE = "avg(CASE WHEN detected_anomaly THEN 1.0 ELSE 0.0 END)"
DEVICE_ANOMALY_RATE = f"""
SELECT COALESCE(device_name, '(no device name)') AS device_name, {_RATE} AS anomaly_rate, count(run_id) AS row_count,
  avg(latency_write_p99_ms) AS mean_latency,
  CASE WHEN {_RATE} > 0.15 THEN 'high' WHEN {_RATE} > 0.05 THEN 'medium' ELSE 'low' END AS severity
FROM ({SCORED}) GROUP BY device_name
"""
DEVICE_LATENCY_VS_IOPS = f"""
SELECT device_name, substring(device_name, 1, 14) AS label, total_iops, latency_write_p99_ms, anomaly_rate FROM (
  SELECT device_name, avg(total_iops) AS total_iops, avg(latency_write_p99_ms) AS latency_write_p99_ms, {_RATE} AS anomaly_rate
  FROM ({SCORED}) GROUP BY device_name
) WHERE total_iops IS NOT NULL AND latency_write_p99_ms IS NOT NULL AND anomaly_rate IS NOT NULL
"""
SOC_BREAKDOWN = f"""
SELECT soc_model, avg(latency_write_p99_ms) AS latency_write_p99_ms, avg(total_iops) AS total_iops, avg(anomaly_rate) AS anomaly_rate
FROM ({MART_DEVICE_OVERVIEW}) WHERE soc_model IS NOT NULL GROUP BY soc_model
"""
STORAGE_TIER_BREAKDOWN = f"""
SELECT storage_tier, avg(latency_write_p99_ms) AS latency_write_p99_ms, 100.0 * avg(anomaly_rate) AS anomaly_rate_pct
FROM ({MART_DEVICE_OVERVIEW}) WHERE storage_tier IS NOT NULL GROUP BY storage_tier
"""
DETECTOR_TIMELINE = f"SELECT hour_bucket, 100.0 * anomaly_rate AS anomaly_rate_pct, if_anomaly, mz_anomaly FROM ({MART_ANOMALY_TIMELINE})"
ROOT_CAUSE_BREAKDOWN = f"SELECT root_cause_label, row_count, 100.0 * anomaly_rate AS anomaly_rate_pct, confidence_score FROM ({MART_ROOT_CAUSE})"


def _box(source: str, keys: str) -> str:
    return f"""
WITH v AS ({source}),
q AS (
  SELECT {keys}, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY {keys}
),
e AS (
  SELECT {", ".join(f"v.{k}" for k in keys.split(", "))},
    min(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) AS whisker_low,
    max(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) AS whisker_high,
    count_if(value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
  FROM v JOIN q USING ({keys}) GROUP BY {", ".join(f"v.{k}" for k in keys.split(", "))}
)
SELECT * FROM q JOIN e USING ({keys})
"""


SCORE_BOX_BY_HOUR = f"""
SELECT hour_bucket, strftime(hour_bucket, '%m-%d %H:%M') AS label, n, q1, median, q3, whisker_low, whisker_high,
  CAST(outliers AS BIGINT) AS outliers
FROM ({_box(f"SELECT date_trunc('hour', event_ts) AS hour_bucket, anomaly_score AS value FROM ({SCORED}) WHERE anomaly_score IS NOT NULL", "hour_bucket")})
"""
_CAUSE_VALUES = " UNION ALL ".join(
    f"SELECT root_cause_label, '{m}' AS metric, {m} AS value FROM ({SCORED}) WHERE {m} IS NOT NULL AND root_cause_label IS NOT NULL"
    for m in ("anomaly_score", "mz_max_zscore")
)
SCORE_BOX_BY_CAUSE = f"""
SELECT b.root_cause_label, metric, CAST(r.rank AS INT) AS rank, n, q1, median, q3, whisker_low, whisker_high, CAST(outliers AS BIGINT) AS outliers
FROM ({_box(_CAUSE_VALUES, "root_cause_label, metric")}) b
LEFT JOIN (SELECT root_cause_label, row_number() OVER (ORDER BY row_count DESC, root_cause_label) AS rank FROM ({MART_ROOT_CAUSE})) r
  ON b.root_cause_label = r.root_cause_label
"""
FLAG_HEATMAP = f"""
SELECT root_cause_label, CAST(hour(event_ts) AS INT) AS hour,
  avg(CASE WHEN latency_spike THEN 1.0 ELSE 0.0 END) AS latency_spike_rate,
  avg(CASE WHEN latency_trend_flag THEN 1.0 ELSE 0.0 END) AS trend_flag_rate
FROM ({SCORED}) GROUP BY 1, 2
"""

_NULL_CELLS = " + ".join(f"count_if({c} IS NULL)" for c in TELEMETRY_COLUMNS)
DQ_NULL_SUMMARY = f"""
SELECT {_round("100.0 * count_if(device_id IS NULL) / count(*)", 2)} AS device_id_null_pct,
  {_round(f"100.0 * ({_NULL_CELLS}) / ({len(TELEMETRY_COLUMNS)} * count(*))", 2)} AS row_null_pct_mean
FROM ({PARSED})
"""
DQ_NULL_MASK = "SELECT record_id, " + _cols(f"{c} IS NULL AS {c}_is_null" for c in TELEMETRY_COLUMNS) + f" FROM ({PARSED})"


def _score_counts(group: str) -> str:
    keys = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    rng = " + ".join(
        "count_if(COALESCE(" + " OR ".join(([f"{c} < {lo}"] if lo is not None else []) + ([f"{c} > {hi}"] if hi is not None else [])) + ", false))"
        for c, (lo, hi) in RANGE_RULES.items()
    )
    cat = (
        "count_if(soc_model IS NULL OR soc_model NOT IN (" + ", ".join(f"'{v}'" for v in VALID_SOCS) + ")) + "
        "count_if(storage_tier IS NULL OR storage_tier NOT IN (" + ", ".join(f"'{v}'" for v in VALID_STORAGE_TIERS) + "))"
    )
    dups = (
        f"SELECT {keys}sum(c - 1) AS dups FROM (SELECT {keys}count(*) AS c FROM ({PARSED}) "
        f"GROUP BY {keys}{_cols(TELEMETRY_COLUMNS)}) {by}"
    )
    join = f"JOIN ({dups}) d USING ({group})" if group else f"CROSS JOIN ({dups}) d"
    return f"""
SELECT {keys}n, 100.0 * (1 - nulls / ({len(TELEMETRY_COLUMNS)}.0 * n)) AS completeness,
  100.0 - 100.0 * rng / greatest({len(RANGE_RULES)}.0 * n, 1) AS validity,
  100.0 * (1 - COALESCE(d.dups, 0) / greatest(n, 1)) AS uniqueness,
  100.0 - 100.0 * cat / greatest(2.0 * n, 1) AS consistency
FROM (SELECT {keys}count(*) AS n, {_NULL_CELLS} AS nulls, {rng} AS rng, {cat} AS cat FROM ({PARSED}) {by}) a {join}
"""


DQ_SCORE = f"""
WITH s AS ({_score_counts("")})
SELECT 'completeness' AS component, {_round("completeness", 2)} AS score FROM s UNION ALL
SELECT 'validity', {_round("validity", 2)} FROM s UNION ALL
SELECT 'uniqueness', {_round("uniqueness", 2)} FROM s UNION ALL
SELECT 'consistency', {_round("consistency", 2)} FROM s UNION ALL
SELECT 'overall_dq_score', {_round("(completeness + validity + uniqueness + consistency) / 4", 2)} FROM s
"""
DQ_SCORE_BY_COLLECTOR = f"""
SELECT collector, n AS rows, {_round("completeness", 2)} AS completeness, {_round("validity", 2)} AS validity,
  {_round("uniqueness", 2)} AS uniqueness, {_round("consistency", 2)} AS consistency,
  {_round("(completeness + validity + uniqueness + consistency) / 4", 2)} AS overall_dq_score
FROM ({_score_counts("collector").replace(f"FROM ({PARSED})", f"FROM (SELECT *, COALESCE(NULLIF(regexp_extract(source_file, '(collector-[^/]+)', 1), ''), 'unknown') AS collector FROM ({PARSED}))")})
"""
DQ_SCORE_BY_FILE = f"""
SELECT source_file, n AS rows, {_round("completeness", 2)} AS completeness, {_round("validity", 2)} AS validity,
  {_round("uniqueness", 2)} AS uniqueness, {_round("consistency", 2)} AS consistency,
  {_round("(completeness + validity + uniqueness + consistency) / 4", 2)} AS overall_dq_score
FROM ({_score_counts("source_file")})
"""

ROOT_CAUSE_VS_INJECTED_FAULTS = f"""
WITH s AS ({FAULT_SCENARIOS})
SELECT scenario,
  CASE WHEN latency_write_p99_ms > 80 AND io_wait_pct > 20 THEN 'disk_bottleneck'
       WHEN latency_write_p99_ms > 80 AND cpu_usage_pct > 85 THEN 'cpu_bottleneck'
       WHEN latency_write_p99_ms > 80 AND memory_usage_pct > 85 THEN 'memory_pressure'
       WHEN latency_write_p99_ms > 80 THEN 'suspicious_unknown' ELSE 'normal' END AS root_cause_label,
  count(*) AS rows
FROM s GROUP BY 1, 2
"""

_TOP = """
(SELECT {keys}, arg_min(root_cause_label, (-c, root_cause_label)) AS top_cause FROM (
   SELECT {keys}, root_cause_label, count(*) AS c FROM {src} WHERE root_cause_label <> 'normal' GROUP BY ALL
 ) GROUP BY ALL)
"""
DEVICE_DAILY_HEALTH = f"""
WITH s AS (SELECT *, CAST(event_ts AS DATE) AS day FROM ({SCORED}))
SELECT a.device_id, a.day, a.rows, a.mean_latency, a.max_latency, a.anomaly_rows, t.top_cause FROM (
  SELECT device_id, day, count(*) AS rows, avg(latency_write_p99_ms) AS mean_latency, max(latency_write_p99_ms) AS max_latency,
    count_if(is_anomaly) AS anomaly_rows FROM s GROUP BY ALL
) a LEFT JOIN {_TOP.format(keys="device_id, day", src="s")} t
  ON a.device_id IS NOT DISTINCT FROM t.device_id AND a.day = t.day
"""
RUN_HEALTH_SUMMARY = f"""
WITH s AS (SELECT * FROM ({SCORED}) WHERE run_id IS NOT NULL),
a AS (
  SELECT run_id, count(*) AS rows, count(DISTINCT device_id) AS devices, min(event_ts) AS first_event_ts,
    max(event_ts) AS last_event_ts, count_if(is_anomaly) AS anomaly_rows FROM s GROUP BY run_id
),
t AS {_TOP.format(keys="run_id", src="s")}
SELECT COALESCE(r.run_id, a.run_id) AS run_id, r.status, r.test_type, r.firmware_version,
  CAST(COALESCE(a.rows, 0) AS BIGINT) AS rows, CAST(COALESCE(a.devices, 0) AS BIGINT) AS devices,
  a.first_event_ts, a.last_event_ts, CAST(COALESCE(a.anomaly_rows, 0) AS BIGINT) AS anomaly_rows, t.top_cause
FROM test_runs r FULL OUTER JOIN a ON r.run_id = a.run_id
LEFT JOIN t ON t.run_id = COALESCE(r.run_id, a.run_id)
"""

LEGACY_FEED_UNION = (
    "SELECT 'current' AS feed, record_id, run_id, event_ts, device_id, device_name, storage_tier, soc_model, "
    + _cols(NUMERIC_COLUMNS)
    + f" FROM ({PARSED}) UNION ALL SELECT 'legacy', record_id, run_id, timezone('UTC', event_ts), device_id, device_name, storage_tier, soc_model, "
    + _cols(f"CAST({c} AS DOUBLE)" if c not in ("cpu_usage_pct", "memory_usage_pct", "io_wait_pct") else "CAST(NULL AS DOUBLE)" for c in NUMERIC_COLUMNS)
    + " FROM telemetry_legacy"
)
LEGACY_QUALITY_RUN = f"""
WITH l AS (SELECT DISTINCT * FROM telemetry_legacy),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id, event_ts ORDER BY record_id) AS rn FROM l) WHERE rn = 1),
c AS (SELECT * FROM f WHERE event_ts IS NOT NULL AND latency_write_p99_ms IS NOT NULL)
SELECT CASE WHEN greatest(latency_write_p99_ms, 0) > 80 THEN 'suspicious_unknown' ELSE 'normal' END AS root_cause_label,
  count(*) AS count,
  {_round("avg(CASE WHEN greatest(latency_write_p99_ms, 0) > 80 THEN 0.25 ELSE 0.0 END)", 3)} AS mean_confidence
FROM c GROUP BY 1
"""

_EXPECTED = ", ".join(f"('{c}')" for c in TELEMETRY_COLUMNS)
DQ_SCHEMA_DIFF = f"""
WITH expected(column_name) AS (VALUES {_EXPECTED}),
present AS (
  SELECT table_name, column_name FROM information_schema.columns
  WHERE table_name IN ('telemetry_raw', 'telemetry_legacy') AND column_name NOT IN ('record_id', 'source_file', 'ingested_at')
),
t AS (SELECT DISTINCT table_name FROM present)
SELECT t.table_name, e.column_name, 'missing' AS status FROM t CROSS JOIN expected e
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.table_name = t.table_name AND p.column_name = e.column_name)
UNION ALL
SELECT table_name, column_name, 'extra' FROM present WHERE column_name NOT IN (SELECT column_name FROM expected)
"""

STAR_SCHEMA_PUBLISH = f"""
SELECT 'enriched' AS table_name, count(*) AS rows_written FROM ({SCORED_TELEMETRY}) UNION ALL
SELECT 'fact_device_metrics', count(*) FROM ({FACT_DEVICE_METRICS}) UNION ALL
SELECT 'dim_device', count(*) FROM ({DIM_DEVICE}) UNION ALL
SELECT 'dim_time', count(*) FROM ({DIM_TIME}) UNION ALL
SELECT 'mart_device_overview', count(*) FROM ({MART_DEVICE_OVERVIEW}) UNION ALL
SELECT 'mart_anomaly_timeline', count(*) FROM ({MART_ANOMALY_TIMELINE}) UNION ALL
SELECT 'mart_root_cause', count(*) FROM ({MART_ROOT_CAUSE})
"""

BATCH_QUALITY_RUN = f"""
WITH n AS (SELECT count(*) AS n FROM telemetry_raw), c AS (SELECT count(*) AS c FROM ({CLEAN_TELEMETRY}))
SELECT 'read_data' AS stage, n AS rows_out FROM n UNION ALL
SELECT 'validate_data', n FROM n UNION ALL
SELECT 'clean_data', c FROM c UNION ALL
SELECT 'feature_engineering', c FROM c UNION ALL
SELECT 'anomaly_detection', c FROM c UNION ALL
SELECT 'root_cause', c FROM c
"""

DASHBOARD_REFRESH = " UNION ALL ".join(
    f"SELECT '{name}' AS chart, count(*) AS rows FROM ({sql})"
    for name, sql in (
        ("device_anomaly_rate", DEVICE_ANOMALY_RATE),
        ("device_latency_vs_iops", DEVICE_LATENCY_VS_IOPS),
        ("soc_breakdown", SOC_BREAKDOWN),
        ("storage_tier_breakdown", STORAGE_TIER_BREAKDOWN),
        ("detector_timeline", DETECTOR_TIMELINE),
        ("score_box_by_hour", SCORE_BOX_BY_HOUR),
        ("root_cause_breakdown", ROOT_CAUSE_BREAKDOWN),
        ("score_box_by_cause", SCORE_BOX_BY_CAUSE),
        ("flag_heatmap", FLAG_HEATMAP),
    )
)

PROFILE_REPORT = f"""
SELECT 'distribution' AS section, count(*) AS rows FROM ({PROFILE_DISTRIBUTION}) UNION ALL
SELECT 'skew', count(*) FROM ({PROFILE_SKEW}) UNION ALL
SELECT 'correlation', count(*) FROM ({PROFILE_CORRELATION}) UNION ALL
SELECT 'groups', count(*) FROM ({PROFILE_GROUPS})
"""

_SPAN = "(PARTITION BY device_id ORDER BY epoch_us(event_ts) RANGE BETWEEN 1799999999 PRECEDING AND CURRENT ROW)"
ROLLING_STATS_BY_DEVICE_TIME = f"""
SELECT record_id, device_id,
  CASE WHEN count(latency_write_p99_ms) OVER {_SPAN} >= 5 THEN avg(latency_write_p99_ms) OVER {_SPAN} END AS rolling_mean_latency,
  CASE WHEN count(latency_write_p99_ms) OVER {_SPAN} >= 5 THEN stddev_samp(latency_write_p99_ms) OVER {_SPAN} END AS rolling_std_latency,
  CASE WHEN count(total_iops) OVER {_SPAN} >= 5 THEN avg(total_iops) OVER {_SPAN} END AS rolling_mean_iops,
  CASE WHEN count(total_iops) OVER {_SPAN} >= 5 THEN stddev_samp(total_iops) OVER {_SPAN} END AS rolling_std_iops
FROM (SELECT *, read_iops + write_iops AS total_iops FROM ({CLEAN_TELEMETRY}))
"""

# The time-series features with rows in landing order.
LANDING_ORDER_TS_FEATURES = TS_FEATURES.replace("ORDER BY event_ts, record_id", "ORDER BY record_id")

# Largest distance between the cumulative shares of a week and of the baseline, over all values of either.
_DETECTOR_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS value, "
    f"CASE WHEN event_ts >= TIMESTAMP '2026-04-15' THEN CAST(date_trunc('week', event_ts) AS DATE) END AS week_start FROM f WHERE {c} IS NOT NULL"
    for c in _DETECTOR_FEATURES
)
FEATURE_DRIFT_WEEKLY = f"""
WITH f AS MATERIALIZED ({FEATURED}),
v AS MATERIALIZED ({_DETECTOR_VALUES}),
weeks AS (SELECT feature, week_start, count(*) AS n FROM v WHERE week_start IS NOT NULL GROUP BY 1, 2),
base AS (SELECT feature, count(*) AS n FROM v WHERE week_start IS NULL GROUP BY 1),
steps AS (
  SELECT w.feature, w.week_start, w.n AS week_n, v.value,
    count_if(v.week_start IS NULL) AS base_here, count_if(v.week_start IS NOT NULL) AS week_here
  FROM weeks w JOIN v ON v.feature = w.feature AND (v.week_start IS NULL OR v.week_start = w.week_start)
  GROUP BY 1, 2, 3, 4
),
shares AS (
  SELECT s.feature, s.week_start, week_n,
    abs(sum(base_here) OVER along / b.n - sum(week_here) OVER along / week_n) AS gap
  FROM steps s LEFT JOIN base b ON b.feature = s.feature
  WINDOW along AS (PARTITION BY s.feature, s.week_start ORDER BY value)
)
SELECT week_start, feature, week_n AS value_count, max(gap) AS drift FROM shares GROUP BY 1, 2, 3
"""

_CAUSED = """
SELECT *, CASE WHEN NOT COALESCE(latency_write_p99_ms > 80, false) THEN 'normal'
  WHEN io_wait_pct > 20 THEN 'disk_bottleneck' WHEN cpu_usage_pct > 85 THEN 'cpu_bottleneck'
  WHEN memory_usage_pct > 85 THEN 'memory_pressure' ELSE 'suspicious_unknown' END AS cause
"""
INCIDENT_LOG = f"""
WITH r AS (SELECT * FROM ({_CAUSED} FROM ({CLEAN_TELEMETRY})) WHERE device_id IS NOT NULL AND cause <> 'normal'),
g AS (
  SELECT *, COALESCE(epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts)) > 900000000, false) AS apart FROM r
),
n AS (SELECT *, sum(CAST(apart AS INT)) OVER (PARTITION BY device_id ORDER BY event_ts) AS incident FROM g),
c AS (SELECT device_id, incident, cause, count(*) AS k FROM n GROUP BY 1, 2, 3),
t AS (SELECT device_id, incident, first(cause ORDER BY k DESC, cause) AS top_cause FROM c GROUP BY 1, 2)
SELECT device_id, min(event_ts) AS incident_start, max(event_ts) AS incident_end, count(*) AS rows,
  max(latency_write_p99_ms) AS peak_latency, any_value(top_cause) AS top_cause
FROM n JOIN t USING (device_id, incident) GROUP BY device_id, incident
"""

# Telemetry against the rules of high-end devices; only their numeric columns and the event time are parsed.
_OWN_NUMERIC = ("latency_write_p99_ms", "cpu_usage_pct", "nvme_queue_depth")
_OWN_PARSED = "SELECT " + _cols(
    (_num(c) if c in _OWN_NUMERIC else _ts(c) if c == "event_ts" else c) + f" AS {c}, " + f"{c} AS landed_{c}" for c in TELEMETRY_COLUMNS
) + " FROM telemetry_raw"
OWN_RULES_QUALITY = f"""
WITH p AS ({_OWN_PARSED}),
a AS (
  SELECT count(*) AS n, {_NULL_CELLS} AS nulls,
    {_cols(f"count_if(landed_{c} IS NOT NULL AND {c} IS NULL) AS bad_{c}" for c in _OWN_NUMERIC)},
    count_if(latency_write_p99_ms < 1 OR latency_write_p99_ms > 100) AS r_latency, count_if(cpu_usage_pct > 90) AS r_cpu, count_if(nvme_queue_depth < 2) AS r_queue,
    count_if(soc_model IS NULL OR soc_model NOT IN ('M1', 'M2')) AS c_soc,
    count_if(storage_tier IS NULL OR storage_tier NOT IN ('512GB', '1TB')) AS c_tier
  FROM p
),
d AS (SELECT sum(c - 1) AS dups FROM (SELECT count(*) AS c FROM p GROUP BY {_cols(TELEMETRY_COLUMNS)})),
s AS (
  SELECT *, 100.0 * (1 - nulls / (20.0 * n)) AS completeness, 100.0 - 100.0 * (r_latency + r_cpu + r_queue) / (3.0 * n) AS validity,
    100.0 * (1 - dups / n) AS uniqueness, 100.0 - 100.0 * (c_soc + c_tier) / (2.0 * n) AS consistency
  FROM a CROSS JOIN d
)
SELECT 'missing_column' AS check_name, 'firmware_version' AS subject, 1.0::DOUBLE AS value UNION ALL
SELECT 'extra_column', 'run_id', 1.0 UNION ALL
{" UNION ALL ".join(f"SELECT 'bad_tokens', '{c}', bad_{c} FROM s" for c in _OWN_NUMERIC)} UNION ALL
SELECT 'range_violations', 'latency_write_p99_ms', r_latency FROM s UNION ALL
SELECT 'range_violations', 'cpu_usage_pct', r_cpu FROM s UNION ALL
SELECT 'range_violations', 'nvme_queue_depth', r_queue FROM s UNION ALL
SELECT 'category_violations', 'soc_model', c_soc FROM s UNION ALL
SELECT 'category_violations', 'storage_tier', c_tier FROM s UNION ALL
{" UNION ALL ".join(f"SELECT 'score', '{c}', {_round(c, 2)} FROM s" for c in ("completeness", "validity", "uniqueness", "consistency"))} UNION ALL
SELECT 'score', 'overall_dq_score', {_round("(completeness + validity + uniqueness + consistency) / 4", 2)} FROM s
"""

# The z-score half of scoring later telemetry with detectors fitted on earlier telemetry.
SAVED_ZSCORES = f"""
WITH f AS MATERIALIZED ({FEATURED}),
s AS (SELECT {_stats(_DETECTOR_FEATURES)} FROM f WHERE event_ts < TIMESTAMP '2026-04-15'),
z AS (SELECT record_id, greatest({_cols(f"abs((f.{c} - s.m_{c}) / s.s_{c})" for c in _DETECTOR_FEATURES)}) AS mz_max_zscore FROM f CROSS JOIN s WHERE event_ts >= TIMESTAMP '2026-04-15')
SELECT record_id, mz_max_zscore, {_flag("mz_max_zscore > 3.0")} AS mz_anomaly FROM z
"""

# Daily and running writes per device.
DEVICE_WEAR_DAILY = f"""
WITH d AS (
  SELECT device_id, CAST(event_ts AS DATE) AS day, COALESCE(sum(host_writes_mb), 0) AS host, COALESCE(sum(nand_writes_mb), 0) AS nand,
    sum(host_writes_mb) FILTER (nand_writes_mb IS NOT NULL) AS both_host, sum(nand_writes_mb) FILTER (host_writes_mb IS NOT NULL) AS both_nand
  FROM ({CLEAN_TELEMETRY}) WHERE device_id IS NOT NULL GROUP BY 1, 2
)
SELECT device_id, day, host AS host_writes_mb, nand AS nand_writes_mb, sum(nand) OVER w AS total_nand_writes_mb,
  sum(both_nand) OVER w / NULLIF(sum(both_host) OVER w, 0) AS write_amplification_to_date
FROM d WINDOW w AS (PARTITION BY device_id ORDER BY day)
"""


def _usual(c: str, valid: str) -> str:
    return f"""(SELECT device_id, {c} FROM (SELECT device_id, {c}, count(*) AS k FROM c WHERE device_id IS NOT NULL AND {valid} GROUP BY 1, 2)
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY k DESC, {c}) = 1)"""


_VALID_ATTRIBUTES = {
    "device_name": "{0}device_name IN (SELECT model_name FROM device_models)",
    "storage_tier": "{0}storage_tier IN ('128GB', '256GB', '512GB', '1TB')",
    "soc_model": "{0}soc_model IN ('A15', 'A16', 'A17', 'M1', 'M2')",
}
DEVICE_ATTRIBUTE_REPAIR = f"""
WITH c AS MATERIALIZED ({CLEAN_TELEMETRY}),
r AS (
  SELECT c.record_id, c.device_id, c.device_name AS n, c.storage_tier AS t, c.soc_model AS s,
    {_cols(f"CASE WHEN {v.format('c.')} THEN c.{k} ELSE COALESCE(u_{k}.{k}, 'unknown') END AS {k}" for k, v in _VALID_ATTRIBUTES.items())}
  FROM c {" ".join(f"LEFT JOIN {_usual(k, v.format(''))} u_{k} ON c.device_id = u_{k}.device_id" for k, v in _VALID_ATTRIBUTES.items())}
)
SELECT record_id, device_id, device_name, storage_tier, soc_model, (n, t, s) <> (device_name, storage_tier, soc_model) AS repaired FROM r
"""

# Each device's median against its device group's, in scaled median absolute deviations.
DEVICE_PEER_OUTLIERS = f"""
WITH f AS MATERIALIZED (SELECT f.*, m.device_group FROM ({FEATURED}) f JOIN device_models m ON f.device_name = m.model_name WHERE device_id IS NOT NULL),
v AS ({" UNION ALL ".join(f"SELECT device_group, device_id, '{c}' AS feature, median({c}) AS value FROM f GROUP BY 1, 2 HAVING count({c}) > 0" for c in _DETECTOR_FEATURES if c != "burstiness")}),
p AS (SELECT *, median(value) OVER (PARTITION BY device_group, feature) AS peer_median FROM v),
s AS (SELECT *, median(abs(value - peer_median)) OVER (PARTITION BY device_group, feature) AS spread FROM p),
z AS (SELECT *, {_round("(value - peer_median) / NULLIF(1.4826 * spread, 0)", 6)} AS robust_zscore FROM s)
SELECT device_group, device_id, feature, value, peer_median, robust_zscore, {_flag("abs(robust_zscore) > 3")} AS outlier FROM z
"""

# Neighbouring reports of a device in a run with at least one missing between them.
RUN_REPORTING_GAPS = f"""
WITH p AS (
  SELECT DISTINCT run_id, device_id, event_ts AS seen FROM ({PARSED})
  WHERE run_id IS NOT NULL AND device_id IS NOT NULL AND event_ts >= TIMESTAMP '2000-01-01' AND epoch_us(event_ts) <= epoch_us(ingested_at) + 300000000
),
e AS (SELECT run_id, {_ts("ended_at")} AS ended_at FROM test_runs),
l AS (SELECT run_id, device_id, max(seen) AS last FROM p GROUP BY 1, 2),
q AS (
  SELECT run_id, device_id, seen, false AS open_end FROM p UNION ALL
  SELECT run_id, device_id, ended_at, true FROM l JOIN e USING (run_id) WHERE ended_at > last
),
g AS (SELECT run_id, device_id, lag(seen) OVER (PARTITION BY run_id, device_id ORDER BY seen) AS gap_start, seen AS gap_end, open_end FROM q),
n AS (SELECT *, CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 300000000.0 + 0.5) AS BIGINT) - 1 AS missing_reports FROM g)
SELECT run_id, device_id, gap_start, gap_end, missing_reports, open_end FROM n WHERE missing_reports >= 1
"""

# Completed runs against the previous one of their kind.
RUN_REGRESSION_CHECK = f"""
WITH m AS (
  SELECT run_id, median(latency_write_p99_ms) AS latency, median(read_iops + write_iops) AS iops
  FROM ({FAULT_SCENARIOS}) WHERE scenario = 'none' GROUP BY 1
),
r AS (SELECT *, {_ts("started_at")} AS started FROM test_runs JOIN m USING (run_id) WHERE status = 'completed'),
p AS (
  SELECT *, lag(run_id) OVER w AS p_run, lag(firmware_version) OVER w AS p_firmware, lag(latency) OVER w AS p_latency, lag(iops) OVER w AS p_iops
  FROM r WHERE started IS NOT NULL WINDOW w AS (PARTITION BY device_group, test_type ORDER BY started, run_id)
)
SELECT run_id, device_group, test_type, firmware_version, p_run AS previous_run_id, p_firmware AS previous_firmware_version,
  latency AS median_write_latency, iops AS median_total_iops,
  {_round("latency / NULLIF(p_latency, 0) - 1", 6)} AS latency_change, {_round("iops / NULLIF(p_iops, 0) - 1", 6)} AS iops_change
FROM p
"""

# Every threshold of every signal judged by the fault log.
_SIGNALS = (
    ("latency_write_p99_ms", 80, "true", "scenario <> 'none'"),
    ("mz_max_zscore", 3, "true", "scenario <> 'none'"),
    ("io_wait_pct", 20, "scenario <> 'none'", "scenario = 'disk_bottleneck'"),
    ("cpu_usage_pct", 85, "scenario <> 'none'", "scenario = 'cpu_bottleneck'"),
    ("memory_usage_pct", 85, "scenario <> 'none'", "scenario = 'memory_pressure'"),
)
SIGNAL_THRESHOLD_TUNING = f"""
WITH s AS MATERIALIZED (SELECT a.*, b.scenario FROM ({SCORED}) a JOIN ({FAULT_SCENARIOS}) b USING (record_id)),
v AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS signal, {c} AS value, CAST({find} AS INT) AS wanted, 1 AS n FROM s WHERE {c} IS NOT NULL AND {judged}" for c, _, judged, find in _SIGNALS)}
  UNION ALL {" UNION ALL ".join(f"SELECT '{c}', {d}, 0, 0" for c, d, _, _ in _SIGNALS)}
),
k AS (SELECT signal, value, sum(wanted) AS wanted, sum(n) AS n FROM v GROUP BY 1, 2),
t AS (
  SELECT signal, value, COALESCE(sum(wanted) OVER above, 0) AS hits, COALESCE(sum(n) OVER above, 0) AS flagged, sum(wanted) OVER (PARTITION BY signal) AS to_find
  FROM k WINDOW above AS (PARTITION BY signal ORDER BY value DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
f AS (SELECT *, 2.0::DOUBLE * hits / (flagged + to_find) AS f1 FROM t WHERE to_find > 0),
b AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY signal ORDER BY f1 DESC, value) = 1),
d(signal, default_threshold) AS (VALUES {_cols(f"('{c}', {d}::DOUBLE)" for c, d, _, _ in _SIGNALS)})
SELECT d.signal, b.value AS best_threshold, b.hits / NULLIF(b.flagged, 0)::DOUBLE AS precision, b.hits / b.to_find::DOUBLE AS recall, b.f1,
  default_threshold, f.f1 AS default_f1
FROM d LEFT JOIN b USING (signal) LEFT JOIN f ON f.signal = d.signal AND f.value = default_threshold
"""

# The part of the recall per device group that doesn't depend on a trained forest.
RULE_FAULT_RECALL = f"""
SELECT COALESCE(m.device_group, 'unknown') AS device_group, scenario, count(*) AS in_window,
  avg(CAST(is_anomaly AS INT)) AS rule_recall, avg(CAST(mz_anomaly AS INT)) AS zscore_recall
FROM ({SCORED}) a JOIN (SELECT record_id, scenario FROM ({FAULT_SCENARIOS})) b USING (record_id) LEFT JOIN device_models m ON a.device_name = m.model_name
WHERE scenario <> 'none' GROUP BY 1, 2
"""
