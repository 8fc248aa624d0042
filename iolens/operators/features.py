"""Row-wise and rolling telemetry features.

Row-wise ratios are plain projections. Rolling statistics use fleet-wide
trailing row frames (the row and the 29 before it in ``(event_ts, record_id)``
order, across all devices) computed by :func:`ordered.trailing_frames`, so no
single task ever has to see the whole fleet. Only the few columns the frames
need travel through that sort; the results join back on ``record_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import LATENCY, ROW_ID, TS, RollingParams
from ..functions.exprs import flag, safe_ratio
from .ordered import span_frames, trailing_frames

ROW_FEATURES = (
    "write_amplification",
    "throughput_per_iop",
    "saturation_score",
    "total_iops",
    "io_mix",
    "cpu_to_io_ratio",
    "io_wait_to_latency_ratio",
)
ROLLING_FEATURES = ("rolling_mean_latency", "rolling_std_latency", "rolling_mean_iops", "rolling_std_iops")
FEATURE_COLUMNS = ROW_FEATURES + ROLLING_FEATURES + ("burstiness",)
# Order of the twelve feature columns in the feature table.
FEATURE_ORDER = (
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
TS_COLUMNS = (
    "rolling_mean_latency",
    "rolling_std_latency",
    "rolling_mean_iops",
    "rolling_std_iops",
    "latency_trend",
    "latency_trend_flag",
    "latency_spike",
    "iops_spike",
)


def total_iops() -> Column:
    return F.col("read_iops") + F.col("write_iops")


def disk_efficiency(df: DataFrame) -> DataFrame:
    """Write amplification (flash / host writes) and throughput per I/O operation."""
    return df.withColumns(
        {
            "write_amplification": safe_ratio("nand_writes_mb", "host_writes_mb"),
            "throughput_per_iop": safe_ratio(
                F.col("read_throughput_mb_s") + F.col("write_throughput_mb_s"), total_iops()
            ),
        }
    )


def saturation_score(df: DataFrame) -> DataFrame:
    """Queue depth times write latency."""
    return df.withColumn("saturation_score", F.col("nvme_queue_depth") * F.col(LATENCY))


def workload_behavior(df: DataFrame) -> DataFrame:
    """Total IOPS, read share and the cpu / io-wait / latency ratios."""
    return df.withColumn("total_iops", total_iops()).withColumns(
        {
            "io_mix": safe_ratio("read_iops", "total_iops"),
            "cpu_to_io_ratio": safe_ratio("cpu_usage_pct", "io_wait_pct"),
            "io_wait_to_latency_ratio": safe_ratio("io_wait_pct", LATENCY),
        }
    )


def row_features(df: DataFrame) -> DataFrame:
    """All row-wise features in one projection."""
    return workload_behavior(saturation_score(disk_efficiency(df)))


def _rolling_compute(value_cols: dict[str, str], min_periods: int, trend_col: str | None):
    def compute(ordered, frame, x):
        out = {}
        for tag, c in value_cols.items():
            enough = F.count(c).over(frame) >= F.lit(min_periods)
            out[f"rolling_mean_{tag}"] = F.when(enough, F.avg(c).over(frame))
            out[f"rolling_std_{tag}"] = F.when(enough, F.stddev_samp(c).over(frame))
        if trend_col is not None:
            m = F.count(F.lit(1)).over(frame).cast("double")
            present = F.count(trend_col).over(frame)
            spread = m * (m * m - F.lit(1.0)) / F.lit(12.0)
            sxy = F.regr_sxy(F.col(trend_col), x).over(frame)
            out["latency_trend"] = F.when((present >= F.lit(min_periods)) & (m > F.lit(1.0)), sxy / spread)
        return out

    return compute


def rolling_table(
    df: DataFrame,
    params: RollingParams = RollingParams(),
    *,
    partition_by: Sequence[str] = (),
    value_cols: dict[str, str] | None = None,
    trend: bool = True,
    min_periods: int | None = None,
    order_by: Sequence[str] = (TS, ROW_ID),
    block_rows: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """record_id (plus ``carry`` columns) with trailing-frame statistics.

    ``value_cols`` maps a suffix to a column: ``rolling_mean_<suffix>`` and
    ``rolling_std_<suffix>`` are the mean and sample standard deviation of the
    frame's non-NULL values, NULL with fewer than ``min_periods`` of them.
    With ``trend``, ``latency_trend`` is the least-squares slope of write latency
    against row position whose denominator spans every frame position.
    """
    if value_cols is None:
        value_cols = {"latency": LATENCY, "iops": "total_iops"}
    mp = params.min_periods if min_periods is None else min_periods
    need = {ROW_ID, *order_by, *partition_by, *value_cols.values(), *carry}
    if trend:
        need.add(LATENCY)
    narrow = df.select(*[c for c in df.columns if c in need])
    compute = _rolling_compute(value_cols, mp, LATENCY if trend else None)
    return trailing_frames(
        narrow,
        list(order_by),
        compute,
        size=params.window,
        partition_by=partition_by,
        block_rows=block_rows,
    )


def rolling_by_time(df: DataFrame, minutes: int = 30, min_periods: int = 5, *, partition_by: Sequence[str] = ("device_id",), block_seconds: int | None = None) -> DataFrame:
    """record_id, the group columns and the rolling statistics over the last ``minutes`` of each row's group.

    As :func:`rolling_table`, but a frame spans time instead of a number of rows, so its
    length doesn't depend on how often a device reports. Missing devices form one group.
    """
    base = df if "total_iops" in df.columns else df.withColumn("total_iops", total_iops())
    narrow = base.where(F.col(TS).isNotNull()).select(ROW_ID, TS, *partition_by, LATENCY, "total_iops")
    compute = _rolling_compute({"latency": LATENCY, "iops": "total_iops"}, min_periods, None)
    rolled = span_frames(
        narrow, TS, lambda frame: compute(None, frame, None), seconds=minutes * 60, partition_by=partition_by, block_seconds=block_seconds
    )
    return rolled.select(ROW_ID, *partition_by, *ROLLING_FEATURES)


def select_features(clean: DataFrame, columns: Sequence[str], params: RollingParams = RollingParams(), order_by: Sequence[str] = (TS, ROW_ID)) -> DataFrame:
    """The named columns of the featured table, sorting only what these need.

    ``order_by`` is the order of the rolling frames, by time unless given.
    """
    columns, rows = list(dict.fromkeys(columns)), row_features(clean)
    own = [c for c in columns if c in rows.columns]
    if len(own) < len(columns):
        trend = any(c.startswith("latency_trend") for c in columns)
        rows = rolling_table(rows, params, trend=trend, order_by=order_by, carry=own)
        rows = rows.withColumn("burstiness", safe_ratio("rolling_std_iops", "rolling_mean_iops"))
        rows = ts_flags(rows if trend else rows.withColumn("latency_trend", F.lit(None).cast("double")), params)
    return rows.select(*columns)


def with_rolling(
    df: DataFrame,
    params: RollingParams = RollingParams(),
    *,
    partition_by: Sequence[str] = (),
    trend: bool = True,
    block_rows: int | None = None,
) -> DataFrame:
    """df with the four rolling statistics, burstiness and (optionally) the latency trend and flags."""
    base = df if "total_iops" in df.columns else df.withColumn("total_iops", total_iops())
    rolled = rolling_table(base, params, partition_by=partition_by, trend=trend, block_rows=block_rows)
    new_cols = [c for c in rolled.columns if c.startswith("rolling_") or c == "latency_trend"]
    out = base.drop(*[c for c in new_cols if c in base.columns]).join(rolled.select(ROW_ID, *new_cols), ROW_ID)
    out = out.withColumn("burstiness", safe_ratio("rolling_std_iops", "rolling_mean_iops"))
    if trend:
        out = ts_flags(out, params)
    return out


def ts_flags(df: DataFrame, params: RollingParams = RollingParams()) -> DataFrame:
    """Trend and spike flags from the rolling columns; never NULL."""
    k = F.lit(params.spike_multiplier)
    return df.withColumns(
        {
            "latency_trend_flag": flag(F.col("latency_trend") > F.lit(params.trend_threshold)),
            "latency_spike": flag(F.col(LATENCY) > k * F.col("rolling_mean_latency")),
            "iops_spike": flag(F.col("total_iops") > k * F.col("rolling_mean_iops")),
        }
    )


def build_features(
    clean: DataFrame, params: RollingParams = RollingParams(), *, trend: bool = True, block_rows: int | None = None
) -> DataFrame:
    """Cleaned telemetry with the twelve engineered features (and, by default, the time-series flags)."""
    return with_rolling(row_features(clean), params, trend=trend, block_rows=block_rows)


def ts_summary(featured: DataFrame) -> DataFrame:
    """(feature, count, pct) for the three time-series flags."""
    from ..functions.exprs import count_true, round_half_even

    names = ("latency_trend_flag", "latency_spike", "iops_spike")
    agg = featured.agg(F.count(F.lit(1)).alias("_n"), *[count_true(F.col(n)).alias(n) for n in names])
    rows = F.explode(
        F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("count")) for n in names])
    ).alias("r")
    return agg.select("_n", rows).select(
        "r.feature",
        "r.count",
        round_half_even(F.try_divide(F.col("r.count") * F.lit(100.0), F.col("_n")), 2).alias("pct"),
    )


def uncleaned_latency_frames(parsed: DataFrame, params: RollingParams, min_periods: int, block_rows: int | None = None) -> DataFrame:
    """Parsed, uncleaned rows with a time: latency and its trailing mean and std."""
    timed = parsed.where(F.col(TS).isNotNull()).select(ROW_ID, TS, LATENCY)
    rolled = rolling_table(
        timed,
        params,
        value_cols={"latency": LATENCY},
        trend=False,
        min_periods=min_periods,
        block_rows=block_rows,
    )
    return rolled


def sigma_spikes(parsed: DataFrame, params: RollingParams = RollingParams(), *, min_periods: int = 10, k: float = 3.0, block_rows: int | None = None) -> DataFrame:
    """Write latencies more than k rolling standard deviations above the rolling mean."""
    rolled = uncleaned_latency_frames(parsed, params, min_periods, block_rows)
    return rolled.select(
        ROW_ID,
        TS,
        LATENCY,
        F.col("rolling_mean_latency").alias("baseline"),
        F.col("rolling_std_latency").alias("spread"),
        flag(F.col(LATENCY) > F.col("rolling_mean_latency") + F.lit(k) * F.col("rolling_std_latency")).alias("time_spike"),
    )


def rolling_profile(parsed: DataFrame, params: RollingParams = RollingParams(), *, block_rows: int | None = None) -> DataFrame:
    """Write latency with its trailing mean and standard deviation, over uncleaned rows with a time."""
    rolled = uncleaned_latency_frames(parsed, params, params.min_periods, block_rows)
    return rolled.select(
        ROW_ID,
        TS,
        LATENCY,
        F.col("rolling_mean_latency").alias("roll_mean"),
        F.col("rolling_std_latency").alias("roll_std"),
    )


def flagged_timeline(featured: DataFrame) -> DataFrame:
    """Rows with a latency spike, an IOPS spike or a trend flag, with their baselines, in time order."""
    flagged = featured.where(F.col("latency_spike") | F.col("iops_spike") | F.col("latency_trend_flag"))
    return flagged.select(
        ROW_ID,
        TS,
        "device_id",
        LATENCY,
        "rolling_mean_latency",
        "total_iops",
        "rolling_mean_iops",
        "latency_trend",
        "latency_spike",
        "iops_spike",
        "latency_trend_flag",
    ).orderBy(TS, ROW_ID)
