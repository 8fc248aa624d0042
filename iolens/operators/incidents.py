"""High-latency reports gathered into incidents per device.

Reports of one device belong together while no gap between them exceeds a limit. A device
that reports very often is split by day: incidents are first found within each device and
day, and those that a midnight cut apart are joined afterwards. Incidents of a device lie
further apart than the gap, so the second step sees a number of rows bounded by the
length of the history, however many reports there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import LATENCY, TS

GAP_MINUTES = 15
_CAUSES = ("cpu_bottleneck", "disk_bottleneck", "memory_pressure", "suspicious_unknown")


def _numbered(rows: DataFrame, by: list[str], start: str, end: str, gap: Column) -> DataFrame:
    """Add ``incident``: how many gaps lie before a row among those of its group."""
    in_order = Window.partitionBy(*by).orderBy(start)
    apart = F.unix_micros(start) - F.unix_micros(F.lag(end).over(in_order)) > gap
    return rows.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("incident", F.sum("_apart").over(in_order))


def incident_log(labelled: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """One row per incident: device, first and last time, reports, peak write latency and main cause.

    ``labelled`` has a ``root_cause_label``. Normal rows and rows without a device or a time don't
    count and don't end an incident. The main cause is the most frequent label, the
    alphabetically first of equally frequent ones.
    """
    gap = F.lit(int(gap_minutes * 60_000_000))
    reports = labelled.where(F.col("device_id").isNotNull() & F.col(TS).isNotNull() & F.col("root_cause_label").isin(*_CAUSES))
    reports = reports.select("device_id", TS, LATENCY, "root_cause_label", F.to_date(TS).alias("day"))

    causes = [F.count_if(F.col("root_cause_label") == cause).alias(cause) for cause in _CAUSES]
    span = [F.min(TS).alias("incident_start"), F.max(TS).alias("incident_end"), F.count(F.lit(1)).alias("rows"), F.max(LATENCY).alias("peak_latency")]
    daily = _numbered(reports, ["device_id", "day"], TS, TS, gap).groupBy("device_id", "day", "incident").agg(*span, *causes)

    whole = [F.min("incident_start").alias("incident_start"), F.max("incident_end").alias("incident_end"), F.sum("rows").alias("rows"), F.max("peak_latency").alias("peak_latency")]
    joined = _numbered(daily.drop("incident"), ["device_id"], "incident_start", "incident_end", gap)
    incidents = joined.groupBy("device_id", "incident").agg(*whole, *[F.sum(cause).alias(cause) for cause in _CAUSES])
    # The smallest (minus count, name) is the most frequent label, ties by name.
    top = F.array_min(F.array(*[F.struct((-F.col(cause)).alias("n"), F.lit(cause).alias("cause")) for cause in _CAUSES]))["cause"]
    return incidents.select("device_id", "incident_start", "incident_end", "rows", "peak_latency", top.alias("top_cause"))
