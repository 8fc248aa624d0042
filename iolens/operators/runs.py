"""Reports per test run: stretches without telemetry, and slowdowns against the run before."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import LATENCY, TS
from ..functions.exprs import round_half_even, safe_ratio
from ..functions.parse import parse_instant
from .quantiles import exact_quantiles, to_long

# Clocks that report earlier times, or times this far after arrival, are faulty.
EARLIEST = datetime(2000, 1, 1, tzinfo=timezone.utc)
CLOCK_TOLERANCE_S = 300


def run_reporting_gaps(parsed: DataFrame, runs: DataFrame, every_minutes: int = 5) -> DataFrame:
    """The stretches of a run in which a device missed at least one report, up to the run's end.

    ``parsed`` is landed telemetry with a parsed event time. Rows without a run or a device and rows
    of faulty clocks don't count as reports; late ones do. A run that isn't registered, or has
    no readable end after the last report, ends with that report.

    Gaps are found within each day of a device first, then between its days, so that a device
    that reports very often is spread over as many tasks as it has days.
    """
    ahead = F.unix_micros(TS) - F.unix_micros("ingested_at")
    usable = F.col("run_id").isNotNull() & F.col("device_id").isNotNull() & (F.col(TS) >= F.lit(EARLIEST)) & (ahead <= CLOCK_TOLERANCE_S * 1_000_000)
    device = ["run_id", "device_id"]
    reports = parsed.where(usable).select(*device, F.to_date(TS).alias("day"), TS).distinct()
    days = reports.groupBy(*device, "day").agg(F.min(TS).alias("first"), F.max(TS).alias("last"))

    def pairs(rows: DataFrame, start: Column, end: str, open_end: bool = False) -> DataFrame:
        return rows.select(*device, start.alias("gap_start"), F.col(end).alias("gap_end"), F.lit(open_end).alias("open_end"))

    within = pairs(reports, F.lag(TS).over(Window.partitionBy(*device, "day").orderBy(TS)), TS)
    between = pairs(days, F.lag("last").over(Window.partitionBy(*device).orderBy("day")), "first")
    ends = runs.select("run_id", parse_instant("ended_at").alias("ended_at"))
    last = days.groupBy(*device).agg(F.max("last").alias("last")).join(ends, "run_id").where(F.col("ended_at") > F.col("last"))
    found = within.unionByName(between).unionByName(pairs(last, F.col("last"), "ended_at", open_end=True))

    # Whole intervals between the two points, halves up, less the report that did come.
    interval = every_minutes * 60_000_000
    length = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    missing = F.floor((length + F.lit(interval // 2)) / F.lit(interval)).cast("long") - 1
    return found.withColumn("missing_reports", missing).where(F.col("missing_reports") >= 1).select(*device, "gap_start", "gap_end", "missing_reports", "open_end")


def run_regression_check(healthy: DataFrame, runs: DataFrame) -> DataFrame:
    """Median write latency and total IOPS of each completed run against the previous one of its kind.

    ``healthy`` is cleaned telemetry with ``total_iops`` and without rows of injected faults. Runs of one
    device group and test type are compared in order of their start. Runs without a readable start or
    without such telemetry are left out. A change is null without a previous median above 0.
    """
    measures = {LATENCY: "median_write_latency", "total_iops": "median_total_iops"}
    long = to_long(healthy.where(F.col("run_id").isNotNull()), list(measures), ["run_id"], "measure")
    medians = exact_quantiles(long, {"median": 0.5}, ["run_id", "measure"])
    per_run = medians.groupBy("run_id").agg(*[F.max(F.when(F.col("measure") == m, F.col("median"))).alias(name) for m, name in measures.items()])

    completed = runs.where(F.col("status") == "completed").withColumn("started", parse_instant("started_at")).where(F.col("started").isNotNull())
    before = Window.partitionBy("device_group", "test_type").orderBy("started", "run_id")

    def change(measure: str) -> Column:
        return round_half_even(safe_ratio(measure, F.lag(measure).over(before)) - F.lit(1.0), 6)

    return completed.join(per_run, "run_id").select(
        "run_id",
        "device_group",
        "test_type",
        "firmware_version",
        F.lag("run_id").over(before).alias("previous_run_id"),
        F.lag("firmware_version").over(before).alias("previous_firmware_version"),
        *measures.values(),
        change("median_write_latency").alias("latency_change"),
        change("median_total_iops").alias("iops_change"),
    )
