"""Frames, incidents and drift on small made-up telemetry, around the borders of blocks and days."""

import random
from datetime import datetime, timedelta, timezone
from statistics import mean, stdev

import numpy as np
import pytest

from iolens.config import RANGE_RULES, TELEMETRY_COLUMNS
from iolens.operators.drift import feature_drift_weekly
from iolens.operators.features import rolling_by_time
from iolens.operators.incidents import incident_log
from iolens.operators.quality import QualityRules, check_by_rules

START = datetime(2026, 3, 1, 23, 0, tzinfo=timezone.utc)


@pytest.mark.parametrize("block_minutes", [30, 31, 24 * 60])
def test_time_frames_at_block_borders(spark, block_minutes):
    # One device reports far more often than the others, a third has no name.
    draw = random.Random(3)
    rows = [(i, START + timedelta(seconds=draw.choice([60, 600, 1800]) * draw.randint(0, 20)), draw.choice(["busy", "busy", "busy", "b", None]), draw.choice([None, 1.0, 5.0, 9.0]), 2.0, 1.0) for i in range(400)]
    frame = spark.createDataFrame(rows, "record_id long, event_ts timestamp, device_id string, latency_write_p99_ms double, read_iops double, write_iops double")
    found = {r["record_id"]: r for r in rolling_by_time(frame, block_seconds=block_minutes * 60).collect()}
    assert len(found) == len(rows)
    for record_id, at, device, *_ in rows:
        values = [r[3] for r in rows if r[2] == device and at - timedelta(minutes=30) < r[1] <= at and r[3] is not None]
        expected = (mean(values), stdev(values)) if len(values) >= 5 else (None, None)
        assert (found[record_id]["rolling_mean_latency"], found[record_id]["rolling_std_latency"]) == pytest.approx(expected)


def test_incidents_across_midnight_and_gaps(spark):
    minutes = [0, 15, 31, 46, 61, 76, 200]  # midnight lies between 46 and 61
    causes = ["disk_bottleneck", "cpu_bottleneck", "memory_pressure", "disk_bottleneck", "disk_bottleneck", "memory_pressure", "cpu_bottleneck"]
    rows = [("a", START + timedelta(minutes=m), float(m), cause) for m, cause in zip(minutes, causes)]
    rows += [("a", START + timedelta(minutes=100), 500.0, "normal"), (None, START, 90.0, "cpu_bottleneck"), ("b", None, 90.0, "cpu_bottleneck")]
    found = incident_log(spark.createDataFrame(rows, "device_id string, event_ts timestamp, latency_write_p99_ms double, root_cause_label string"))
    spans = {(r["incident_start"] - found.agg({"incident_start": "min"}).first()[0]).total_seconds() / 60: r for r in found.collect()}
    assert {start: (r["rows"], r["peak_latency"], r["top_cause"]) for start, r in spans.items()} == {
        0: (2, 15.0, "cpu_bottleneck"),
        31: (4, 76.0, "disk_bottleneck"),
        200: (1, 200.0, "cpu_bottleneck"),
    }


def test_drift_of_equal_disjoint_and_tied_values(spark):
    draw = random.Random(8)
    cutoff = datetime(2026, 4, 15, tzinfo=timezone.utc)
    week = lambda number: cutoff + timedelta(days=7 * number)
    base = [draw.choice([1.0, 2.0, 3.0, 7.5]) for _ in range(300)]
    tied = [draw.choice([1.0, 2.0, 2.5, 9.0]) for _ in range(40)]
    rows = [(week(-1), v, None) for v in base] + [(week(0), v, 4.0) for v in base] + [(week(1), v + 100, None) for v in base] + [(week(2), v, None) for v in tied] + [(None, 1.0, 1.0)]
    found = feature_drift_weekly(spark.createDataFrame(rows, "event_ts timestamp, a double, b double"), cutoff, ["a", "b"]).collect()
    drift = {(r["week_start"].isoformat(), r["feature"]): (r["value_count"], r["drift"]) for r in found}
    share = lambda values, x: np.mean(np.array(values) <= x)
    largest = max(abs(share(base, x) - share(tied, x)) for x in base + tied)
    assert drift == {
        ("2026-04-13", "a"): (300, 0.0),
        ("2026-04-20", "a"): (300, 1.0),
        ("2026-04-27", "a"): (40, pytest.approx(largest)),
        ("2026-04-13", "b"): (300, None),
    }


def test_own_rules_and_their_defaults(spark):
    columns = [c for c in TELEMETRY_COLUMNS if c != "cpu_usage_pct"]
    row = {c: "1" for c in columns} | {"event_ts": "2026-03-01T00:00:00Z", "soc_model": "M1", "storage_tier": "1TB", "read_iops": "error", "write_iops": "-1"}
    raw = spark.createDataFrame([tuple(row[c] for c in columns)] * 2, ", ".join(f"{c} string" for c in columns)).selectExpr("*", "'f' as source_file")
    report, parsed = check_by_rules(raw)
    found = {(r["check_name"], r["subject"]): r["value"] for r in report.collect()}
    assert found["missing_column", "cpu_usage_pct"] == 1 and found["bad_tokens", "read_iops"] == 2
    assert {subject for check, subject in found if check == "range_violations"} == set(RANGE_RULES)
    assert found["range_violations", "write_iops"] == 2 and found["score", "uniqueness"] == 50
    assert dict(parsed.dtypes)["write_iops"] == "double" and parsed.columns == raw.columns
    report, parsed = check_by_rules(raw, QualityRules(numeric_columns=[], ranges={}, categories={"soc_model": ["M2"]}))
    found = {(r["check_name"], r["subject"]): r["value"] for r in report.collect()}
    assert found["category_violations", "soc_model"] == 2 and found["score", "consistency"] == 0 and found["score", "validity"] == 100
    assert dict(parsed.dtypes)["write_iops"] == "string"
