"""Device and run reports on hand-made rows; all telemetry here is made up for the tests."""

from datetime import date, datetime, timezone

from iolens.operators.devices import device_attribute_repair, device_peer_outliers, device_wear_daily
from iolens.operators.runs import run_regression_check, run_reporting_gaps

MODELS = "model_name string, device_group string"
RUNS = "run_id string, device_group string, test_type string, firmware_version string, started_at string, ended_at string, status string"


def at(day, hour=0, minute=0, second=0):
    return datetime(2026, 3, day, hour, minute, second, tzinfo=timezone.utc)


def test_wear_adds_up_over_days_and_skips_missing_counters(spark):
    rows = [("a", at(1), 10.0, 20.0), ("a", at(1, 1), None, 5.0), ("a", at(3), 10.0, None), ("b", at(1), None, None), (None, at(1), 1.0, 1.0)]
    clean = spark.createDataFrame(rows, "device_id string, event_ts timestamp, host_writes_mb double, nand_writes_mb double")
    got = {tuple(r) for r in device_wear_daily(clean).collect()}
    assert got == {
        ("a", date(2026, 3, 1), 10.0, 25.0, 25.0, 2.0),
        ("a", date(2026, 3, 3), 10.0, 0.0, 25.0, 2.0),
        ("b", date(2026, 3, 1), 0.0, 0.0, 0.0, None),
    }


def test_repair_takes_the_usual_valid_value_and_is_stable(spark):
    schema = "record_id long, device_id string, device_name string, storage_tier string, soc_model string"
    rows = [
        (1, "a", "Two", "1TB", "M1"),
        (2, "a", "One", "1tb", "M2"),
        (3, "a", "one", "unknown", "M2"),
        (4, "b", "one", "2TB", "unknown"),
        (5, None, "One", "2TB", "M1"),
    ]
    models = spark.createDataFrame([("One", "g"), ("Two", "g")], MODELS)
    repaired = device_attribute_repair(spark.createDataFrame(rows, schema), models)
    got = sorted(tuple(r) for r in repaired.collect())
    assert got == [
        (1, "a", "Two", "1TB", "M1", False),
        (2, "a", "One", "1TB", "M2", True),
        (3, "a", "One", "1TB", "M2", True),
        (4, "b", "unknown", "unknown", "unknown", True),
        (5, None, "One", "unknown", "M1", True),
    ]
    again = device_attribute_repair(repaired.drop("repaired"), models)
    assert again.where("repaired").isEmpty()


def test_peer_outlier_counts_each_device_once(spark):
    values = {"a": [1.0] * 50, "b": [2.0], "c": [3.0], "d": [4.0], "e": [100.0, 100.0], "f": [None]}
    rows = [(device, "One", v) for device, vs in values.items() for v in vs] + [("z", "Other", 5.0), ("y", "Unlisted", 7.0)]
    featured = spark.createDataFrame(rows, "device_id string, device_name string, cpu_usage_pct double")
    models = spark.createDataFrame([("One", "g"), ("Other", "h")], MODELS)
    got = {(r.device_group, r.device_id): r for r in device_peer_outliers(featured, models, ["cpu_usage_pct"]).collect()}
    assert set(got) == {("g", d) for d in "abcde"} | {("h", "z")}
    assert {r.peer_median for (group, _), r in got.items() if group == "g"} == {3.0}
    assert [d for (_, d), r in got.items() if r.outlier] == ["e"]
    assert got["g", "e"].robust_zscore == round(97 / 1.4826, 6)
    assert got["h", "z"].robust_zscore is None and got["h", "z"].outlier is False


def test_gaps_cross_midnight_and_reach_the_end_of_the_run(spark):
    times = [at(1, 23, 50), at(1, 23, 50), at(1, 23, 55), at(2, 0, 10), at(2, 0, 17, 29), at(2, 0, 24, 59)]
    rows = [("r", "a", t, at(2, 3)) for t in times]
    rows += [("r", "a", at(2, 9), at(2, 3)), ("r", "a", datetime(1999, 1, 1, tzinfo=timezone.utc), at(2, 3)), ("r", None, at(2), at(2)), ("r", "a", None, at(2))]
    rows += [("unregistered", "a", at(1), at(2)), ("unregistered", "a", at(1, 1), at(2))]
    parsed = spark.createDataFrame(rows, "run_id string, device_id string, event_ts timestamp, ingested_at timestamp")
    runs = spark.createDataFrame([("r", "g", "t", "1", None, "2026-03-02T00:40:00Z", "completed")], RUNS)
    got = sorted((r.run_id, r.gap_start.astimezone(timezone.utc), r.gap_end.astimezone(timezone.utc), r.missing_reports, r.open_end) for r in run_reporting_gaps(parsed, runs).collect())
    assert got == [
        ("r", at(1, 23, 55), at(2, 0, 10), 2, False),
        ("r", at(2, 0, 17, 29), at(2, 0, 24, 59), 1, False),
        ("r", at(2, 0, 24, 59), at(2, 0, 40), 2, True),
        ("unregistered", at(1), at(1, 1), 11, False),
    ]


def test_runs_are_compared_with_the_one_before_of_their_kind(spark):
    runs = [
        ("late", "g", "t", "2", "2026-03-02T00:00:00Z", None, "completed"),
        ("early", "g", "t", "1", "2026-03-01T00:00:00Z", None, "completed"),
        ("failed", "g", "t", "1", "2026-03-01T12:00:00Z", None, "failed"),
        ("undated", "g", "t", "1", "yesterday", None, "completed"),
        ("other", "g", "u", "1", "2026-03-01T12:00:00Z", None, "completed"),
        ("silent", "g", "t", "1", "2026-03-01T13:00:00Z", None, "completed"),
    ]
    values = [("early", 10.0, 0.0), ("early", 20.0, 0.0), ("late", 18.0, 5.0), ("failed", 1.0, 1.0), ("undated", 1.0, 1.0), ("other", 4.0, None), (None, 9.0, 9.0)]
    healthy = spark.createDataFrame(values, "run_id string, latency_write_p99_ms double, total_iops double")
    got = {r.run_id: r for r in run_regression_check(healthy, spark.createDataFrame(runs, RUNS)).collect()}
    assert set(got) == {"early", "late", "other"}
    late = got["late"]
    assert (late.previous_run_id, late.previous_firmware_version, late.latency_change, late.iops_change) == ("early", "1", 0.2, None)
    assert got["early"].median_write_latency == 15.0 and got["early"].previous_run_id is None
    assert got["other"].median_total_iops is None
