"""Small hand-built inputs with known answers, including awkward rows."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from iolens.config import RollingParams
from iolens.functions.parse import parse_double, parse_instant
from iolens.operators import cleaning as C
from iolens.operators import detectors as A
from iolens.operators import features as FE
from iolens.operators import marts as M
from iolens.operators import quality as Q
from iolens.operators.quantiles import exact_quantiles, to_long

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_parse_double_accepts_only_finite_decimal_literals(spark):
    rows = [("2", 2.0), ("2.0", 2.0), ("-10", -10.0), (".5", 0.5), ("1e3", 1000.0), ("812.3456789012345", 812.3456789012345),
            ("1d", None), ("NaN", None), ("inf", None), ("1e999", None), (" 5", None), ("error", None), ("", None), (None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_double("s")).collect()]
    assert got == [r[1] for r in rows]


def test_parse_instant_converts_offsets_to_utc(spark):
    rows = [
        ("2026-03-06T12:00:00+02:00", dt.datetime(2026, 3, 6, 10, 0)),
        ("2026-03-06T10:00:00Z", dt.datetime(2026, 3, 6, 10, 0)),
        ("2026-03-06 10:00:00", dt.datetime(2026, 3, 6, 10, 0)),
        ("2026-03-06T10:00:00.123456+00:00", dt.datetime(2026, 3, 6, 10, 0, 0, 123456)),
        ("1999-01-01T00:00:00+00:00", dt.datetime(1999, 1, 1)),
        ("not_a_timestamp", None),
        ("2026-02-30T00:00:00Z", None),
        ("2026-03-06T10:00", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_instant("s").alias("t")).collect()]
    assert got == [r[1] for r in rows]


def test_root_cause_labels_and_confidence(spark):
    df = spark.createDataFrame(
        [(1, 81.0, 21.0, 86.0, 86.0), (2, 81.0, 20.0, 85.0, 85.0), (3, None, 21.0, 86.0, 86.0), (4, 81.0, 5.0, 90.0, 10.0)],
        "record_id long, latency_write_p99_ms double, io_wait_pct double, cpu_usage_pct double, memory_usage_pct double",
    )
    got = {r[0]: (r[1], r[2]) for r in A.root_cause_label(df).select("record_id", "root_cause_label", "confidence_score").collect()}
    assert got == {1: ("disk_bottleneck", 1.0), 2: ("suspicious_unknown", 0.25), 3: ("normal", 0.75), 4: ("cpu_bottleneck", 0.5)}


def test_coercion_report_counts_bad_tokens(spark):
    df = spark.createDataFrame([(1, "1.5"), (2, "error"), (3, None)], "record_id long, read_iops string")
    r = Q.dq_coercion_report(df, ["read_iops"]).collect()[0]
    assert (r.null_before, r.null_after, r.bad_token_count) == (1, 2, 1)


def test_key_and_near_duplicates(spark):
    base = ts(2026, 3, 1)
    rows = [(i, "d1", base + dt.timedelta(seconds=s)) for i, s in enumerate([0, 0, 5, 11])]
    rows.append((9, None, base))
    df = spark.createDataFrame(rows, "record_id long, device_id string, event_ts timestamp")
    assert Q.dq_key_duplicates(df).collect()[0][0] == 1
    assert Q.dq_near_duplicates(df, block_rows=2).collect()[0][0] == 1


def test_range_and_category_violations(spark):
    df = spark.createDataFrame(
        [(1, "-1", "M1"), (2, "0", "M9"), (3, "100", None), (4, "101", "m1"), (5, None, "A16 ")],
        "record_id long, cpu_usage_pct string, soc_model string",
    )
    rng = {r[0]: r[1] for r in Q.dq_range_violations(df).collect()}
    assert rng == {"cpu_usage_pct": 2}
    cat = {r[0]: r[1] for r in Q.dq_category_violations(df).collect()}
    assert cat["soc_model_invalid"] == 4


def test_clamp_keeps_missing(spark):
    df = spark.createDataFrame([(1, -5.0), (2, 200.0), (3, None), (4, 50.0)], "record_id long, cpu_usage_pct double")
    got = [r[0] for r in C.clamp_ranges(df).orderBy("record_id").select("cpu_usage_pct").collect()]
    assert got == [0.0, 100.0, None, 50.0]


def test_first_row_without_latency_removes_its_key(spark):
    schema = "record_id long, run_id string, event_ts string, device_id string, latency_write_p99_ms string, device_name string"
    df = spark.createDataFrame(
        [(1, "r", "2026-03-01T00:00:00Z", "d", None, "x"), (2, "r", "2026-03-01T00:00:00+00:00", "d", "5", "x"), (3, "r", "2026-03-01T00:00:05Z", None, "7", "")],
        schema,
    )
    out = C.clean_telemetry(df).collect()
    assert [(r.record_id, r.device_name) for r in out] == [(3, "unknown")]
    rejects = {r.record_id: r.reason for r in C.clean_rejects(df.withColumn("source_file", F.lit("f"))).collect()}
    assert rejects == {1: "missing_write_latency", 2: "duplicate_key"}


def test_zero_host_writes_give_null_amplification(spark):
    df = spark.createDataFrame([(1, 0.0, 10.0)], "record_id long, host_writes_mb double, nand_writes_mb double")
    df = df.withColumns({c: F.lit(1.0) for c in ("read_throughput_mb_s", "write_throughput_mb_s", "read_iops", "write_iops")})
    assert FE.disk_efficiency(df).collect()[0].write_amplification is None


@pytest.mark.parametrize("block_rows", [29, 64, 1 << 17])
def test_rolling_mean_and_slope_with_gaps(spark, block_rows):
    lat = [10.0, 12.0, None, 16.0, 18.0, 20.0]
    rows = [(i, ts(2026, 3, 1, 0, i), v, 1.0, 1.0) for i, v in enumerate(lat)]
    df = spark.createDataFrame(rows, "record_id long, event_ts timestamp, latency_write_p99_ms double, read_iops double, write_iops double")
    out = FE.with_rolling(df, RollingParams(), block_rows=block_rows).orderBy("record_id").collect()
    assert [r.rolling_mean_latency for r in out[:5]] == [None] * 5
    assert out[5].rolling_mean_latency == pytest.approx(15.2)
    assert out[5].latency_trend == pytest.approx(34.4 / 17.5, rel=1e-9)


def test_block_frames_equal_a_single_window(spark):
    # Made-up latencies with tied timestamps, gaps and a NULL device.
    rows = []
    for i in range(400):
        dev = None if i % 37 == 0 else f"d{i % 5}"
        lat = None if i % 11 == 0 else float((i * 7919) % 97)
        rows.append((i, ts(2026, 3, 1) + dt.timedelta(minutes=i // 3), dev, lat, float(i % 13), float(i % 7)))
    df = spark.createDataFrame(rows, "record_id long, event_ts timestamp, device_id string, latency_write_p99_ms double, read_iops double, write_iops double")
    df = df.withColumn("total_iops", F.col("read_iops") + F.col("write_iops"))
    for part in ([], ["device_id"]):
        got = FE.rolling_table(df, partition_by=part, trend=True, block_rows=31).select("record_id", "rolling_mean_latency", "rolling_std_iops", "latency_trend")
        w = Window.partitionBy(*part).orderBy("event_ts", "record_id")
        frame = w.rowsBetween(-29, 0)
        pos = F.row_number().over(w).cast("double")
        ref = df.withColumn("_x", pos).select(
            "record_id",
            F.when(F.count("latency_write_p99_ms").over(frame) >= 5, F.avg("latency_write_p99_ms").over(frame)).alias("m"),
            F.when(F.count("total_iops").over(frame) >= 5, F.stddev_samp("total_iops").over(frame)).alias("s"),
            F.when(
                (F.count("latency_write_p99_ms").over(frame) >= 5) & (F.count(F.lit(1)).over(frame) > 1),
                F.regr_sxy("latency_write_p99_ms", "_x").over(frame)
                / (F.count(F.lit(1)).over(frame) * (F.count(F.lit(1)).over(frame) ** 2 - 1) / 12),
            ).alias("t"),
        )
        joined = got.join(ref, "record_id").collect()
        assert len(joined) == 400
        for r in joined:
            for a, b in ((r.rolling_mean_latency, r.m), (r.rolling_std_iops, r.s), (r.latency_trend, r.t)):
                assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    q = exact_quantiles(to_long(df, ["v"]), {"p50": 0.5, "p95": 0.95, "p99": 0.99}, ["column_name"]).collect()[0]
    assert (q.n, q.p50) == (4, 2.5)
    assert q.p95 == pytest.approx(8.95)
    assert q.p99 == pytest.approx(9.79)


def test_constant_features_give_no_zscore(spark):
    df = spark.createDataFrame([(i, 5.0, 7.0) for i in range(5)], "record_id long, a double, b double")
    out = A.zscore_detect(df, ["a", "b"]).collect()
    assert all(r.mz_max_zscore is None and r.mz_anomaly is False for r in out)


def test_dim_time_uses_iso_week_with_calendar_year(spark):
    df = spark.createDataFrame([(ts(2024, 12, 30, 1),)], "event_ts timestamp")
    r = M.dim_time(df).collect()[0]
    assert (r.day_of_week, r.week, r.year, r.hour) == ("Monday", 1, 2024, 1)


def test_timeline_counts_rows_with_run_only(spark):
    df = spark.createDataFrame(
        [("r", ts(2026, 3, 1, 5, 1), True), (None, ts(2026, 3, 1, 5, 2), True)],
        "run_id string, event_ts timestamp, detected_anomaly boolean",
    )
    r = M.mart_anomaly_timeline(df).collect()[0]
    assert (r.total_rows, r.detected_anomaly, r.anomaly_rate) == (1, 2, 2.0)


def test_empty_input_gives_empty_or_zero_results(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/telemetry_raw.parquet").limit(0)
    assert C.clean_telemetry(raw).count() == 0
    assert Q.dq_exact_duplicates(Q.coerced_table(raw, keep_id=False)).collect()[0][0] == 0
    assert Q.dq_timestamp_checks(raw).collect()[0].parsed_pct is None
