"""Whole reports against the SQL of their parts, and approximate ones against the ranks they promise."""

import numpy as np

from frames import duck
from iolens.operators import reference_sql as R
from iolens.operators.dashboard import approx_score_box_by_hour
from iolens.plans import views as V


def test_quality_report_gathers_every_check(spark, small_dir):
    got = {(r["check"], r.subject): r.value for r in V.quality_report(spark, small_dir).collect()}
    con = duck(small_dir)
    assert {s: v for (check, s), v in got.items() if check == "dq_score"} == dict(con.execute(R.DQ_SCORE).fetchall())
    ranges = con.execute(R.DQ_RANGE_VIOLATIONS).df()
    assert {s: v for (check, s), v in got.items() if check == "range_violations"} == dict(zip(ranges["column_name"], ranges["violations"]))
    assert got["duplicates", "exact_duplicates"] == con.execute(R.DQ_EXACT_DUPLICATES).fetchone()[0]


def test_analysis_counts_its_outputs(spark, small_dir):
    rows = dict(V.analysis_job(spark, small_dir).collect())
    parsed = spark.read.parquet(f"{small_dir}/telemetry_raw.parquet").count()
    assert rows["enriched"] == parsed
    assert rows["profile_skew"] == rows["profile_distribution"] > 0
    assert rows["profile_correlation"] == 49


def rank_error(values, found, share):
    """How far the ranks that ``found`` covers lie from the wanted one."""
    values = np.sort(values)
    low, high = np.searchsorted(values, found, "left"), np.searchsorted(values, found, "right")
    return max(low - share * len(values), share * len(values) - high, 0)


def test_approximate_hourly_boxes_keep_their_rank_error(spark):
    values = np.random.default_rng(8).random(5_000)
    rows = spark.createDataFrame([(i % 2 * 3600, float(v)) for i, v in enumerate(values)], "second long, anomaly_score double")
    boxes = approx_score_box_by_hour(rows.selectExpr("timestamp_seconds(second) AS event_ts", "anomaly_score"), accuracy=100).collect()
    assert [b.n for b in boxes] == [2500, 2500]
    for start, box in enumerate(boxes):
        hour = values[start::2]
        for name, share in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert rank_error(hour, box[name], share) <= len(hour) / 100 + 1
        assert box.whisker_low == hour.min() and box.whisker_high == hour.max() and box.outliers == 0
