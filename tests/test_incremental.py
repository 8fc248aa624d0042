"""Incremental tables equal what one run over all rows gives, whatever the order of the batches."""

import pytest
from pyspark.sql import functions as F

from frames import differences, duck
from iolens.operators import reference_sql as R
from iolens.operators.cleaning import CLEAN_COLUMNS, clean_telemetry
from iolens.plans.incremental import KeyedCleanTable
from iolens.plans.timeline import TimelineRefresher
from iolens.sources.publish import fresh_output_dir
from iolens.sources.tables import read_raw
from iolens.streaming.clean_stream import merge_late_rows, quarantine_split


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_batches_in_any_order_give_the_cleaned_table(spark, small_dir, order):
    raw = read_raw(spark, small_dir)
    # Rows of one key land in different batches, the later ones sometimes first.
    raw = raw.unionByName(raw.where("record_id % 3 = 0").withColumn("record_id", F.col("record_id") + 100_001))
    table = KeyedCleanTable(spark, fresh_output_dir(spark, "test-merge"))
    for part in (*order, order[0]):
        table.merge(raw.where(F.col("record_id") % 3 == part), f"part-{part}")
    assert differences(table.table().toPandas(), clean_telemetry(raw).toPandas()) == []


def test_late_rows_reopen_their_keys(spark):
    # Made-up lines: record 1 came late and landed first; record 3 is late behind a row without a latency.
    day = "2026-03-01T10:00:00Z"
    lines = [
        (1, "a", day, "5.0", "2026-03-01T20:00:00"),
        (2, "a", day, "6.0", "2026-03-01T10:00:30"),
        (0, "b", day, None, "2026-03-01T10:00:10"),
        (3, "b", day, "7.0", "2026-03-01T20:00:00"),
        (4, "c", "1999-01-01T00:00:00Z", "8.0", "2026-03-01T10:00:00"),
        (5, "c", None, "9.0", "2026-03-01T10:00:00"),
    ]
    rows = spark.createDataFrame(lines, "record_id long, device_id string, event_ts string, latency_write_p99_ms string, at string")
    missing = {c: F.lit(None).cast("string") for c in CLEAN_COLUMNS if c not in rows.columns}
    landed = rows.withColumns(missing | {"source_file": F.lit("f"), "ingested_at": F.col("at").cast("timestamp")}).drop("at")
    root = fresh_output_dir(spark, "test-late")
    table = KeyedCleanTable(spark, root)
    table.merge(landed, "all", quarantine_split)
    assert [r.record_id for r in table.table().collect()] == [2]
    assert merge_late_rows(spark, root) and not merge_late_rows(spark, root)
    assert [(r.record_id, r.latency_write_p99_ms) for r in table.table().collect()] == [(1, 5.0)]
    assert {(r.record_id, r.reason) for r in table.quarantine().collect()} == {(4, "clock_fault"), (5, "missing_event_ts")}


def test_a_small_batch_changes_few_hours_of_the_timeline(spark, mid_dir):
    raw = read_raw(spark, mid_dir)
    newest = raw.agg(F.max("record_id")).first()[0]
    refresher = TimelineRefresher(spark, fresh_output_dir(spark, "test-timeline"))
    refresher.refresh(raw.where(F.col("record_id") <= newest - 20))
    last = raw.where(F.col("record_id") > newest - 20)
    changed = refresher.refresh(last).count()
    timeline = refresher.target().toPandas()
    assert 0 < changed < len(timeline) / 5
    assert differences(timeline, duck(mid_dir).execute(R.MART_ANOMALY_TIMELINE).df()) == []
    assert refresher.refresh(last).count() == 0
