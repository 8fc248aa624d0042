"""Hourly counts as a stream: hours appear once they are final and then stay as they are. All rows are made up."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from iolens.plans.incremental import CLEAN_SCHEMA
from iolens.streaming.hourly import close_hours, fit_stream_moments, hourly_rule_counts, start_hourly_counts


def test_published_hours_never_change(spark, tmp_path):
    start = datetime(2026, 3, 1)
    blank = spark.createDataFrame([], CLEAN_SCHEMA)
    times = spark.createDataFrame([(i, start + timedelta(minutes=7 * i - 50 * (i % 3 == 0)), "m1" if i % 2 else None) for i in range(120)], "record_id long, event_ts timestamp, device_name string")
    kept = blank.unionByName(times, allowMissingColumns=True).fillna(5.0)
    models = spark.createDataFrame([("m1", "g1")], "model_name string, device_group string")
    moments = fit_stream_moments(kept)
    incoming, target = str(tmp_path / "kept"), str(tmp_path / "counts")
    seen = {}
    for part, first in enumerate(range(0, 120, 40)):
        kept.where(F.col("record_id").between(first, first + 39)).coalesce(1).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(kept.schema).parquet(incoming)
        # The last part comes through a new checkpoint, which reads everything again.
        query = start_hourly_counts(spark, stream, models, moments, target, str(tmp_path / ("second" if part == 2 else "first")))
        query.awaitTermination()
        assert query.exception() is None
        now = {(r.hour_start, r.device_group): r.rows for r in hourly_rule_counts(spark, target).collect()}
        assert seen.items() <= now.items()
        seen = now
    assert 0 < sum(seen.values()) < 120
    close_hours(kept, models, moments, target)
    closed = {(r.hour_start, r.device_group): r.rows for r in hourly_rule_counts(spark, target).collect()}
    expected = kept.groupBy(F.date_trunc("hour", "event_ts").alias("h"), F.when(F.col("device_name") == "m1", "g1").otherwise("unknown").alias("g")).count()
    assert seen.items() <= closed.items() and closed == {(r.h, r.g): r["count"] for r in expected.collect()}
