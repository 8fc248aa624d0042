"""Landed text: standard CSV quoting, strict literals, and streams that start anew. All lines are made up."""

import csv

import pytest
from iolens.functions.parse import parse_double, parse_instant
from iolens.sources.tables import read_raw
from iolens.streaming.clean_stream import cleaned_table, landed_stream, start_stream_clean


def test_literals_end_with_the_text(spark):
    df = spark.createDataFrame([("5", "2026-03-06T17:56:23Z"), ("5\n", "2026-03-06T17:56:23Z\n")], "n string, t string")
    numbers = df.select(parse_double("n").alias("n"), parse_instant("t").alias("t")).collect()
    assert numbers[0].n == 5.0 and numbers[0].t is not None
    assert numbers[1].n is None and numbers[1].t is None


def test_a_second_stream_adds_its_rows(spark, small_dir, tmp_path):
    raw = read_raw(spark, small_dir)
    middle = raw.approxQuantile("record_id", [0.5], 0.01)[0]
    sizes = []
    for name, half in (("first", raw.where(f"record_id < {middle}")), ("second", raw.where(f"record_id >= {middle}"))):
        half.write.parquet(f"{tmp_path}/{name}")
        query = start_stream_clean(spark, landed_stream(spark, f"{tmp_path}/{name}"), f"{tmp_path}/table", f"{tmp_path}/checkpoint-{name}")
        query.awaitTermination()
        sizes.append(cleaned_table(spark, f"{tmp_path}/table").count())
    assert sizes[1] > 1.5 * sizes[0]
