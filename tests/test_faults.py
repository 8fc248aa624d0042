"""Fault-injection laws: exact counts, seeded repeatability, and planted defects detected."""

import pytest
from pyspark.sql import functions as F

from iolens.config import NUMERIC_COLUMNS, TELEMETRY_COLUMNS
from iolens.operators import faults as X
from iolens.operators import quality as Q
from iolens.operators.cleaning import clean_telemetry, coerce_numeric
from iolens.operators.detectors import root_cause_label
from iolens.session import materialize
from iolens.sources.tables import read_raw


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    df = materialize(clean_telemetry(read_raw(spark, small_dir)))
    return df, df.count()


def test_scenarios_are_disjoint_exact_and_labelled(clean):
    df, n = clean
    out = X.inject_scenarios(df, 11, n)
    counts = {r.scenario: r["count"] for r in out.groupBy("scenario").count().collect()}
    for s, spec in X.SCENARIOS.items():
        assert counts[s] == X.exact_count(n, spec["fraction"])
    labelled = root_cause_label(out).where(F.col("scenario") != "none")
    assert labelled.where(F.col("scenario") != F.col("root_cause_label")).count() == 0
    again = X.inject_scenarios(df, 11, n)
    assert out.orderBy("record_id").collect() == again.orderBy("record_id").collect()


def test_nulls_exact_per_column(clean):
    df, n = clean
    out = X.inject_nulls(df, 3, n=n)
    k = X.exact_count(n, 0.06)
    joined = out.alias("o").join(df.alias("i"), "record_id")
    for c in TELEMETRY_COLUMNS:
        changed = joined.where(F.col(f"o.{c}").isNull() & ~F.col(f"i.{c}").isNull()).count()
        picked_null = joined.where(F.col(f"o.{c}").isNull()).count()
        assert picked_null >= k and changed <= k


def test_bad_tokens_round_trip(clean):
    df, n = clean
    out = coerce_numeric(X.inject_bad_tokens(df, 5, n=n))
    k = X.exact_count(n, 0.03)
    joined = out.alias("o").join(df.alias("i"), "record_id")
    for c in NUMERIC_COLUMNS:
        differ = joined.where(~F.col(f"o.{c}").eqNullSafe(F.col(f"i.{c}"))).count()
        assert differ <= k
        assert joined.where(F.col(f"o.{c}").isNull()).count() >= k


def test_duplicates_and_shuffle(clean):
    df, n = clean
    dup = X.inject_duplicates(df, 9, n=n)
    assert dup.count() == n + round(0.03 * n)
    assert dup.select("record_id").distinct().count() == dup.count()
    before = Q.dq_exact_duplicates(Q.coerced_table(df, keep_id=False)).first()[0]
    copies = X.inject_duplicates(df.select("record_id", *TELEMETRY_COLUMNS), 9, n=n).drop("copy_of")
    after = Q.dq_exact_duplicates(Q.coerced_table(copies, keep_id=False)).first()[0]
    assert after - before == round(0.03 * n)
    sh = X.shuffle_rows(df, 1).collect()
    assert sorted(r.record_id for r in sh) == list(range(n))
    assert len({r.old_record_id for r in sh}) == n


def test_corrupt_table_reports_defects(clean):
    df, n = clean
    dirty = X.corrupt_table(df, 42)
    assert dirty.count() == n + round(0.03 * n)
    assert dirty.select("record_id").distinct().count() == dirty.count()
    assert sum(r.bad_token_count for r in Q.dq_coercion_report(dirty).collect()) > 0
    assert sum(r.violations for r in Q.dq_range_violations(dirty).collect()) > 0
    assert sum(r.violations for r in Q.dq_category_violations(dirty).collect()) > 0
    assert Q.dq_timestamp_checks(dirty).first().parsed_pct < 100
    assert Q.dq_exact_duplicates(Q.coerced_table(dirty, keep_id=False)).first()[0] > 0


@pytest.mark.parametrize("n", [1, 2, 50, 5000])
def test_picks_are_exact_and_need_no_shuffle(spark, n):
    ids = spark.range(7, 7 + 3 * n, 3).withColumnRenamed("id", "record_id")
    for k in {1, n // 2 or 1, n}:
        drawn = X.picks(ids, ["a", "b"], k, 5, n)
        found = ids.select(*[F.count_if(picked).alias(name) for name, picked in drawn.items()]).first()
        assert tuple(found) == (k, k)
    planted = X.inject_nulls(ids.withColumn("device_id", F.lit("x")), n=n)
    assert "Exchange" not in planted._jdf.queryExecution().executedPlan().toString()


def test_other_planted_values_are_exact(clean):
    df, n = clean
    known = df.withColumns({c: F.lit(1.0) for c in X.OUT_OF_RANGE} | {c: F.lit("fine") for c in X.BAD_CATEGORIES})
    high = X.inject_out_of_range(known, 2, n=n)
    assert all(high.where(F.col(c) != 1.0).count() == X.exact_count(n, 0.02) for c in X.OUT_OF_RANGE)
    wrong = X.inject_bad_categories(known, 2, n=n)
    assert all(wrong.where(F.col(c) != "fine").count() == X.exact_count(n, 0.03) for c in X.BAD_CATEGORIES)
    assert X.inject_bad_timestamps(known, 2, n=n).where(F.col("event_ts") == X.BAD_TIMESTAMP).count() == X.exact_count(n, 0.02)
