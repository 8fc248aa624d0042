"""Thresholds and causes learned from logged faults."""

import pytest
from pyspark.ml import PipelineModel

from frames import differences, duck
from iolens.operators import reference_sql as R
from iolens.operators.fault_learning import SIGNALS, cause_accuracy, fit_cause_model, label_causes, signal_threshold_tuning
from iolens.plans import views as V

FEATURES = ("io_wait_pct", "cpu_usage_pct")


def made_up_rows(spark, ids):
    """Made-up telemetry: disk faults wait for io, cpu faults load the cpu, and every tenth measure is missing."""
    kinds = [("none", 5.0, 30.0), ("disk_bottleneck", 60.0, 30.0), ("cpu_bottleneck", 5.0, 97.0)]
    rows = []
    for i in ids:
        scenario, io, cpu = kinds[i % 3]
        rows.append((i, scenario, io + i % 7, None if i % 3 == 0 and i % 10 == 0 else cpu - i % 5))
    return spark.createDataFrame(rows, "record_id long, scenario string, io_wait_pct double, cpu_usage_pct double")


def test_loaded_cause_model_labels_later_rows_as_the_fitted_one(spark, tmp_path):
    past, later = made_up_rows(spark, range(600)), made_up_rows(spark, range(600, 900))
    model = fit_cause_model(past, FEATURES)
    model.write().save(str(tmp_path / "model"))
    before = sorted(label_causes(model, later, FEATURES).collect())
    loaded = label_causes(PipelineModel.load(str(tmp_path / "model")), later, FEATURES)
    again = fit_cause_model(past.orderBy("io_wait_pct"), FEATURES)
    assert sorted(loaded.collect()) == before
    assert sorted(label_causes(again, later, FEATURES).collect()) == before
    assert all(0 < r.probability <= 1 for r in before)
    accuracy = cause_accuracy(loaded.join(later.select("record_id", "scenario"), "record_id")).collect()
    assert {(r.scenario, r.rows, r.precision, r.recall) for r in accuracy} == {(s, 100, 1.0, 1.0) for s in ("none", "disk_bottleneck", "cpu_bottleneck")}


def test_no_cause_is_learned_from_nothing(spark):
    with pytest.raises(ValueError):
        fit_cause_model(made_up_rows(spark, range(3)).limit(0), FEATURES)


def test_lowest_of_equally_good_thresholds_wins_and_signals_without_faults_are_null(spark):
    rows = [("none", 1.0), ("none", 2.0), ("none", None), ("disk_bottleneck", 90.0), ("disk_bottleneck", 95.0)]
    schema = "scenario string, " + ", ".join(f"{s} double" for s in SIGNALS)
    table = spark.createDataFrame([(scenario, *[value] * len(SIGNALS)) for scenario, value in rows], schema)
    got = {r.signal: tuple(r)[1:] for r in signal_threshold_tuning(table).collect()}
    assert got["latency_write_p99_ms"] == (2.0, 1.0, 1.0, 1.0, 80.0, 1.0)
    assert got["io_wait_pct"] == (20.0, 1.0, 1.0, 1.0, 20.0, 1.0)
    assert got["cpu_usage_pct"] == (None, None, None, None, 85.0, None)


def test_recall_per_device_group_keeps_its_laws(spark, small_dir):
    got = V.fault_recall_by_device_group(spark, small_dir).toPandas()
    exact = ["device_group", "scenario", "in_window", "rule_recall", "zscore_recall"]
    assert differences(got[exact], duck(small_dir).execute(R.RULE_FAULT_RECALL).df()) == []
    either, both = got[["zscore_recall", "forest_recall"]].max(axis=1), got["zscore_recall"] + got["forest_recall"]
    assert ((got["combined_recall"] >= either) & (got["combined_recall"] <= both + 1e-12) & (got["combined_recall"] <= 1)).all()
