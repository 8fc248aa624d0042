"""What the lab's log of injected faults teaches: better thresholds, and a model that names causes.

Both take featured telemetry with the ``scenario`` of each row, 'none' outside every fault window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import LATENCY, NUMERIC_COLUMNS, ROW_ID
from ..functions.exprs import count_true, safe_ratio
from ..session import materialize
from .features import FEATURE_ORDER
from .fleet import NONE_SCENARIO
from .ordered import range_partitions

# Signal -> default threshold and the scenario it should find; None: rows of any fault, among all rows.
SIGNALS = {
    LATENCY: (80.0, None),
    "mz_max_zscore": (3.0, None),
    "io_wait_pct": (20.0, "disk_bottleneck"),
    "cpu_usage_pct": (85.0, "cpu_bottleneck"),
    "memory_usage_pct": (85.0, "memory_pressure"),
}
CAUSE_FEATURES = (*NUMERIC_COLUMNS, *FEATURE_ORDER)


def signal_threshold_tuning(with_scenario: DataFrame) -> DataFrame:
    """Per signal, the threshold with the best F1 score, beside the default's.

    A threshold flags values strictly above it; every value and the default are tried, and the lowest
    of equally good ones wins. Signals of one cause are judged on rows inside fault windows only.
    Missing values don't count. Without rows to find, only the default threshold is given.

    Equal values are counted first, then summed from the top over range-partitioned values, so
    no task holds a whole signal.
    """
    faulty = F.col("scenario") != NONE_SCENARIO
    judged = [
        F.struct(
            F.lit(name).alias("signal"),
            F.when(faulty | F.lit(cause is None), F.col(name)).alias("value"),
            (faulty if cause is None else F.col("scenario") == cause).cast("long").alias("wanted"),
            F.lit(1).cast("long").alias("rows"),
        )
        for name, (_, cause) in SIGNALS.items()
    ]
    seen = with_scenario.select(F.inline(F.array(*judged))).where(F.col("value").isNotNull())
    # The defaults are candidates that no row need have: one empty row each.
    spark = with_scenario.sparkSession
    defaults = spark.createDataFrame([(name, value) for name, (value, _) in SIGNALS.items()], "signal string, default_threshold double")
    none = F.lit(0).cast("long")
    candidates = seen.unionByName(defaults.select("signal", F.col("default_threshold").alias("value"), none.alias("wanted"), none.alias("rows")))
    counts = candidates.groupBy("signal", "value").agg(F.sum("wanted").alias("wanted"), F.sum("rows").alias("rows"))
    ranged = materialize(counts.repartitionByRange(range_partitions(counts), "signal", "value").withColumn("part", F.spark_partition_id()))

    # Rows above a value: those above it in its partition and all of later partitions.
    parts = ranged.groupBy("signal", "part").agg(F.sum("wanted").alias("wanted_in"), F.sum("rows").alias("rows_in"))
    signal = Window.partitionBy("signal")
    later = signal.orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    parts = parts.select(
        "signal",
        "part",
        F.sum("wanted_in").over(signal).alias("to_find"),
        F.coalesce(F.sum("wanted_in").over(later), none).alias("wanted_later"),
        F.coalesce(F.sum("rows_in").over(later), none).alias("rows_later"),
    )
    above = Window.partitionBy("signal", "part").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({"hits": F.coalesce(F.sum("wanted").over(above), none), "flagged": F.coalesce(F.sum("rows").over(above), none)})
    placed = local.join(parts, ["signal", "part"]).join(F.broadcast(defaults), "signal")
    judged_thresholds = placed.withColumns({"hits": F.col("hits") + F.col("wanted_later"), "flagged": F.col("flagged") + F.col("rows_later")})
    scored = judged_thresholds.withColumn("f1", F.when(F.col("to_find") > 0, 2 * F.col("hits") / (F.col("flagged") + F.col("to_find"))))

    best = F.max_by(F.struct("value", "hits", "flagged", "to_find", "f1"), F.when(F.col("to_find") > 0, F.struct("f1", -F.col("value"))))
    is_default = F.col("value") == F.col("default_threshold")
    return (
        scored.groupBy("signal", "default_threshold")
        .agg(best.alias("best"), F.max(F.when(is_default, F.col("f1"))).alias("default_f1"))
        .select(
            "signal",
            F.col("best.value").alias("best_threshold"),
            safe_ratio("best.hits", "best.flagged").alias("precision"),
            safe_ratio("best.hits", "best.to_find").alias("recall"),
            F.col("best.f1").alias("f1"),
            "default_threshold",
            "default_f1",
        )
    )


def _model_input(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    # Measures are never negative, so -1 tells the trees that one is missing.
    return rows.withColumns({f"_{f}": F.coalesce(F.col(f), F.lit(-1.0)) for f in features})


def fit_cause_model(with_scenario: DataFrame, features: Sequence[str] = CAUSE_FEATURES, seed: int = 42) -> PipelineModel:
    """Learn the scenario from telemetry and feature values with a random forest.

    Rows are placed by their id, so the same rows and seed give the same model. Save it with
    ``model.write().save(path)``. Raises ValueError if there are no rows to learn from.
    """
    rows = _model_input(with_scenario.select(ROW_ID, "scenario", *features), features)
    placed = materialize(rows.repartition(range_partitions(rows), ROW_ID).sortWithinPartitions(ROW_ID))
    if placed.isEmpty():
        raise ValueError("no telemetry to learn fault causes from")
    labels = StringIndexer(inputCol="scenario", outputCol="_label", stringOrderType="alphabetAsc").fit(placed)
    assembler = VectorAssembler(inputCols=[f"_{f}" for f in features], outputCol="_features")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", predictionCol="_predicted", probabilityCol="_probability", rawPredictionCol="_votes",
        numTrees=20, maxDepth=8, seed=seed,
    )
    fitted = forest.fit(assembler.transform(labels.transform(placed)))
    names = IndexToString(inputCol="_predicted", outputCol="predicted_scenario", labels=labels.labels)
    return PipelineModel([assembler, fitted, names])


def label_causes(model: PipelineModel, featured: DataFrame, features: Sequence[str] = CAUSE_FEATURES) -> DataFrame:
    """(record_id, predicted_scenario, probability) of every row, also where measures are missing."""
    labelled = model.transform(_model_input(featured.select(ROW_ID, *features), features))
    return labelled.select(ROW_ID, "predicted_scenario", F.array_max(vector_to_array("_probability")).alias("probability"))


def cause_accuracy(predicted_with_scenario: DataFrame) -> DataFrame:
    """Per scenario that occurs or is predicted: rows, predictions, precision and recall."""
    right = F.col("scenario") == F.col("predicted_scenario")
    pairs = predicted_with_scenario.groupBy("scenario", "predicted_scenario").agg(F.count(F.lit(1)).alias("n"))
    sides = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("scenario"), F.col("n").alias("rows"), F.lit(0).cast("long").alias("predicted"), F.when(right, F.col("n")).otherwise(0).alias("hits")),
                F.struct(F.col("predicted_scenario").alias("scenario"), F.lit(0).cast("long").alias("rows"), F.col("n").alias("predicted"), F.lit(0).cast("long").alias("hits")),
            )
        )
    )
    totals = sides.groupBy("scenario").agg(*[F.sum(c).alias(c) for c in ("rows", "predicted", "hits")])
    return totals.select("scenario", "rows", "predicted", safe_ratio("hits", "predicted").alias("precision"), safe_ratio("hits", "rows").alias("recall"))


def fault_recall_by_group(detected: DataFrame) -> DataFrame:
    """Per device group and scenario, the share of rows in fault windows that each detector catches.

    ``detected`` also has ``device_group`` and the flags of the rules and both detectors.
    """
    flags = {"rule_recall": "is_anomaly", "zscore_recall": "mz_anomaly", "forest_recall": "if_anomaly", "combined_recall": "detected_anomaly"}
    inside = detected.where(F.col("scenario") != NONE_SCENARIO)
    caught = [(count_true(F.col(c)) / F.count(F.lit(1))).alias(name) for name, c in flags.items()]
    return inside.groupBy("device_group", "scenario").agg(F.count(F.lit(1)).alias("in_window"), *caught)
