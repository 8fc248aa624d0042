"""Anomaly detectors that are fitted once, stored, and applied to later telemetry.

Fitting keeps everything that scoring needs: the forest's trees and score cut-off, and the
mean and standard deviation of every feature. They are stored as one row of a published
table, so a reader sees all parts of one fit or none, and a new fit replaces the old one
at once. The row's size is bounded by the forest's parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DETECTOR_FEATURES, ROW_ID, ForestParams
from ..sources.publish import publish, read_published
from .detectors import fit_moments, zscore_detect
from .forest import NODE_SCHEMA, IsolationForestModel, fit_forest

TABLE = "detectors"
_SCHEMA = (
    "features array<string>, sample_size long, cutoff double, zscore_threshold double, "
    f"nodes array<struct<{NODE_SCHEMA.replace(' ', ':').replace(',:', ',')}>>, moments array<struct<name:string,value:double>>"
)


class NotFittedError(LookupError):
    """Detectors were asked for before any were fitted and saved."""


@dataclass
class FittedDetectors:
    """An isolation forest and the moments of the multivariate z-score, fitted on the same rows."""

    forest: IsolationForestModel
    moments: dict[str, float | None]
    zscore_threshold: float = 3.0

    def score(self, rows: DataFrame) -> DataFrame:
        """record_id, the score and flag of each detector, and ``detected_anomaly`` (either flag).

        Nothing is fitted again, but missing forest features take their median over ``rows``,
        which are read twice.
        """
        spark = rows.sparkSession
        moments = spark.createDataFrame([tuple(self.moments.values())], ", ".join(f"{name} double" for name in self.moments))
        features = [name.removesuffix("__mean") for name in self.moments if name.endswith("__mean")]
        scored = self.forest.score(zscore_detect(rows, features, self.zscore_threshold, moments))
        return scored.select(
            ROW_ID, "anomaly_score", "if_anomaly", "mz_max_zscore", "mz_anomaly", (F.col("if_anomaly") | F.col("mz_anomaly")).alias("detected_anomaly")
        )


def fit_detectors(training: DataFrame, params: ForestParams = ForestParams(), zscore_threshold: float = 3.0) -> FittedDetectors:
    """Fit both detectors on the rows of a featured table."""
    forest, _ = fit_forest(training, params)
    present = [f for f in DETECTOR_FEATURES if f in training.columns]
    return FittedDetectors(forest, fit_moments(training, present).first().asDict(), zscore_threshold)


def save_detectors(detectors: FittedDetectors, spark: SparkSession, root: str) -> None:
    """Store fitted detectors under ``root``; readers get them from then on."""
    forest = detectors.forest
    nodes = list(forest.nodes.astype(object).itertuples(index=False, name=None))
    row = (list(forest.features), forest.sample_size, forest.cutoff, detectors.zscore_threshold, nodes, list(detectors.moments.items()))
    publish(spark.createDataFrame([row], _SCHEMA), root, TABLE)


def load_detectors(spark: SparkSession, root: str) -> FittedDetectors:
    """The detectors last saved under ``root``; they score exactly as they did when saved."""
    try:
        row = read_published(spark, root, TABLE).first()
    except FileNotFoundError as missing:
        raise NotFittedError(f"no detectors were saved under {root}; fit and save them first") from missing
    nodes = pd.DataFrame(row["nodes"], columns=[column.split()[0] for column in NODE_SCHEMA.split(", ")])
    forest = IsolationForestModel(row["features"], nodes, row["sample_size"], row["cutoff"])
    return FittedDetectors(forest, {m["name"]: m["value"] for m in row["moments"]}, row["zscore_threshold"])
