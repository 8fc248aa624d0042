"""Isolation forest laws: scores in (0, 1], a tenth flagged, seeded repeatability, outliers first."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from iolens.config import ForestParams
from iolens.operators.forest import average_path_length, fit_forest


@pytest.fixture(scope="module")
def cloud(spark):
    # Made-up two-feature points: a tight cloud plus five far-away outliers.
    rng = np.random.default_rng(7)
    pts = rng.normal(0.0, 1.0, size=(1000, 2))
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(pts)]
    rows += [(5000 + i, 12.0 + i, -12.0 - i) for i in range(5)]
    rows.append((6000, None, 0.5))
    return spark.createDataFrame(rows, "record_id long, a double, b double")


def test_average_path_length_small_cases():
    assert list(average_path_length(np.array([1, 2]))) == [0.0, 1.0]
    assert average_path_length(np.array([256]))[0] == pytest.approx(10.2448, abs=1e-3)


def test_scores_flags_and_outliers(cloud):
    params = ForestParams(n_trees=50, sample_size=128, features=("a", "b"))
    model, scored = fit_forest(cloud, params)
    pdf = scored.toPandas()
    assert len(pdf) == 1006
    assert ((pdf.anomaly_score > 0) & (pdf.anomaly_score <= 1)).all()
    assert 0.08 <= pdf.if_anomaly.mean() <= 0.12
    top = set(pdf.sort_values("anomaly_score", ascending=False).record_id.head(5))
    assert top == {5000, 5001, 5002, 5003, 5004}
    assert model.nodes.groupby("tree").size().max() <= 2 * 128 - 1


def test_same_seed_same_scores(cloud):
    params = ForestParams(n_trees=20, sample_size=64, features=("a", "b"))
    a = fit_forest(cloud, params)[1].orderBy("record_id").collect()
    b = fit_forest(cloud, params)[1].orderBy("record_id").collect()
    assert a == b
    other = fit_forest(cloud, ForestParams(n_trees=20, sample_size=64, seed=7, features=("a", "b")))[1]
    assert other.orderBy("record_id").collect() != a


def test_fault_windows_score_higher(spark, mid_dir):
    from iolens.plans import views as V

    recall = {r.detector: r for r in V.forest_recall(spark, mid_dir).collect()}
    forest = recall["isolation_forest"]
    assert forest.in_window > 0
    assert forest.recall > forest.flagged / 8747
    scored = V.forest_scores(spark, mid_dir)
    assert scored.agg(F.avg(F.col("if_anomaly").cast("double"))).first()[0] == pytest.approx(0.1, abs=0.02)
