"""Detectors fitted once: what is loaded scores as what was saved."""

import pytest
from pyspark.sql import functions as F

from frames import differences, duck
from iolens.config import ForestParams
from iolens.operators import reference_sql as R
from iolens.operators.saved_detectors import NotFittedError, fit_detectors, load_detectors, save_detectors
from iolens.plans import views as V
from iolens.plans.scoring import featured_from
from iolens.sources.publish import fresh_output_dir


def test_loading_before_saving_fails(spark):
    with pytest.raises(NotFittedError, match="fit and save"):
        load_detectors(spark, fresh_output_dir(spark, "test-detectors"))


def test_loaded_detectors_score_as_when_saved(spark, mid_dir):
    featured = featured_from(spark, mid_dir, [V.TS, *V.DETECTOR_TABLE_COLUMNS])
    earlier, later = featured.where(F.month(V.TS) < 5), featured.where(F.month(V.TS) >= 5)
    root = fresh_output_dir(spark, "test-detectors")
    fitted = fit_detectors(earlier, ForestParams(n_trees=20, sample_size=64))
    save_detectors(fitted, spark, root)
    rows = lambda detectors: detectors.score(later).orderBy("record_id").collect()
    assert rows(load_detectors(spark, root)) == rows(fitted)
    # A later fit replaces the saved one.
    save_detectors(fit_detectors(later, ForestParams(n_trees=20, sample_size=64)), spark, root)
    assert rows(load_detectors(spark, root)) != rows(fitted)


def test_scores_of_later_telemetry(spark, mid_dir):
    scores = V.saved_detector_scores(spark, mid_dir).toPandas()
    expected = duck(mid_dir).execute(R.SAVED_ZSCORES).df()
    assert differences(scores[["record_id", "mz_max_zscore", "mz_anomaly"]], expected) == []
    assert scores["anomaly_score"].between(0, 1, inclusive="right").all()
    assert (scores["detected_anomaly"] == scores["if_anomaly"] | scores["mz_anomaly"]).all()
    by_flag = scores.groupby("mz_anomaly")["anomaly_score"].mean()
    assert by_flag[True] > by_flag[False]
