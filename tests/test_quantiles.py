"""Exact quantiles and row order against plain numpy versions."""

import numpy as np

from iolens.operators.forest import training_pool
from iolens.operators.ordered import POS, number_rows
from iolens.operators.quantiles import exact_quantiles


def test_quantiles_with_a_value_that_most_rows_share(spark):
    rng = np.random.default_rng(5)
    groups = {"hot": [3.0] * 900 + rng.normal(size=100).tolist(), None: [1.5], "pair": [2.0, -1.0], "few": [4.0, 4.0, 8.0, 0.0, -0.0]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    probs = {"low": 0.0, "p5": 0.05, "median": 0.5, "p95": 0.95, "high": 1.0}
    got = {r.g: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, value double"), probs, ["g"]).collect()}
    assert set(got) == set(groups)
    for group, values in groups.items():
        assert got[group].n == len(values)
        for name, p in probs.items():
            assert np.isclose(got[group][name], np.quantile(values, p), atol=1e-12), (group, name)


def test_rows_without_a_time_come_last(spark):
    rows = spark.createDataFrame([(1, None), (2, 20), (3, 10), (4, None)], "record_id long, t int")
    places = {r.record_id: r[POS] for r in number_rows(rows, ["t", "record_id"]).collect()}
    assert places == {3: 0, 2: 1, 1: 2, 4: 3}


def test_training_pool_holds_the_smallest_hashes(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "record_id")
    pool = [r["_h"] for r in training_pool(rows, 500, 7).collect()]
    every = [r["_h"] for r in training_pool(rows, 20_000, 7).collect()]
    assert len(every) == 20_000 and pool == sorted(every)[:500]
