"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as Spark jobs.

* Imputation: NULL features take the exact median of the table being scored
  (sorted with the range-partitioned numbering, never one task per column).
* Sampling: a pool of ``n_trees * sample_size`` rows with the smallest seeded
  hash (a distributed top-k), then each tree takes ``sample_size`` consecutive
  rows of that random order (wrapping round on small tables). Every tree
  therefore sees a uniform random subset of the table.
* Growing: ``groupBy("tree").applyInPandas`` grows one tree per task from at
  most ``sample_size`` rows: a random non-constant feature, a uniform split
  between its minimum and maximum, depth at most ceil(log2(sample_size)).
* Scoring: the node table (at most ``n_trees * (2 * sample_size - 1)`` rows, a
  bound set by the parameters, not the data) is shipped to the executors inside
  a vectorised pandas UDF that walks all trees over Arrow batches.
* Cut-off: the (1 - contamination) quantile of the scores of all training rows;
  rows strictly above it are flagged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DETECTOR_FEATURES, ROW_ID, ForestParams
from ..functions.exprs import flag, seeded_hash
from ..session import materialize
from .quantiles import exact_quantiles, to_long

EULER_GAMMA = 0.5772156649015329
NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size long, depth int"


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary search tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def feature_medians(df: DataFrame, features) -> dict[str, float | None]:
    """Exact median of each feature's non-NULL values; None for a feature with no values."""
    feats = [f for f in features if f in df.columns]
    med = exact_quantiles(to_long(df, feats), {"median": 0.5}, ["column_name"])
    # One row per feature: a result bounded by the feature list.
    found = {r["column_name"]: r["median"] for r in med.collect()}
    return {f: found.get(f) for f in feats}


def median_impute(df: DataFrame, features=DETECTOR_FEATURES, medians: dict | None = None) -> DataFrame:
    """Replace NULL features with the median of the table; a feature with no values stays NULL."""
    meds = medians if medians is not None else feature_medians(df, features)
    return df.withColumns(
        {f: F.coalesce(F.col(f), F.lit(m).cast("double")) if m is not None else F.col(f) for f, m in meds.items()}
    )


def _grow_trees(n_features: int, sample_size: int, seed: int):
    max_depth = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        X = pdf[[f"f{i}" for i in range(n_features)]].to_numpy(dtype=float)
        rows = []
        stack = [(np.arange(len(X)), 0, 0)]
        next_id = 1
        while stack:
            idx, depth, nid = stack.pop()
            sub = X[idx]
            split = None
            if depth < max_depth and len(idx) > 1:
                lo, hi = sub.min(axis=0), sub.max(axis=0)
                cand = np.flatnonzero(hi > lo)
                if len(cand):
                    f = int(rng.choice(cand))
                    thr = float(rng.uniform(lo[f], hi[f]))
                    go_left = sub[:, f] <= thr
                    if go_left.any() and (~go_left).any():
                        split = (f, thr, idx[go_left], idx[~go_left])
            if split is None:
                rows.append((tree, nid, -1, 0.0, -1, -1, len(idx), depth))
                continue
            f, thr, li, ri = split
            left_id, right_id = next_id, next_id + 1
            next_id += 2
            rows.append((tree, nid, f, thr, left_id, right_id, len(idx), depth))
            stack.append((ri, depth + 1, right_id))
            stack.append((li, depth + 1, left_id))
        return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"])

    return grow


@dataclass
class IsolationForestModel:
    """A trained forest: the node table, its feature list and the score cut-off."""

    features: list
    nodes: pd.DataFrame
    sample_size: int
    cutoff: float | None = None

    def node_frame(self, spark) -> DataFrame:
        pdf = self.nodes.copy()
        pdf["feature_name"] = [self.features[i] if i >= 0 else None for i in pdf["feature"]]
        pdf["cutoff"] = self.cutoff
        return spark.createDataFrame(pdf)

    def _arrays(self):
        nodes = self.nodes
        n_trees = int(nodes["tree"].max()) + 1
        width = int(nodes["node"].max()) + 1
        feat = np.full((n_trees, width), -1, dtype=np.int64)
        thr = np.zeros((n_trees, width))
        left = np.zeros((n_trees, width), dtype=np.int64)
        right = np.zeros((n_trees, width), dtype=np.int64)
        plen = np.zeros((n_trees, width))
        t, n = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
        feat[t, n] = nodes["feature"].to_numpy()
        thr[t, n] = nodes["threshold"].to_numpy()
        left[t, n] = np.maximum(nodes["left"].to_numpy(), 0)
        right[t, n] = np.maximum(nodes["right"].to_numpy(), 0)
        plen[t, n] = nodes["depth"].to_numpy() + average_path_length(nodes["size"].to_numpy())
        return feat, thr, left, right, plen, int(nodes["depth"].max())

    def score_column(self):
        """A pandas UDF computing ``2^(-mean path length / c(sample_size))`` from the feature columns."""
        feat, thr, left, right, plen, depth = self._arrays()
        c_psi = float(average_path_length(np.array([self.sample_size]))[0]) or 1.0
        n_trees = feat.shape[0]

        @F.pandas_udf("double")
        def isolation_score(*cols: pd.Series) -> pd.Series:
            X = np.column_stack([c.to_numpy(dtype=float) for c in cols])
            rows = np.arange(len(X))
            total = np.zeros(len(X))
            for t in range(n_trees):
                node = np.zeros(len(X), dtype=np.int64)
                for _ in range(depth + 1):
                    f = feat[t, node]
                    inner = f >= 0
                    if not inner.any():
                        break
                    go_left = X[rows, np.maximum(f, 0)] <= thr[t, node]
                    node = np.where(inner, np.where(go_left, left[t, node], right[t, node]), node)
                total += plen[t, node]
            return pd.Series(np.power(2.0, -(total / n_trees) / c_psi))

        return isolation_score(*[F.col(f) for f in self.features])

    def score(self, df: DataFrame, impute: bool = True) -> DataFrame:
        """Add ``anomaly_score`` (higher is more unusual) and ``if_anomaly``."""
        data = median_impute(df, self.features) if impute else df
        scored = data.withColumn("anomaly_score", self.score_column())
        if self.cutoff is None:
            return scored
        return scored.withColumn("if_anomaly", flag(F.col("anomaly_score") > F.lit(self.cutoff)))


def tree_samples(pool: DataFrame, n_trees: int, sample_size: int, features: list[str]) -> tuple[DataFrame, int]:
    """Rows of each tree's training sample: ``tree`` and the features as ``f0..fk``.

    The pool (at most ``n_trees * sample_size`` rows, already in seeded-hash
    order) is numbered 0..P-1; tree ``t`` takes the ``sample_size`` rows starting
    at position ``t * sample_size`` (wrapping round). When the pool is full the
    trees get disjoint samples; on a small table they overlap. Either way every
    tree's sample is a uniform random subset, and no per-tree sort is needed.
    """
    pool_rows = pool.count()
    psi = min(sample_size, pool_rows)
    # The pool is bounded by n_trees * sample_size rows, so one ordered pass over it is cheap.
    ranked = pool.withColumn("_rank", F.row_number().over(Window.orderBy("_h", ROW_ID)) - F.lit(1))
    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda t: ((F.col("_rank") - t * F.lit(psi)) % F.lit(pool_rows) + F.lit(pool_rows)) % F.lit(pool_rows) < F.lit(psi))
    exploded = ranked.withColumn("_t", F.explode(trees))
    return exploded.select(F.col("_t").cast("int").alias("tree"), *[F.col(f).alias(f"f{i}") for i, f in enumerate(features)]), psi


def training_pool(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """The ``size`` rows with the smallest seeded hashes (``_h``), or all rows of a smaller table.

    Hashes are uniform, so a cut-off a little above the expected one leaves barely more
    than ``size`` rows to sort, however many partitions the table has.
    """
    hashed = rows.withColumn("_h", seeded_hash(seed, ROW_ID))
    share = (size + 10 * math.sqrt(size) + 10) / max(1, rows.count())
    if share < 1:
        hashed = hashed.where(F.col("_h") < F.lit(int(-(2**63) + share * 2**64)))
    return hashed.orderBy("_h", ROW_ID).limit(size)


def fit_forest(featured: DataFrame, params: ForestParams = ForestParams()) -> tuple[IsolationForestModel, DataFrame]:
    """Train on ``featured`` and score it. Returns the model and record_id with the score columns.

    ``featured`` is read several times, for the medians, the training pool and the
    scoring pass: pass a written table, not a long plan.
    """
    present = [f for f in params.features if f in featured.columns]
    narrow = featured.select(ROW_ID, *present)
    medians = feature_medians(narrow, present)
    feats = [f for f, m in medians.items() if m is not None]
    if not feats:
        raise ValueError("no detector feature has any value")
    imputed = median_impute(narrow.select(ROW_ID, *feats), feats, {f: medians[f] for f in feats})
    pool = materialize(training_pool(imputed, params.n_trees * params.sample_size, params.seed))
    sample, psi = tree_samples(pool, params.n_trees, params.sample_size, feats)
    nodes = sample.groupBy("tree").applyInPandas(_grow_trees(len(feats), psi, params.seed), NODE_SCHEMA)
    # Bounded by n_trees * (2 * sample_size - 1) rows.
    node_pdf = nodes.toPandas().sort_values(["tree", "node"]).reset_index(drop=True)
    model = IsolationForestModel(features=feats, nodes=node_pdf, sample_size=psi)
    scores = materialize(imputed.withColumn("anomaly_score", model.score_column()).select(ROW_ID, "anomaly_score"))
    cut = exact_quantiles(
        scores.select(F.lit("s").alias("k"), F.col("anomaly_score").alias("value")),
        {"q": 1.0 - params.contamination},
        ["k"],
    ).collect()
    model.cutoff = float(cut[0]["q"]) if cut else None
    flagged = scores.withColumn("if_anomaly", flag(F.col("anomaly_score") > F.lit(model.cutoff)))
    return model, flagged
