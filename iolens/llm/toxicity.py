"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic texts are taken as labels; all other training texts are unlabelled
and may be toxic too. The risk of calling an unlabelled text clean is corrected by the
share of toxic texts among them (the class prior) and kept from falling below zero, so
the classifier can't explain the unlabelled texts away.

A text is described by which terms of a vocabulary it contains: whole words, and stems of
four to six letters, which inflected forms share. The vocabulary holds the terms found
significantly more often in toxic than in unlabelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iolens.llm.sampling import sample_per_class
from iolens.session import materialize

TRAINING_TEXTS_PER_CLASS = 6000
VOCABULARY = 2000
LEAST_SIGNIFICANCE = 5.0
LEAST_TEXTS = 5
THRESHOLD = 0.7
STEM_LETTERS = (4, 5, 6)
_CACHED_WORDS = 100_000
_WORD = re.compile(r"[^\W\d_]+")


def terms_of(word: str) -> list[str]:
    """The word itself and its stems, which end in a star."""
    return [word, *(word[:n] + "*" for n in STEM_LETTERS if len(word) > n)]


def distinct_terms(text: str | None) -> set[str]:
    """The terms of a text's lower-cased words."""
    words = set(_WORD.findall(text.lower())) if text else ()
    return {term for word in words for term in terms_of(word)}


class KnownTerms(dict):
    """Word -> the weighted terms it stands for; remembers a bounded number of words."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self._weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        found = tuple(term for term in terms_of(word) if term in self._weights)
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = found
        return found


@dataclass
class ToxicityModel:
    """Weights by term, and the bias."""

    weights: dict[str, float]
    bias: float

    def scorer(self) -> Callable[[str | None], float]:
        """A function from text to score."""
        known = KnownTerms(self.weights)

        def score(text: str | None) -> float:
            found = set(chain.from_iterable(map(known.__getitem__, set(_WORD.findall(text.lower()))))) if text else ()
            total = self.bias + sum(self.weights[term] for term in sorted(found))
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return score


def fit_non_negative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights (bias last) minimising the non-negative positive-unlabelled logistic risk.

    risk = prior * E_toxic[loss(+)] + max(0, E_unlabelled[loss(-)] - prior * E_toxic[loss(-)]).
    The last column of both tables is the constant 1.
    """
    p, u = toxic, unlabelled
    w = np.zeros(p.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        at_p, at_u = p @ w, u @ w
        chance_p, chance_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        as_toxic = prior * p.T @ (chance_p - 1) / len(p)
        as_clean = u.T @ chance_u / len(u) - prior * p.T @ chance_p / len(p)
        clean_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        gradient = as_toxic + (as_clean if clean_risk > 0 else 0) + decay * np.append(w[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def _terms_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"row": batch["row"], "toxic": batch["toxic"], "terms": [sorted(distinct_terms(t)) for t in batch["text"]]})


def train_toxicity_model(texts: DataFrame, labels: DataFrame, per_class: int = TRAINING_TEXTS_PER_CLASS) -> ToxicityModel:
    """Fit on texts (doc_id, text) and labels (doc_id, toxic); at most about per_class texts of either kind.

    Texts with toxic = 1 are the confirmed examples, and a draw from all texts, whatever their
    labels, is the unlabelled set. The class prior is the share of ones
    among non-null labels. Equal texts count once
    in each set. Without any toxic example every score is 0.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    spark, prior = texts.sparkSession, marks.agg(F.avg("toxic")).first()[0] or 0.0
    own = texts.select("doc_id", "text")
    # Ids are drawn before texts are touched; there are about per_class of them at most.
    examples = sample_per_class(marks.where("toxic = 1"), "toxic", per_class)
    confirmed = own.join(F.broadcast(examples), "doc_id").select("doc_id", "text", "toxic")
    others = sample_per_class(own.withColumn("toxic", F.lit(0)), "toxic", per_class)
    drawn = confirmed.unionByName(others).groupBy("toxic", F.xxhash64("text").alias("row"))
    once = drawn.agg(F.first("text").alias("text"))
    found = materialize(once.select("row", "toxic", "text").mapInPandas(_terms_of, "row long, toxic int, terms array<string>"))
    sizes = {r["toxic"]: r["n"] for r in found.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not prior:
        return ToxicityModel({}, -30.0)
    n1, n0 = sizes[1], max(1, sizes.get(0, 0))
    share = (F.col("in_toxic") + F.col("in_other")) / (n1 + n0)
    vocabulary = (
        found.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_other"))
        .withColumn("significance", (F.col("in_toxic") / n1 - F.col("in_other") / n0) / F.sqrt(share * (1.0000001 - share) * (1 / n1 + 1 / n0)))
        .where((F.col("significance") >= LEAST_SIGNIFICANCE) & (F.col("in_toxic") >= LEAST_TEXTS))
        .orderBy(F.desc("significance"), "term")
        .limit(VOCABULARY)
        .toPandas()["term"]
        .tolist()
    )
    # Only numbers travel to the driver: which terms each text has.
    places = spark.createDataFrame(list(enumerate(vocabulary)), "place int, term string")
    held = found.select("row", "toxic", F.explode("terms").alias("term")).join(F.broadcast(places), "term").select("row", "toxic", "place").toPandas()
    texts_of = found.select("row", "toxic").toPandas()

    def table(toxic: int) -> np.ndarray:
        rows = np.sort(texts_of.loc[texts_of["toxic"] == toxic, "row"].to_numpy())
        own = held[held["toxic"] == toxic]
        x = np.zeros((len(rows), len(vocabulary) + 1))
        x[np.searchsorted(rows, own["row"].to_numpy()), own["place"].to_numpy()] = 1
        x[:, -1] = 1
        return x

    w = fit_non_negative(table(1), table(0), prior)
    return ToxicityModel(dict(zip(vocabulary, w[:-1].tolist())), float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """docs (doc_id, text) with score and predicted, one row each; other columns are left out.

    A null or empty text gets the score of a text without any term of the vocabulary.
    """

    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score_text = shared.value.scorer()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [score_text(text) for text in batch["text"]]})

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
