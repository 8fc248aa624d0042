"""Text quality from overlapping heuristics, without hand-made labels.

Simple overlapping rules vote good, bad or nothing on every text. How often each combination of votes
occurs is counted over all texts; expectation-maximisation over these counts estimates how
often each rule speaks on good and on bad texts, and with it the chance that a text
with given votes is good. These chances are the training labels of a linear scorer over
hashed word shapes and word pieces, which then scores every text, also where rules abstain.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iolens.llm.sampling import sample_per_class
from iolens.session import materialize

GOOD, BAD, ABSTAIN = 1, -1, 0
TRAINING_TEXTS_PER_SIDE = 3000
FEATURES = 4096
LEAST_SCORE = 0.5
_CACHED_WORDS = 300_000
_ODD_SIGN = re.compile(r"[^\w\s.,;:!?'\"()-]")
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_SENTENCE_END = re.compile(r"[.!?][\"')]?(?:\s|$)")


def votes(text: str | None) -> list[int]:
    """One vote per rule. Seven rules look for a defect and else abstain; the last one looks for sentences.

    Defects: odd signs, words with odd signs, capital letters, words in capitals, adjacent
    equal words, repeated word pairs, next to no words.
    """
    text = text or ""
    words = text.split()
    n = len(words)
    if not n:
        return [ABSTAIN] * 6 + [BAD, ABSTAIN]
    letters = sum(map(len, words))
    defects = [
        len(_ODD_SIGN.findall(text)) > 0.02 * letters,
        sum(map(bool, map(_ODD_SIGN.search, words))) > 0.15 * n,
        len(_UPPER.findall(text)) > 0.25 * letters,
        sum(map(str.isupper, words)) > 0.25 * n,
        sum(map(eq, words, words[1:])) > 0.1 * n,
        n >= 20 and len(set(zip(words, words[1:]))) < 0.7 * (n - 1),
        n < 3,
    ]
    sentences = 3 <= n / (1 + len(_SENTENCE_END.findall(text))) <= 40
    return [BAD if found else ABSTAIN for found in defects] + [GOOD if sentences else ABSTAIN]


def fit_votes(patterns: np.ndarray, counts: np.ndarray, steps: int = 200, belief: float = 0.05) -> np.ndarray:
    """The chance of `good` for every pattern of votes, by expectation-maximisation.

    Each rule speaks independently given the true class, at its own rate in either class.
    `belief` is the weight, as a share of all texts, of what the rules were written for:
    defects show in a third of bad and a hundredth of good texts, sentences in most good ones.
    """
    spoken = (patterns != ABSTAIN).astype(float)
    expected = np.where((patterns == GOOD).any(axis=0), [[0.6], [0.9]], [[0.33], [0.01]])
    rates, prior = expected, 0.8
    good = np.full(len(patterns), prior)
    for _ in range(steps):
        fit = spoken @ np.log(rates.T) + (1 - spoken) @ np.log(1 - rates.T) + np.log([1 - prior, prior])
        good = 1 / (1 + np.exp(np.clip(fit[:, 0] - fit[:, 1], -500, 500)))
        shares = np.stack([1 - good, good]) * counts
        weight = belief * counts.sum()
        prior = float((shares[1].sum() + 0.8 * weight) / (counts.sum() + weight))
        rates = np.clip((shares @ spoken + weight * expected) / (shares.sum(axis=1, keepdims=True) + weight), 1e-5, 1 - 1e-5)
    return good


def _shape(word: str) -> str:
    """A word with letters and digits reduced to their kind, runs of a kind to one sign."""
    if word.isalpha() and word.islower():
        return "a"
    kinds = ["A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word]
    return "".join(k for k, before in zip(kinds, ["", *kinds]) if k != before)


@functools.lru_cache(maxsize=_CACHED_WORDS)
def _place(kind: str, value: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{kind}{value}".encode("utf-8", "surrogatepass")) % (FEATURES - 1) + 1


class WordFeatures(dict):
    """Word -> the places of its shape and its last letters; remembers a bounded number of words."""

    def __missing__(self, word: str) -> tuple[int, int]:
        found = (_place("s", _shape(word)), _place("e", word[-3:].lower()))
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = found
        return found


def featurizer() -> Callable[[str | None], np.ndarray]:
    """A function from text to its hashed features; the first place counts adjacent equal words."""
    places = WordFeatures()

    def features(text: str | None) -> np.ndarray:
        words = (text or "").split()
        if not words:
            return np.zeros(FEATURES, dtype=np.float32)
        found = np.fromiter(chain.from_iterable(map(places.__getitem__, words)), dtype=np.int64, count=2 * len(words))
        counts = np.bincount(found, minlength=FEATURES).astype(np.float32)
        counts[0] = 4 * sum(map(eq, words, words[1:]))
        return np.sqrt(counts / len(words))

    return features


def fit_scorer(x: np.ndarray, good: np.ndarray, steps: int = 400, rate: float = 2.0, decay: float = 1e-4) -> np.ndarray:
    """Weights (bias last) of a logistic scorer trained on chances instead of hard labels; both sides weigh the same."""
    weight = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    weight = (weight / weight.sum()).astype(x.dtype)
    w, speed = np.zeros(x.shape[1] + 1, dtype=x.dtype), np.zeros(x.shape[1] + 1, dtype=x.dtype)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
        pull = weight * (chance - good).astype(x.dtype)
        speed = 0.9 * speed - rate * (np.append(pull @ x, pull.sum()) + decay * w)
        w = w + speed
    return w


@dataclass
class QualityModel:
    """Rule patterns with their chance of being good, and the scorer's weights."""

    patterns: dict[tuple[int, ...], float]
    weights: np.ndarray


def train_quality_model(docs: DataFrame, per_side: int = TRAINING_TEXTS_PER_SIDE) -> QualityModel:
    """Estimate the rules over all docs (doc_id, text); train the scorer on about per_side texts likely good and as many likely bad."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "votes": [votes(text) for text in batch["text"]]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    voted = materialize(texts.mapInPandas(vote, "doc_id long, votes array<int>"))
    found = voted.groupBy("votes").agg(F.count("*").alias("n")).toPandas()  # at most 2^8 patterns
    if found.empty:
        return QualityModel({}, np.zeros(FEATURES + 1, dtype=np.float32))
    found = found.assign(votes=found["votes"].map(tuple)).sort_values("votes", ignore_index=True)
    good = fit_votes(np.array(found["votes"].tolist()), found["n"].to_numpy(dtype=float))
    patterns = dict(zip(found["votes"], good.tolist()))

    likely_good = [F.array(*map(F.lit, p)) for p, chance in patterns.items() if chance >= 0.5]
    side = F.lit(False)
    for pattern in likely_good:
        side = side | (F.col("votes") == pattern)
    drawn = sample_per_class(voted.withColumn("side", side), "side", per_side).select("doc_id", "votes")

    def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = featurizer()
        for batch in batches:
            vectors = [features(text) for text in batch["text"]]
            places = [np.flatnonzero(x) for x in vectors]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "votes": batch["votes"], "places": places, "values": [x[at] for x, at in zip(vectors, places)]})

    # A text has few of the features, so only those it has travel to the driver.
    schema = "doc_id long, votes array<int>, places array<int>, values array<float>"
    # There are about per_side drawn texts on either side at most.
    sample = texts.join(F.broadcast(drawn), "doc_id").mapInPandas(featurize, schema).toPandas().sort_values("doc_id")
    x = np.zeros((len(sample), FEATURES), dtype=np.float32)
    for row, places, values in zip(x, sample["places"], sample["values"]):
        row[places] = values
    labels = np.array([patterns[tuple(v)] for v in sample["votes"]])
    return QualityModel(patterns, fit_scorer(x, labels))


def score_quality(docs: DataFrame, model: QualityModel, least_score: float = LEAST_SCORE) -> DataFrame:
    """docs (doc_id, text) with score (0 to 1, higher is better) and predicted (1 is good), one row each.

    Null and blank texts score 0. Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features, w = featurizer(), shared.value
        for batch in batches:
            totals = [float(features(text) @ w[:-1] + w[-1]) if text and text.strip() else -np.inf for text in batch["text"]]
            with np.errstate(over="ignore"):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.array(totals, dtype=float)))})

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= least_score).cast("int"))
