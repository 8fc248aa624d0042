"""Language identification in two levels: language family first, then the language.

A text is described by its letter trigrams, hashed into a fixed number of features.
Linear support vector machines tell each family from the others; inside a family one
machine per pair of languages votes, so close relatives are separated by what differs
between the two of them. Everything is trained from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iolens.llm.sampling import sample_per_class

FEATURES = 4096
TRAINING_TEXTS_PER_LANGUAGE = 300
UNDETERMINED = "und"
# Language families by ISO 639-1 code; other labels form a family of their own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"),
    "baltic": ("lt", "lv"),
    "uralic": ("fi", "et", "hu"),
    "celtic": ("ga", "gd", "cy", "br"),
    "turkic": ("tr", "az", "kk", "uz", "ky"),
    "indo-aryan": ("hi", "bn", "ur", "mr", "ne", "pa", "gu"),
    "malayo-polynesian": ("id", "ms", "tl", "jv"),
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
_IS_LETTER = np.array([chr(c).isalpha() for c in range(0x10000)])


def trigram_features(text: str | None) -> np.ndarray | None:
    """Unit-length vector of root trigram counts; None if the text has no letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint32)
    letter = _IS_LETTER[np.minimum(codes, 0xFFFF)]
    rare = codes > 0xFFFF
    if rare.any():
        letter[rare] = [chr(c).isalpha() for c in codes[rare]]
    if not letter.any():
        return None
    codes = np.concatenate([[0], np.where(letter, codes, 0), [0]]).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE3D)
    inside = letter  # trigrams around a letter; runs of other signs say nothing
    counts = np.sqrt(np.bincount(mixed[inside] >> np.uint32(20), minlength=FEATURES).astype(np.float32))
    return counts / np.linalg.norm(counts)


def train_svm(x: np.ndarray, sign: np.ndarray, kernel: np.ndarray | None = None, steps: int = 300, cost: float = 20.0) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; the last weight is the bias.

    kernel is x @ x.T + 1, if known. The weights are a sum over the rows of x, so the
    steps are taken on the rows' shares, which are far fewer than the features.
    """
    kernel = x @ x.T + 1 if kernel is None else kernel
    weight = np.where(sign > 0, 0.5 / max(1, (sign > 0).sum()), 0.5 / max(1, (sign < 0).sum())) * cost
    share, speed = np.zeros(len(x)), np.zeros(len(x))
    rate = 0.5 / (1 + 4 * cost)
    for _ in range(steps):
        short = np.maximum(0, 1 - sign * (kernel @ share))
        speed = 0.9 * speed - rate * (share - 2 * weight * sign * short)
        share = share + speed
    return np.append(share @ x, share.sum())


@dataclass
class LanguageModel:
    """Weights of all machines; families and pairs give their meaning."""

    families: list[str]
    languages: dict[str, list[str]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """Language and certainty of one feature vector."""
        if not self.families:
            return UNDETERMINED, 0.0
        x = np.append(x, 1.0)
        margins = self.family_weights @ x
        best = int(np.argmax(margins))
        others = np.delete(margins, best)
        certainty = _chance(margins[best] - others.max()) if len(others) else 1.0
        own = self.languages[self.families[best]]
        votes, doubts = dict.fromkeys(own, 0.0), dict.fromkeys(own, 1.0)
        for a, b in combinations(own, 2):
            chance = _chance(2 * float(self.pair_weights[a, b] @ x))
            votes[a] += chance
            votes[b] += 1 - chance
            doubts[a], doubts[b] = min(doubts[a], chance), min(doubts[b], 1 - chance)
        found = max(own, key=lambda language: votes[language])
        return found, float(certainty * doubts[found])


def _chance(margin: float) -> float:
    return 1 / (1 + float(np.exp(-np.clip(2 * margin, -30, 30))))


def fit_language_model(x: np.ndarray, labels: list[str]) -> LanguageModel:
    """Train all machines from feature vectors and their languages."""
    labels = np.array(labels)
    family = np.array([_FAMILY_OF.get(label, label) for label in labels])
    families = sorted(set(family))
    languages = {f: sorted(set(labels[family == f])) for f in families}
    kernel = x @ x.T + 1
    family_weights = np.array([train_svm(x, np.where(family == f, 1.0, -1.0), kernel) for f in families])
    pairs = {}
    for own in languages.values():
        for a, b in combinations(own, 2):
            rows = (labels == a) | (labels == b)
            pairs[a, b] = train_svm(x[rows], np.where(labels[rows] == a, 1.0, -1.0), kernel[np.ix_(rows, rows)])
    return LanguageModel(families, languages, family_weights, pairs)


def train_language_model(labelled: DataFrame, per_language: int = TRAINING_TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on about per_language texts of every lang in labelled (doc_id, text, lang).

    Rows without lang, or with a text without letters, are left out. If none are left, the
    model knows no language, and every text is undetermined.
    """

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(over="ignore"):
            for batch in batches:
                rows = [(lang, x) for lang, text in zip(batch["lang"], batch["text"]) if (x := trigram_features(text)) is not None]
                yield pd.DataFrame(rows, columns=["lang", "x"])

    sample = sample_per_class(labelled.select("doc_id", "text", "lang").where("lang is not null"), "lang", per_language)
    rows = sample.select("lang", "text").mapInPandas(features, "lang string, x array<float>").toPandas().sort_values("lang", kind="stable")
    if rows.empty:
        return LanguageModel([], {}, np.empty((0, 0)), {})
    return fit_language_model(np.stack(rows["x"].to_numpy()), rows["lang"].tolist())


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs (doc_id, text) with lang_pred and score, one row each; other columns are left out.

    A null text or one without letters is `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(over="ignore"):
            for batch in batches:
                vectors = (trigram_features(text) for text in batch["text"])
                found = [(UNDETERMINED, 0.0) if x is None else shared.value.predict(x) for x in vectors]
                yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")
