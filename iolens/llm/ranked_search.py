"""Ranked lexical search: the best documents for every item of a query set.

A term is a run of ASCII letters and digits and of any characters beyond ASCII; only A-Z
are lower-cased. A document's score for an item sums, over the item's distinct terms, the
term's weight (rare terms weigh more) times its impact (grows with the occurrences,
saturates, and shrinks in long documents). Weights and impacts are whole numbers.

The plan:

1. One pass over the whole texts keeps, per document, its length and the counts of those
   terms that some item uses.
2. Sums over all documents give the weights.
3. Tiles of documents become dense matrices of impacts and are multiplied by the items'
   weights with BLAS. A tile of the vocabulary is so narrow that no sum of products can
   reach 2**53, so float64 holds every partial sum exactly; tiles are added as integers.
4. Each task keeps its best documents per item, ties included in order of doc_id, and one
   ranking over these gives the result.

Items are searched in blocks, so what is sent to the tasks is bounded however many items
there are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iolens.session import materialize

TOP = 50
ITEMS_PER_BLOCK = 1000

_DOCUMENTS_PER_TILE = 1024
_TERMS_PER_TILE = 2048
_PIECE_BYTES = 1 << 20
_LARGEST_IMPACT = 10**6
_EXACT = 2**53
# Stands for a missing doc_id, which ranks behind all others of the same score.
_NO_ID = 2**63 - 1

# Maps A-Z to a-z, keeps digits, a-z and all bytes of characters beyond ASCII, blanks the rest.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def count_terms(text: str | None) -> Counter[bytes]:
    """The terms of a text and how often each occurs; long texts are read piece by piece."""
    counts: Counter[bytes] = Counter()
    data = text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES) if text else b""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE_BYTES)
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


def _document_terms(docs: DataFrame, slots: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): a document's length in terms, and its terms that are in `slots`."""
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slot = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = count_terms(text)
                known = found.keys() & slot.keys()
                rows.append((found.total(), [slot[t] for t in known], [found[t] for t in known]))
            counted = pd.DataFrame(rows, columns=["n", "terms", "counts"])
            yield counted.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "n", "terms", "counts"]]

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id")
    return docs.select(ids, "text").mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<long>")


class _Best:
    """The best `top` documents per item seen so far; equal scores go to the smaller doc_id."""

    def __init__(self, items: int, top: int) -> None:
        self.top = top
        self.least = np.ones(items, dtype=np.int64)
        self.item = self.doc = self.score = np.empty(0, dtype=np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in a tile of scores, documents by items."""
        least = self.least
        if len(docs) > self.top:
            least = np.maximum(least, np.partition(scores, len(docs) - self.top, axis=0)[len(docs) - self.top])
        row, item = np.nonzero(scores >= least)
        item, doc, score = np.append(self.item, item), np.append(self.doc, docs[row]), np.append(self.score, scores[row, item])
        order = np.lexsort((doc, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = order[place < self.top]
        self.item, self.doc, self.score = item[place < self.top], doc[kept], score[kept]
        full = place == self.top - 1
        self.least[item[full]] = score[order[full]]


def _search(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """Rank the documents for one block of items."""
    terms_of: dict[object, set[bytes]] = {}
    for row in items.collect():
        terms_of.setdefault(row["item_id"], set()).update(count_terms(row["text"]))
    item_ids = list(terms_of)
    slots = {term: i for i, term in enumerate(sorted(set().union(*terms_of.values())))}
    counted = materialize(_document_terms(docs, slots))

    total = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    n_docs, n_terms = total["documents"], max(1, total["terms"])
    weight = np.zeros(len(slots), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[row["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))
    weights = np.zeros((len(slots), len(item_ids)))
    for column, item in enumerate(item_ids):
        used = [slots[t] for t in terms_of[item]]
        weights[used, column] = weight[used]
    width = max(1, min(_TERMS_PER_TILE, _EXACT // (_LARGEST_IMPACT * int(weight.max(initial=1) or 1))))
    shared = docs.sparkSession.sparkContext.broadcast((item_ids, weights))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, by_term = shared.value
        best = _Best(len(ids), top)
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENTS_PER_TILE):
                tile = batch.iloc[start : start + _DOCUMENTS_PER_TILE]
                row = np.repeat(np.arange(len(tile)), tile["terms"].map(len))
                term, count = np.concatenate(tile["terms"].to_list()), np.concatenate(tile["counts"].to_list())
                longer = 50 + 50 * tile["n"].to_numpy() * n_docs // n_terms
                impact = 1_000_000_000 * count // (1000 * count + 20 * longer[row])
                scores = np.zeros((len(tile), len(ids)), dtype=np.int64)
                for low in range(0, len(by_term), width):
                    inside = (term >= low) & (term < low + width)
                    impacts = np.zeros((len(tile), min(width, len(by_term) - low)))
                    impacts[row[inside], term[inside] - low] = impact[inside]
                    scores += (impacts @ by_term[low : low + width]).astype(np.int64)
                best.add(tile["doc_id"].to_numpy(), scores)
        found = pd.Series([ids[i] for i in best.item], dtype=object)
        yield pd.DataFrame({"item_id": found, "doc_id": best.doc, "score": best.score})

    item_type = items.schema["item_id"].dataType.simpleString()
    return counted.where(F.size("terms") > 0).mapInPandas(rank, f"item_id {item_type}, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` best documents of every item, best first.

    docs needs doc_id and text, items needs item_id and text; other columns are ignored.
    Only scores above 0 count, equal scores rank by doc_id, and a missing doc_id comes last
    among them. Null and empty texts have no terms. Rows of one item_id form one item with
    the terms of all its texts. Repeated documents rank one by one. Empty tables give no rows.
    """
    items = items.select("item_id", "text")
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, [_search(docs, items.where(block == b), top) for b in range(blocks)])
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
