"""Benchmark passages inside training documents, found by SimHash windows.

Every document is read in windows as long as each benchmark item. A window and an item
match when the weighted Jaccard similarity of their five-word shingles (weights are
counts) reaches 0.75. Upper and lower case count as equal in every script. The steps:

1. A bitmap of fixed size marks the shingles of all items, once alone and once with the
   item's length. A window that could match has at least three quarters of its shingles
   marked for its length, so other windows need no fingerprint.
2. Remaining windows get a 64-bit SimHash. Fingerprints are cut into seven blocks: two
   fingerprints within 20 bits differ by at most two bits in some block, so an equi-join
   on blocks, with the items' blocks also entered with every change of up to two bits,
   finds all of them.
3. Pairs within the radius are confirmed on the counted shingles themselves.

A passage copied into many documents is fingerprinted per document but matched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from iolens.llm.shingles import WIDTH, mix, shingle_hashes, word_hashes
from iolens.session import materialize

SIMILARITY = 0.75
RADIUS = 20
BLOCK_BITS = (10, 9, 9, 9, 9, 9, 9)
FLIPS = RADIUS // len(BLOCK_BITS)
_MAP_BITS = 25
_REGION = 4096


def _folded_hashes(text: str | None) -> np.ndarray:
    """One hash per word, with the case of all letters folded."""
    return word_hashes(text.casefold() if text else text)


def simhash(shingles: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The SimHash of `length` shingles from each start: a bit is set where most shingles have it."""
    out = np.zeros(len(starts), dtype=np.uint64)
    order = np.argsort(starts, kind="stable")
    at = 0
    while at < len(order):  # bounded stretches, so that very long texts need no wide table
        low = starts[order[at]]
        end = at + np.searchsorted(starts[order[at:]], low + _REGION)
        own = order[at:end]
        bits = np.unpackbits(shingles[low : starts[own[-1]] + length].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sums = np.vstack([np.zeros((1, 64), dtype=np.int64), np.cumsum(bits, axis=0, dtype=np.int64)])
        votes = sums[starts[own] - low + length] - sums[starts[own] - low]
        out[own] = np.packbits(2 * votes > length, axis=1, bitorder="little").view("<u8").ravel()
        at = end
    return out


def _slots(shingles: np.ndarray, size: int) -> np.ndarray:
    """Bitmap places of shingles; size 0 stands for any item length."""
    return (mix(shingles + np.uint64(size)) & np.uint64((1 << _MAP_BITS) - 1)).astype(np.int64)


def _item_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    with np.errstate(over="ignore"):
        for batch in batches:
            rows = []
            for item_id, text in zip(batch["item_id"], batch["text"]):
                hashes = _folded_hashes(text)
                if len(hashes):
                    own = shingle_hashes(hashes)
                    marks = np.concatenate([_slots(own, 0), _slots(own, len(hashes))])
                    fingerprint = simhash(own, np.zeros(1, dtype=np.int64), len(own)).view(np.int64)[0]
                    rows.append((item_id, len(hashes), fingerprint, own.view(np.int64), marks))
            yield pd.DataFrame(rows, columns=["item_id", "size", "fingerprint", "shingles", "marks"])


def _block_values(fingerprint) -> list:
    """The blocks of a fingerprint column, lowest bits first."""
    at, out = 0, []
    for width in BLOCK_BITS:
        out.append(F.shiftrightunsigned(fingerprint, at).bitwiseAND(F.lit((1 << width) - 1)))
        at += width
    return out


def _near_blocks(fingerprint):
    """(block, value) for every value within FLIPS bits of the fingerprint's own, in every block."""

    def block_entries(block: int, width: int, value):
        masks = [sum(1 << b for b in bits) for n in range(FLIPS + 1) for bits in combinations(range(width), n)]
        changes = F.array(*[F.lit(m).cast("long") for m in masks])
        return F.transform(changes, lambda mask: F.struct(F.lit(block).alias("block"), value.bitwiseXOR(mask).alias("value")))

    return F.flatten(F.array(*[block_entries(i, w, v) for i, (w, v) in enumerate(zip(BLOCK_BITS, _block_values(fingerprint)))]))


@F.pandas_udf(T.DoubleType())
def weighted_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Sum of the smaller counts over the sum of the larger counts of two shingle lists."""
    out = []
    for x, y in zip(a, b):
        keys, at = np.unique(np.concatenate([x, y]), return_inverse=True)
        in_x, in_y = np.bincount(at[: len(x)], minlength=len(keys)), np.bincount(at[len(x) :], minlength=len(keys))
        out.append(np.minimum(in_x, in_y).sum() / np.maximum(in_x, in_y).sum())
    return pd.Series(out, dtype="float64")


def _windows_of(bitmap: np.ndarray, sizes: list[int]):
    """A batch function giving the item-sized windows that could match, with their fingerprints."""
    marked = lambda slots: (bitmap[slots >> 6] >> (slots & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
    widths = sorted({min(size, WIDTH) for size in sizes})

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with np.errstate(over="ignore"):
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    hashes = _folded_hashes(text)
                    for width in widths if len(hashes) else []:
                        shingles = shingle_hashes(hashes, width)
                        near = np.flatnonzero(marked(_slots(shingles, 0)))
                        for size in sizes if len(near) else []:
                            if min(size, WIDTH) != width:
                                continue
                            full = size - width + 1
                            length = min(full, len(shingles))
                            least = int(np.ceil(SIMILARITY * full))
                            if len(near) < least:
                                continue
                            hits = np.concatenate([[0], np.cumsum(marked(_slots(shingles, size)))])
                            starts = np.flatnonzero(hits[length:] - hits[:-length] >= least)
                            for start, fingerprint in zip(starts, simhash(shingles, starts, length).view(np.int64)):
                                own = shingles[start : start + length].view(np.int64)
                                rows.append((doc_id, start, size, fingerprint, xxhash.xxh3_128_digest(own.tobytes()), own))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "size", "fingerprint", "window_id", "shingles"])

    return windows


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it contains, with the best matching window.

    docs needs doc_id and text, benchmark item_id and text; other columns are ignored.
    Returns doc_id, item_id, start (first word, from 0), n_words and similarity. Items and
    documents without words match nothing; an item shorter than five words is one shingle.
    A document shorter than an item is compared as a whole. Repeated rows give one row.
    """
    items = materialize(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInPandas(_item_rows, "item_id long, size int, fingerprint long, shingles array<long>, marks array<long>"))
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    # At most 2^19 words of 64 bits, whatever the benchmark's size.
    words = (
        items.select(F.explode("marks").alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .toPandas()
    )
    bitmap = np.zeros(1 << _MAP_BITS - 6, dtype=np.uint64)
    bitmap[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    bitmap_everywhere = docs.sparkSession.sparkContext.broadcast(bitmap)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _windows_of(bitmap_everywhere.value, sizes)(batches)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = materialize(texts.mapInPandas(windows, "doc_id long, start long, size int, fingerprint long, window_id binary, shingles array<long>"))
    distinct = found.groupBy("window_id", "size").agg(F.first("fingerprint").alias("fingerprint"), F.first("shingles").alias("shingles"))
    blocks = F.array(*[F.struct(F.lit(b).alias("block"), v.alias("value")) for b, v in enumerate(_block_values(F.col("fingerprint")))])
    left = distinct.select("window_id", "size", "fingerprint", F.explode(blocks).alias("key"))
    right = items.select("item_id", "size", F.col("fingerprint").alias("item_fingerprint"), F.explode(_near_blocks(F.col("fingerprint"))).alias("key"))
    near = (
        left.join(right, ["size", "key"])
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
        .select("window_id", "size", "item_id")
        .distinct()
    )
    compared = (
        near.join(distinct.select("window_id", "size", "shingles"), ["window_id", "size"])
        .join(items.select("item_id", "size", F.col("shingles").alias("item_shingles")), ["item_id", "size"])
        .withColumn("similarity", weighted_similarity("shingles", "item_shingles"))
        .where(F.col("similarity") >= SIMILARITY)
        .select("window_id", "size", "item_id", "similarity")
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "size")).alias("best")
    leaks = found.select("doc_id", "start", "size", "window_id").join(compared, ["window_id", "size"]).groupBy("doc_id", "item_id").agg(best)
    return leaks.select("doc_id", "item_id", (-F.col("best.before")).alias("start"), F.col("best.size").alias("n_words"), "best.similarity")
