"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

Documents are linked when their sets of five-word shingles have a Jaccard similarity
of at least 0.75, and linked documents form components. The plan:

1. One pass over the texts gives each document the digest of its shingle set, the band
   keys of a similarity sketch, and a parity sketch.
2. Documents with equal sets form one class. Only class representatives go on, so a
   text copied a million times costs one row.
3. Classes that share a band key are candidates. First each bucket compares its members
   with one of them, which connects most groups of edited copies at a linear cost.
4. Buckets that still hold several components compare all members of different
   components, large buckets in tiles of bounded size. There a first pass pairs each set
   with the partner that most others are close to; a second one takes every pair that is left.
5. Parity sketches drop pairs that cannot reach the threshold, and never one that can;
   the rest is confirmed on the full shingle sets of both texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iolens.llm.components import connected_components
from iolens.llm.shingles import overlap, runs, shingle_sets
from iolens.llm.sketch import band_keys, sketches
from iolens.session import small_batches, stored

SIMILARITY_PERCENT = 75
ROWS_PER_BAND = 4
# A parity sketch has 2 ** 11 bits.
_PARITY_BITS = 11
# Buckets of up to this many members are joined with themselves.
_SMALL = 64
# Members of a larger bucket are compared in tiles of about this many sets by as many.
_TILE = 4096
# Pairs whose sketches are compared at once.
_PAIRS_AT_ONCE = 1 << 16

_SIGNATURE = "doc_id long, text_key long, n_shingles long, set_id binary, bands array<long>, parity binary"


def _parities(elements: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Per set and slot, whether an odd number of elements falls into it.

    elements holds the sets one after another, counts their sizes. Two sketches differ in at
    most as many bits as their sets differ in elements.
    """
    slots = (elements >> np.uint64(64 - _PARITY_BITS)).astype(np.int64) + np.repeat(np.arange(len(counts)) << _PARITY_BITS, counts)
    odd = np.bincount(slots, minlength=len(counts) << _PARITY_BITS) & 1
    return [row.tobytes() for row in np.packbits(odd.reshape(-1, 1 << _PARITY_BITS), axis=1)]


def _sketches(values: pd.Series) -> np.ndarray:
    """Parity sketches as rows of 64-bit words."""
    return np.frombuffer(b"".join(values), dtype=np.uint64).reshape(len(values), -1)


def _may_be_similar(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets with these sketches, of `sizes` elements together, can reach the similarity."""
    apart = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
    return (100 + SIMILARITY_PERCENT) * apart <= (100 - SIMILARITY_PERCENT) * sizes


def _buffers(texts: pa.Array) -> Iterator:
    """The UTF-8 bytes of every text, without copying them; none for a null."""
    return (text.as_buffer() or b"" for text in texts)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, parities, ends, bands = [], [], [], [0], []
        # A few texts at a time: a whole batch of shingles takes several times the texts' size.
        for run in runs(_buffers(batch["text"])):
            sets = shingle_sets(run)
            elements, counts = np.concatenate(sets), np.array([len(own) for own in sets])
            keys = band_keys(sketches(elements, counts[counts > 0]), ROWS_PER_BAND).view(np.int64)
            sizes.append(counts)
            digests += [xxhash.xxh3_128_digest(own.tobytes()) for own in sets]
            parities += _parities(elements, counts)
            ends += (ends[-1] + np.cumsum(counts > 0) * keys.shape[1]).tolist()
            bands.append(keys.ravel())
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_shingles": pa.array(np.concatenate([*sizes, []]).astype(np.int64)),
                "set_id": pa.array(digests, pa.binary()),
                "bands": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*bands, np.zeros(0, np.int64)]))),
                "parity": pa.array(parities, pa.binary()),
            }
        )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets reach the similarity."""
    for batch in batches:
        leader, leader_set, kept = None, None, []
        leaders = iter(batch["text_b"])
        for run in runs(_buffers(batch["text_a"])):
            for own, text_b in zip(shingle_sets(run), leaders):
                if text_b != leader:
                    leader, leader_set = text_b, shingle_sets([text_b.as_buffer()])[0]
                shared = overlap(own, leader_set)
                kept.append(100 * shared >= SIMILARITY_PERCENT * (len(own) + len(leader_set) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _probably_in(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose key is among those of wanted, and a few others.

    A bitmap of fixed size keeps most other rows out of the join that follows.
    """
    bit = F.xxhash64(key).bitwiseAND(F.lit((1 << 24) - 1))
    word = F.shiftright(bit, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    bitmap = wanted.select(word.alias("__word"), mask.alias("__mask")).groupBy("__word").agg(F.bit_or("__mask").alias("__set"))
    return rows.join(F.broadcast(bitmap), word == F.col("__word")).where(mask.bitwiseAND(F.col("__set")) != 0).select(rows.columns)


def _confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar by their full shingle sets."""
    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("rep").alias(f"rep_{x}"))
    named = stored(pairs.join(side("a"), "a").join(side("b"), "b"))
    wanted = named.select(F.explode(F.array("rep_a.text_key", "rep_b.text_key")).alias("text_key"))
    found = _probably_in(texts, "text_key", wanted)
    text = lambda x: found.select(F.struct("doc_id", "text_key").alias(f"rep_{x}"), F.col("text").alias(f"text_{x}"))
    both = named.join(text("a"), "rep_a").join(text("b"), "rep_b").select("a", "b", "text_a", "text_b")
    with small_batches(pairs.sparkSession):
        return stored(both.mapInArrow(_similar, "a binary, b binary").distinct())


def _close(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) of sets that may be similar by their parity sketches."""

    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series(_may_be_similar(_sketches(a), _sketches(b), sizes.to_numpy()))

    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}"))
    sized = pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(100 * F.least("n_a", "n_b") >= SIMILARITY_PERCENT * F.greatest("n_a", "n_b"))
    return sized.where(close("parity_a", "parity_b", F.col("n_a") + F.col("n_b"))).select("a", "b")


def _still_open(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members, with their components, of buckets that hold several components."""
    placed = members.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").select("bucket", "set_id", "members", F.coalesce("component", "set_id").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("bucket")
    return stored(placed.join(mixed, "bucket"))


def _in_small_buckets(members: DataFrame) -> DataFrame:
    """All pairs (a, b) of different components that share a bucket."""
    side = lambda x: members.select("bucket", F.col("set_id").alias(x), F.col("component").alias(f"component_{x}"))
    return side("a").join(side("b"), "bucket").where("a < b and component_a <> component_b").select("a", "b")


def _in_large_buckets(members: DataFrame, sets: DataFrame, every: bool) -> DataFrame:
    """Pairs (a, b) of different components that share a bucket and may be similar by their sketches.

    With every=False each set comes with one partner per tile only: the one that most sets are close to.
    """

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, sketches = tile["set_id"].to_numpy(), tile["n_shingles"].to_numpy(), _sketches(tile["parity"])
        component, blocks = pd.factorize(tile["component"])[0], tile["block"].to_numpy()
        rows, columns = np.flatnonzero(blocks == tile["low"].iloc[0]), np.flatnonzero(blocks == tile["high"].iloc[0])
        same_block = tile["low"].iloc[0] == tile["high"].iloc[0]
        found_a, found_b = [], []
        step = max(1, _PAIRS_AT_ONCE // max(1, len(columns)))
        for start in range(0, len(rows), step):
            a = rows[start : start + step, None]
            fits = (component[a] != component[columns]) & (100 * np.minimum(sizes[a], sizes[columns]) >= SIMILARITY_PERCENT * np.maximum(sizes[a], sizes[columns]))
            if same_block:
                fits &= a < columns
            i, j = np.nonzero(fits)
            i, j = a[i, 0], columns[j]
            close = _may_be_similar(sketches[i], sketches[j], sizes[i] + sizes[j])
            found_a.append(i[close].astype(np.int32))
            found_b.append(j[close].astype(np.int32))
        a, b = np.concatenate(found_a or [[]]).astype(np.int32), np.concatenate(found_b or [[]]).astype(np.int32)
        if not every:
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            order = np.lexsort((b, -np.bincount(b, minlength=len(ids))[b], a))
            a, b = a[order], b[order]
            best = np.flatnonzero(np.diff(a, prepend=-1))
            a, b = a[best], b[best]
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    blocks = F.ceil(F.col("members") / _TILE)
    tiled = (
        members.join(sets.select("set_id", "n_shingles", "parity"), "set_id")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set_id", "component", "n_shingles", "parity")
    )
    found = tiled.groupBy("bucket", "low", "high").applyInPandas(compare, "a binary, b binary")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _linked_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The signatures of docs, the classes of equal shingle sets, and (node, component) of linked classes."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    with small_batches(docs.sparkSession):
        signed = stored(texts.select("doc_id", "text_key", "text").mapInArrow(_signatures, _SIGNATURE))
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("rep"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "parity")])
    )
    banded = classes.select("set_id", F.explode("bands").alias("bucket"))
    shared = stored(banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"))
    members = stored(_probably_in(banded, "bucket", shared).join(shared, "bucket"))
    candidates = members.select("set_id").distinct()
    sets = stored(_probably_in(classes.drop("bands"), "set_id", candidates).join(candidates, "set_id"))

    first = members.groupBy("bucket").agg(F.min("set_id").alias("b"))
    with_first = members.join(first, "bucket").select(F.col("set_id").alias("a"), "b").where("a <> b")
    components = stored(connected_components(_confirmed(_close(with_first, sets), sets, texts)))

    def joined(pairs: DataFrame) -> DataFrame:
        found = _confirmed(pairs, sets, texts)
        if found.isEmpty():
            return components
        return stored(connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(found)))

    # In a bucket of two the first member has met the only other one.
    unsettled = _still_open(members.where("members > 2"), components)
    small, large = unsettled.where(F.col("members") <= _SMALL), unsettled.where(F.col("members") > _SMALL)
    components = joined(_close(_in_small_buckets(small), sets).unionByName(_in_large_buckets(large, sets, every=False)).distinct())
    large = _still_open(members.where(F.col("members") > _SMALL), components)
    if not large.isEmpty():
        components = joined(_in_large_buckets(large, sets, every=True))
    return signed, classes, components


def text_groups(docs: DataFrame) -> DataFrame:
    """(text_key, group) for every distinct text of docs (doc_id, text): near duplicates share a group.

    text_key is the text's xxhash64. Texts without words form one group.
    """
    signed, _, components = _linked_sets(docs)
    linked = components.withColumnRenamed("node", "set_id")
    return signed.select("text_key", "set_id").distinct().join(linked, "set_id", "left").select("text_key", F.xxhash64(F.coalesce("component", "set_id")).alias("group"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    docs needs doc_id and text; other columns are ignored. component_id is the smallest
    doc_id of the component and kept marks that document. Texts without words have no
    shingles and link with nothing. Rows without doc_id link with nothing either: their
    component_id is null and they are kept. Repeated rows come out as often as they came in.
    """
    signed, classes, components = _linked_sets(docs)
    owners = classes.select("set_id", F.col("rep.doc_id").alias("first_doc")).join(components.withColumnRenamed("node", "set_id"), "set_id")
    lowest = owners.groupBy("component").agg(F.min("first_doc").alias("lowest"))
    linked = owners.join(lowest, "component").select("set_id", "lowest")
    component = classes.select("set_id", F.col("rep.doc_id").alias("first_doc")).join(linked, "set_id", "left").select("set_id", F.coalesce("lowest", "first_doc").alias("found"))
    return (
        signed.select("doc_id", "n_shingles", "set_id")
        .join(component, "set_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
