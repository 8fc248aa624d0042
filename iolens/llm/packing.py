"""Packing of tokenized documents into training sequences by minimum bin slack.

Sequences hold at most `capacity` tokens. What decides the packing is only how many
pieces of each length exist, and there are at most `capacity` lengths, so the plan is
made from that small histogram at any data size: each sequence starts with the longest
piece left, and a subset-sum over the available lengths (reachable sums are the bits of
one integer) fills the rest as far as possible. The combination found is removed as
often as the histogram allows before the next search. Spark then numbers the pieces of
each length and places every piece by its number.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from iolens.llm.tokens import token_ids, vocabulary_path
from iolens.session import materialize

CAPACITY = 2048
END_OF_DOCUMENT = 0
_ROWS_PER_GROUP = 100_000


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize docs (doc_id, text) and cut documents longer than a sequence.

    A document is its ids followed by END_OF_DOCUMENT; a null or empty text is that one
    id. Longer documents give pieces of exactly `capacity` tokens, but for the first one,
    which takes what is left over. Columns: doc_id, piece, start, length, ids_crc32 and,
    with with_ids, ids (four little-endian bytes each). Other columns of docs are ignored.
    """
    path = vocabulary or vocabulary_path()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(text, path), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = 0 if piece == 0 else end - capacity
                    own = ids[start:end].tobytes()
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(own), *([own] if with_ids else [])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids binary" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, schema)


def fullest(counts: Counter, space: int) -> Counter:
    """The available lengths whose sum comes closest to `space` without exceeding it, long ones first."""
    reached, steps = 1, []
    for length in sorted((x for x in counts if x <= space), reverse=True):
        left, take = min(counts[length], space // length), 1
        while left and not reached >> space & 1:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << length * take & (1 << space + 1) - 1
            left, take = left - take, take * 2
        if reached >> space & 1:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go.

    One row per run of pieces with the same length: from_rank (the first piece's number
    among those of its length), the first sequence, how many such pieces each sequence
    takes and the place of the first one in it. The number of rows depends on `capacity`
    alone: every search leaves some length with fewer pieces than it used per sequence.
    """
    counts = Counter({length: n for length, n in histogram.items() if n})
    used, runs, sequence = Counter(), [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        bin_ = fullest(+counts, capacity - longest)
        counts[longest] += 1
        bin_[longest] += 1
        times = min(counts[length] // per for length, per in bin_.items())
        offset = 0
        for length, per in sorted(bin_.items(), reverse=True):
            runs.append((length, used[length], sequence, per, offset))
            used[length] += per * times
            counts[length] -= per * times
            offset += length * per
        counts = +counts
        sequence += times
    plan = pd.DataFrame(runs, columns=["length", "from_rank", "sequence", "per_sequence", "offset"], dtype="int64")
    return plan.sort_values(["length", "from_rank"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces (length from 1 to capacity, doc_id, piece, ...).

    Every row is placed once, repeated rows included; offsets run gapless from 0 in each
    sequence. An empty table stays empty. Binary columns, such as token ids, wait aside
    while the pieces are placed, and are attached at the end.
    """
    columns = pieces.columns
    aside = [f.name for f in pieces.schema if isinstance(f.dataType, BinaryType)]
    if aside:
        whole = materialize(pieces.withColumn("piece_row", F.monotonically_increasing_id()))
        pieces = whole.drop(*aside)
    else:
        pieces = materialize(pieces)
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(histogram, capacity)
    # Pieces of one length are numbered in groups of bounded size, each continuing the one before.
    groups = F.ceil(F.count("*") / _ROWS_PER_GROUP).alias("groups")
    sizes = F.broadcast(pieces.groupBy("length").agg(groups))
    salted = pieces.join(sizes, "length").withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), "groups")).drop("groups")
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = salted.groupBy("length", "group").agg(F.count("*").alias("n")).select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    numbered = salted.withColumn("row", F.row_number().over(order)).join(starts, ["length", "group"]).withColumn("rank", F.col("first") + F.col("row") - 1)

    lengths, ranks = plan["length"].to_numpy(), plan["from_rank"].to_numpy()
    sequences, shares, offsets = (plan[c].to_numpy() for c in ("sequence", "per_sequence", "offset"))
    first_run = np.searchsorted(lengths, np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.empty(len(length), dtype=np.int64)
        for own in np.unique(length):
            here = (length == own).to_numpy()
            a, b = first_run[own], first_run[own + 1]
            run[here] = a + np.searchsorted(ranks[a:b], rank[here], side="right") - 1
        nth = rank.to_numpy() - ranks[run]
        return pd.DataFrame({"sequence_id": sequences[run] + nth // shares[run], "offset": offsets[run] + nth % shares[run] * length.to_numpy()})

    placed = numbered.withColumn("place", place("length", "rank"))
    placed = placed.select(*pieces.columns, "place.sequence_id", "place.offset")
    if aside:
        placed = placed.join(whole.select("piece_row", *aside), "piece_row")
    return placed.select(*columns, "sequence_id", "offset")
