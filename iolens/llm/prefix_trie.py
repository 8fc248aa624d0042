"""The trie of conversation prefixes: which turns conversations share, and what sharing saves.

A node of depth d is a distinct sequence of first d turns. Conversations that start with it
are its members; in sorted order they are neighbours, so a node is an interval of rows.

The plan:

1. Conversations become arrays of turn keys (128-bit hashes) and are sorted by them over
   range partitions. The conv_id is part of the sort key, so a conversation copied any
   number of times is split over tasks like any other rows.
2. Each batch of sorted rows knows the common prefix of every row with the row before it.
   For every prefix, two binary searches over a sparse table of range minima find how far
   its members reach to the left and to the right. All numbers of a node are then
   differences of running sums.
3. Members of a node may lie in several batches. Only prefixes of a batch's first and last
   row can, and their partial numbers are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iolens.session import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_TURN = "array<struct<key1:long,key2:long,words:int>>"
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = pa.schema(
    {
        "path": pa.binary(),
        "depth": pa.int64(),
        "conv_id": pa.int64(),
        "parent_path": pa.binary(),
        "parent_conv_id": pa.int64(),
        **{name: pa.int64() for name in _SUMS},
        "first_end": pa.int64(),
        "ends": pa.string(),
    }
)


def turn_keys(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): the turns of each conversation in order, as keys with their words.

    conversations needs conv_id, turn, role and text. Turns are in order of turn, null first;
    equal ones in order of role and text. Null roles and texts count as empty. A row
    of the result holds one conversation, which must fit into a task's memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = lambda seed: F.xxhash64(F.lit(seed), role, text)
    turn = F.struct("turn", role.alias("role"), text.alias("text"), key(1).alias("key1"), key(2).alias("key2"), F.regexp_count(text, F.lit(_WORD)).alias("words"))
    ordered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["key1"].alias("key1"), t["key2"].alias("key2"), t["words"].alias("words"))).alias("turns"))


class _RangeMinimum:
    """Minima of any ranges of an array, from a table of the minima of all runs of 2**k entries."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minima of the ranges [first, last]."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), dtype=self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return found

    def reach_right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last position up to which all entries after `start` are at least `least`."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            able = np.flatnonzero(at + (1 << k) < len(self.levels[0]))
            able = able[self.levels[k][at[able] + 1] >= least[able]]
            at[able] += 1 << k
        return at

    def reach_left(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first position from which on all later entries up to `start` are at least `least`."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            able = np.flatnonzero(at >= 1 << k)
            able = able[self.levels[k][at[able] - (1 << k) + 1] >= least[able]]
            at[able] -= 1 << k
        return at


def _path_digests(keys: np.ndarray) -> list[bytes]:
    """One digest per prefix of a sequence of keys, the empty one first."""
    running = hashlib.blake2b(digest_size=16)
    digests = [running.digest()]
    for key in keys:
        running.update(key.tobytes())
        digests.append(running.digest())
    return digests


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _batch_nodes(conv_id: np.ndarray, offsets: np.ndarray, keys: np.ndarray, words: np.ndarray, before: np.ndarray | None) -> pa.RecordBatch:
    """The nodes of one batch of sorted conversations; `before` holds the keys of the row ahead of it.

    `keys` and `words` hold the turns of all rows, row i's from offsets[i] on. Nodes that may
    have members elsewhere carry their path and are partial.
    """
    n, lengths = len(conv_id), np.diff(offsets)
    row = np.repeat(np.arange(n), lengths)
    depth = np.arange(len(row)) - offsets[row] + 1

    # Turns shared with the row before.
    earlier_length = np.concatenate([[-1 if before is None else len(before)], lengths[:-1]])
    earlier = np.concatenate([keys[:0] if before is None else before, keys])
    earlier_start = np.concatenate([[0], offsets[:-2] + (0 if before is None else len(before))]).astype(np.int64)
    comparable = depth <= earlier_length[row]
    same = np.zeros(len(row), dtype=bool)
    same[comparable] = (keys[comparable] == earlier[(earlier_start[row] + depth - 1)[comparable]]).all(axis=1)
    shared = lengths.copy()
    np.minimum.at(shared, row[~same], depth[~same] - 1)

    # Every prefix of every row searches both ends of its interval; its first row stands for it.
    table = _RangeMinimum(shared)
    left, right = table.reach_left(row, depth), table.reach_right(row, depth)
    first = offsets[left] + depth - 1
    is_node = left == row
    number = np.cumsum(is_node)  # the root has number 0
    at = np.flatnonzero(is_node)
    node_row, node_depth, last_row = np.append(0, row[at]), np.append(0, depth[at]), np.append(n - 1, right[at])
    parent = np.append(0, np.where(depth[at] > 1, number[first[at - 1]], 0))
    goes_on = (node_row == 0) & (shared[0] >= node_depth) & (before is not None)

    spoken = _running(words)
    total = spoken[offsets[1:]] - spoken[offsets[:-1]]
    fresh = spoken[offsets[1:]] - spoken[offsets[:-1] + shared]
    all_words, fresh_words, extends = _running(total), _running(fresh), _running(shared == earlier_length)
    above = spoken[offsets[node_row] + np.maximum(node_depth - 1, 0)] - spoken[offsets[node_row]]
    later = np.where(goes_on, node_row, node_row + 1)
    n_convs = last_row - node_row + 1
    own_first = np.where(goes_on, 0, total[node_row] - above)
    distinct = own_first + fresh_words[last_row + 1] - fresh_words[later]
    saved = all_words[last_row + 1] - all_words[node_row] - n_convs * above - distinct
    leaves = n_convs - (extends[last_row + 1] - extends[later])
    children = np.bincount(parent[1:][~goes_on[1:]], minlength=len(parent))
    smallest = _RangeMinimum(conv_id).of(node_row, last_row)

    # The conversations that end at a node are the first ones of its interval.
    ends: list[str | None] = [None] * len(parent)
    first_end = np.zeros(len(parent), dtype=np.int64)
    repeats = (shared == lengths) & (shared == earlier_length)
    starts = np.flatnonzero(~repeats | (np.arange(n) == 0))
    for start, stop in zip(starts, np.append(starts[1:], n)):
        node = number[offsets[start + 1] - 1] if lengths[start] else 0
        ends[node] = ",".join(map(str, conv_id[start:stop]))
        first_end[node] = conv_id[start]

    is_open = goes_on | (last_row == n - 1)
    is_open[0] = True
    paths: list[bytes | None] = [None] * len(parent)
    for at in (0, n - 1):
        digests = _path_digests(keys[offsets[at] : offsets[at + 1]])
        prefixes = number[first[offsets[at] : offsets[at + 1]]]
        for node, digest in zip(np.append(0, prefixes), digests):
            if is_open[node]:
                paths[node] = digest
    for node in np.flatnonzero(~is_open):
        ends[node] = hashlib.sha256((ends[node] or "").encode()).hexdigest()
    has_parent = node_depth > 0
    return pa.RecordBatch.from_pydict(
        {
            "path": paths,
            "depth": node_depth,
            "conv_id": smallest,
            "parent_path": [paths[p] if known else None for p, known in zip(parent, has_parent)],
            "parent_conv_id": pa.array(smallest[parent], mask=is_open[parent] | ~has_parent),
            "n_convs": n_convs,
            "n_children": children,
            "n_leaves": leaves,
            "saved_tokens": saved,
            "first_end": first_end,
            "ends": ends,
        },
        schema=_NODE,
    )


def _keys(turns: pa.Array) -> np.ndarray:
    return np.column_stack([turns.field("key1").to_numpy(zero_copy_only=False), turns.field("key2").to_numpy(zero_copy_only=False)]).astype(np.int64)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        turns, ahead = batch.column("turns"), batch.column("before")[0]
        if ahead.is_valid:
            before = _keys(ahead.values)
        flat, offsets = turns.flatten(), turns.offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        keys = _keys(flat)
        yield _batch_nodes(batch.column("conv_id").to_numpy(), offsets, keys, flat.field("words").to_numpy(zero_copy_only=False).astype(np.int64), before)
        before = keys[offsets[-2] :]


def _digest_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest per path over its lists of ids, which come in order."""
    path, running = None, None
    for batch in batches:
        for next_path, ends in zip(batch["path"], batch["ends"]):
            if next_path == path:
                running.update(b",")
            else:
                if path is not None:
                    yield pd.DataFrame({"path": [path], "ends_sha256": [running.hexdigest()]})
                path, running = next_path, hashlib.sha256()
            running.update(ends.encode())
    if path is not None:
        yield pd.DataFrame({"path": [path], "ends_sha256": [running.hexdigest()]})


def _sorted_conversations(sequences: DataFrame) -> DataFrame:
    """Conversations sorted over range partitions; the first row of each partition also has the turns of the row before it."""
    partitions = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        sequences.repartitionByRange(partitions, "turns", "conv_id")
        .sortWithinPartitions("turns", "conv_id")
        .withColumn("part", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id())
    )
    # One row per partition from here on.
    edges = ranged.groupBy("part").agg(F.min("place").alias("head"), F.max("place").alias("place"))
    lasts = ranged.join(F.broadcast(edges.select("place", "head", "part")), ["part", "place"]).select("part", "head", "turns")
    before = lasts.select(F.col("head").alias("place"), F.lag("turns").over(Window.orderBy("part")).alias("before"))
    return ranged.join(F.broadcast(before), "place", "left").select("conv_id", "turns", "before")


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per node of the trie of conversations (conv_id, turns), as `turn_keys` gives them.

    conv_id is the node's smallest member and parent_conv_id that of its parent (null for the
    root, which has depth 0). n_convs counts members, n_children the nodes one turn longer,
    n_leaves the childless nodes in the subtree, itself included. saved_tokens adds up, over
    the subtree, the words of a node's last turn times its members but one: the words that
    need not be processed again when prefixes are shared. ends_sha256 is the SHA-256 of the
    ascending, comma-joined conv_ids of the conversations that end at the node.

    Conversations without turns are members of the root alone. Rows without conv_id are left
    out, and a repeated conv_id counts as often as it comes. An empty table has no nodes.
    """
    known = sequences.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("turns", F.array().cast(_TURN)).alias("turns"))
    columns = ", ".join(f"{name} {kind}" for name, kind in zip(_NODE.names, "binary long long binary long long long long long long string".split()))
    found = materialize(_sorted_conversations(known).mapInArrow(_nodes, columns))
    result = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")

    whole = found.where("path is null").withColumnRenamed("ends", "ends_sha256")
    partial = found.where("path is not null")
    ends = partial.where("ends is not null").select("path", "first_end", "ends").repartition("path").sortWithinPartitions("path", "first_end")
    merged = (
        partial.groupBy("path")
        .agg(
            F.first("depth").alias("depth"),
            F.min("conv_id").alias("conv_id"),
            F.max("parent_path").alias("parent_path"),
            F.max("parent_conv_id").alias("parent_conv_id"),
            *[F.sum(name).alias(name) for name in _SUMS],
        )
        .join(ends.mapInPandas(_digest_ends, "path binary, ends_sha256 string"), "path", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    )
    merged = materialize(merged)
    nodes = whole.select("parent_path", *result).unionByName(merged.select("parent_path", *result))
    parents = merged.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("smallest"))
    below_partial = nodes.where("parent_path is not null").join(parents, "parent_path").withColumn("parent_conv_id", F.col("smallest"))
    return nodes.where("parent_path is null").select(*result).unionByName(below_partial.select(*result))
