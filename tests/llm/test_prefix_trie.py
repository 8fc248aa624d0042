import hashlib
import random

import pytest

from iolens.llm.prefix_trie import prefix_trie, turn_keys

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(turns: list[tuple]) -> set[tuple]:
    """The same nodes from a dictionary of all prefixes."""
    conversations = {}
    for conv, turn, role, text in turns:
        conversations.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    members = {}
    for conv, said in conversations.items():
        path = tuple((role, text) for _, role, text in sorted(said))
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append((conv, depth == len(path)))
    nodes = set()
    for path, found in members.items():
        below = {p: m for p, m in members.items() if p[: len(path)] == path}
        ends = ",".join(str(c) for c, last in sorted(found) if last)
        nodes.add(
            (
                min(found)[0],
                len(path),
                min(members[path[:-1]])[0] if path else None,
                len(found),
                sum(len(p) == len(path) + 1 for p in below),
                sum(not any(q[:-1] == p for q in below if q) for p in below),
                sum((len(m) - 1) * len(p[-1][1].split()) for p, m in below.items() if p),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return nodes


def trie(spark, turns: list[tuple]) -> list[tuple]:
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    return [tuple(r) for r in prefix_trie(turn_keys(rows)).select(*COLUMNS).collect()]


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_nodes_equal_those_of_a_plain_trie(spark, batch_rows):
    # Made-up chats of few different turns, so that prefixes, whole chats and texts repeat.
    draw = random.Random(batch_rows)
    turns = [
        (conv, None if turn == 0 and conv % 5 == 0 else turn, draw.choice(["user", "assistant", None]), draw.choice(["yes", "no thanks", "", None, "a b\tc"]))
        for conv in range(150)
        for turn in range(draw.choice([1, 1, 2, 3, 5]))
    ]
    turns += [(conv, turn, "user", "the same long chat") for conv in range(200, 260) for turn in range(6)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = trie(spark, turns)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(turns)


def test_order_of_turns_and_odd_rows(spark):
    turns = [(1, 1, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "b"), (None, 0, "user", "lost")]
    assert set(trie(spark, turns)) == plain_trie(turns[:-1])


def test_chats_without_turns_and_empty_tables(spark):
    sequences = turn_keys(spark.createDataFrame([(4, 0, "user", "x y")], "conv_id long, turn long, role string, text string"))
    silent = spark.createDataFrame([(3,), (11,)], "conv_id long").selectExpr("conv_id", "null as turns")
    nodes = {r["depth"]: r for r in prefix_trie(sequences.unionByName(silent)).collect()}
    assert nodes[0]["ends_sha256"] == hashlib.sha256(b"3,11").hexdigest()
    assert (nodes[0]["n_convs"], nodes[0]["n_leaves"], nodes[1]["parent_conv_id"]) == (3, 1, 3)
    assert prefix_trie(sequences.limit(0)).count() == 0


def test_a_very_long_chat(spark):
    turns = [(conv, turn, "user", f"turn {turn}") for conv in (1, 2) for turn in range(2000)]
    found = sorted(trie(spark, turns), key=lambda node: node[1])
    assert [node[1] for node in found] == list(range(2001))
    assert found[0][6] == 4000
