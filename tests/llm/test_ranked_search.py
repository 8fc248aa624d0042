import math
import random
import re
from collections import Counter

import pytest

from iolens.llm import ranked_search as R

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def plain_search(docs, items, top):
    """Score every document for every item, one by one."""
    counted = [(doc_id, plain_terms(text)) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(plain_terms(text))
    rows = []
    for item_id, terms in wanted.items():
        scored = []
        for doc_id, counts in counted:
            m = 50 + 50 * counts.total() * n_docs // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in terms if counts[t]
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, rank, None if lost else doc_id, -score) for rank, (score, lost, doc_id) in enumerate(sorted(scored)[:top], start=1)]
    return rows


def search(spark, docs, items, top):
    found = R.ranked_search(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as item_id", "1 as score").repartition(3),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "7 as doc_id"),
        top,
    )
    return [tuple(r) for r in found.collect()]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(R, "_DOCUMENTS_PER_TILE", 16)
    monkeypatch.setattr(R, "_TERMS_PER_TILE", 3)
    monkeypatch.setattr(R, "_PIECE_BYTES", 10)


def test_ranking_equals_scoring_one_by_one(spark, small_tiles):
    draw = random.Random(5)
    vocabulary = ["Red", "red", "ÄRA", "ära", "b2", "x", "naïve", "straße", "日本", "the", "the", "the"]
    text = lambda most: draw.choice([" ", "-", "\n", "_"]).join(draw.choices(vocabulary, k=draw.randint(0, most)))
    # Few distinct words and repeated documents give many equal scores.
    docs = [(i, text(12)) for i in range(300)] + [(i, "red x") for i in range(300, 340)] + [(3, "red x"), (None, "red x"), (None, None), (999, "the " * 5000)]
    items = [(i, text(6)) for i in range(8)] + [(1, "b2 x"), (None, "red"), (50, None), (51, "unseen")]
    assert in_order(search(spark, docs, items, 10)) == in_order(plain_search(docs, items, 10))


def test_blocks_of_items_give_the_same_ranking(spark, monkeypatch):
    docs, items = [(i, f"w{i % 7} w{i % 3}") for i in range(40)], [(i, f"w{i}") for i in range(9)]
    monkeypatch.setattr(R, "ITEMS_PER_BLOCK", 4)
    assert in_order(search(spark, docs, items, 5)) == in_order(plain_search(docs, items, 5))


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a")], 5) == []
    assert search(spark, [(1, "a")], [], 5) == []
    assert search(spark, [(1, None), (2, "")], [(1, "a")], 5) == []
