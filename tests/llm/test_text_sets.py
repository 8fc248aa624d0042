"""Operators with exact answers, against plain versions on small made-up texts."""

import math
import random
import sys
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from iolens.llm import neardup
from iolens.llm.decontamination import benchmark_leaks
from iolens.llm.fingerprints import GRAM, WINDOW, digest, hashes, positions, with_fingerprint
from iolens.llm.neardup import _signatures, near_duplicates
from iolens.llm.packing import pack, token_pieces
from iolens.llm.shingles import runs, shingle_sets
from iolens.llm.site_lines import drop_site_lines
from iolens.llm.tokens import token_ids, vocabulary_path

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one two"), (904, "ONE two"), (905, "é one two"), (905, "é one two"), (None, "one two")]


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def copies():
    """Originals with copies edited more and more, a third of them of one text."""
    rng, rows = random.Random(1), []
    bases = [words(rng, rng.randint(3, 120)) for _ in range(40)]
    for i in range(300):
        own = list(bases[0] if i % 3 == 0 else rng.choice(bases))
        for _ in range(rng.choice((0, 0, 1, 2, 3, 6))):
            own[rng.randrange(len(own))] = rng.choice(("x", "y", "z"))
        rows.append((i, " ".join(own)))
    return rows + ODD


def shingles(text):
    own = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_near_duplicates_equal_all_pairs(spark, copies):
    sets = [(i, shingles(t)) for i, t in copies if i is not None]
    low = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and low[j] > low[i]:
                    low[j], changed = low[i], True
    docs = spark.createDataFrame([(i, t, "other") for i, t in copies], "doc_id long, text string, kept string")
    got = near_duplicates(docs).collect()
    assert len(got) == len(copies)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == low
    assert all(r.n_shingles == len(shingles(dict(copies)[r.doc_id])) for r in got if r.doc_id is not None)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_choose_the_rightmost_minimum(spark, copies):
    rows = with_fingerprint(spark.createDataFrame(copies, "doc_id long, text string")).select(
        "text", hashes("fingerprint").alias("hashes"), positions("fingerprint").alias("at"), digest("fingerprint").alias("digest")
    ).collect()
    assert len(rows) == len(copies)
    for row in rows:
        runs = max(1, len((row.text or "").split()) - GRAM + 1)
        gaps = np.diff([-1, *row.at, runs])
        assert row.at == sorted(set(row.at)) and gaps.max() <= WINDOW
    long = [r for r in rows if r.text and len(r.text.split()) >= 40]
    for a, b in zip(long, long[1:]):
        runs = lambda t: {tuple(t.split()[i : i + GRAM + WINDOW - 1]) for i in range(len(t.split()) - GRAM - WINDOW + 2)}
        assert not runs(a.text) & runs(b.text) or set(a.hashes) & set(b.hashes)
    assert len({(r.text or "", r.digest) for r in rows}) == len({r.text or "" for r in rows})


def test_leaks_equal_sliding_comparison(spark):
    rng = random.Random(2)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate((3, 8, 14, 20, 40, 40))] + [(7, None), (8, "")]
    rows = []
    for i in range(80):
        passage = items[i % 6][1].split()
        if i % 4 == 1:
            passage[0] = "changed"
        text = words(rng, 30) + (passage if i % 2 else []) + words(rng, 30)
        rows.append((i, " ".join(text).upper()))
    counts = lambda own: {s: [tuple(own[j : j + min(5, len(own))]) for j in range(max(1, len(own) - 4))].count(s) for s in {tuple(own[j : j + min(5, len(own))]) for j in range(max(1, len(own) - 4))}}
    expected = set()
    for d, text in rows:
        for item, passage in items:
            own, size = text.lower().split(), len((passage or "").split())
            for at in range(len(own) - size + 1) if size else ():
                a, b = counts(own[at : at + size]), counts(passage.split())
                if sum(min(a.get(s, 0), n) for s, n in b.items()) >= 0.75 * sum(max(a.get(s, 0), b.get(s, 0)) for s in a | b):
                    expected.add((d, item))
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string").withColumnRenamed("text", "t").selectExpr("doc_id", "t as text", "1 as item_id")
    got = benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected
    assert benchmark_leaks(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_packing_round_trip(spark, copies):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path())
    texts = copies + [(1000, "word é  \n\n <|endoftext|> 12's " * 700)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, offset int")
    got = pack(token_pieces(docs, capacity=256, with_ids=True), capacity=256).toPandas()
    assert (got["ids"].map(zlib.crc32) == got["ids_crc32"]).all()
    by_document = got[got.doc_id == 1000].sort_values("piece")
    ids = np.frombuffer(b"".join(by_document["ids"]), dtype="<u4").tolist()
    assert ids == tokenizer.encode(texts[-1][1], add_special_tokens=False).ids + [0]
    assert (by_document["length"].iloc[1:] == 256).all()
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id")["length"].cumsum() - placed["length"] == placed["offset"]).all()
    assert placed.groupby("sequence_id")["length"].sum().max() <= 256
    bins = []  # first-fit decreasing, the usual yardstick
    for length in sorted(got["length"], reverse=True):
        at = next((i for i, free in enumerate(bins) if free >= length), None)
        if at is None:
            bins.append(256 - length)
        else:
            bins[at] -= length
    assert math.ceil(got["length"].sum() / 256) <= got["sequence_id"].nunique() <= 1.01 * len(bins) + 1
    assert len(token_ids(None, vocabulary_path())) == 0
    assert pack(token_pieces(docs.limit(0))).count() == 0


def test_site_lines(spark):
    pages = [(i, "a", f"Menu\nown {i}\n\nend {i}", 7) for i in range(20)] + [(99, "a", "same\ntext", 7)] * 30
    pages += [(100, None, "Menu\nx", 7), (101, "a", None, 7), (102, "b", "Menu\ny", 7), (103, "a", "Menu", 7)]
    got = drop_site_lines(spark.createDataFrame(pages, "doc_id long, source string, text string, lines_dropped int")).collect()
    text = {r.doc_id: (r.text, r.lines_dropped) for r in got}
    assert len(got) == len(pages)
    assert all(text[i] == (f"own {i}\n\nend {i}", 1) for i in range(20))
    assert text[99] == ("same\ntext", 0) and text[100] == ("Menu\nx", 0) and text[101] == (None, 0)
    assert text[102] == ("Menu\ny", 0) and text[103] == ("", 1)


def test_edited_copies_of_a_page_are_no_site_lines(spark):
    rng = random.Random(5)
    page = lambda: [" ".join(words(rng, 12)) for _ in range(10)]
    copied, texts = page(), {i: ["Menu", *page()] for i in range(60)}
    for i in range(60, 90):  # a third of the pages
        own = list(copied)
        own[i % 10] += f" edited {i}"
        texts[i] = ["Menu", *own]
    docs = spark.createDataFrame([(i, "a", "\n".join(lines)) for i, lines in texts.items()], "doc_id long, source string, text string")
    got = {r.doc_id: (r.text, r.lines_dropped) for r in drop_site_lines(docs).collect()}
    assert got == {i: ("\n".join(lines[1:]), 1) for i, lines in texts.items()}


def test_leaks_in_capitals_with_accents(spark):
    item = "große wörter über élèves ñandú straße çà et là été señor müßig"
    docs = spark.createDataFrame([(1, f"ANFANG {item.upper()} ENDE"), (2, item), (3, "other words")], "doc_id long, text string")
    got = benchmark_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start, r.similarity) for r in got} == {(1, 7, 1, 1.0), (2, 7, 0, 1.0)}


def test_a_line_on_a_few_percent_of_a_large_site_is_dropped(spark):
    rng = random.Random(7)
    own = {i: " ".join(words(rng, 12)) for i in range(400)}
    docs = spark.createDataFrame([(i, "a", f"Banner\n{t}" if i < 12 else t) for i, t in own.items()], "doc_id long, source string, text string")
    assert {r.doc_id: r.text for r in drop_site_lines(docs).collect()} == own


def test_near_duplicates_among_texts_on_one_template(spark):
    rng = random.Random(6)
    template, texts = words(rng, 100), {}
    for i in range(0, 600, 2):
        own = words(rng, 18)
        texts[i] = " ".join(template + own)
        texts[i + 1] = " ".join(template + (own[:3] + words(rng, 15) if i % 200 == 0 else words(rng, 18)))
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got if not r.kept} == {1: 0, 201: 200, 401: 400}


def test_lines_of_code_are_no_site_lines(spark):
    rng = random.Random(9)
    line = lambda: " ".join(words(rng, 3))
    code = lambda: [line(), "else:", line(), line(), "return None", line()]
    pages = {i: ["Home", "Menu", *code(), *code(), "Imprint"] for i in range(80)}
    docs = spark.createDataFrame([(i, "a", "\n".join(own)) for i, own in pages.items()], "doc_id long, source string, text string")
    assert {r.doc_id: r.text.split("\n") for r in drop_site_lines(docs).collect()} == {i: own[2:-1] for i, own in pages.items()}


def test_near_duplicates_made_of_common_passages_only(spark, monkeypatch):
    # Small limits, so that buckets take several tiles.
    monkeypatch.setattr(neardup, "_SMALL", 32)
    monkeypatch.setattr(neardup, "_TILE", 32)
    rng = random.Random(11)
    passages = [words(rng, 6) for _ in range(34)]
    chosen = [set(rng.sample(range(34), 24)) for _ in range(600)]
    for i in range(0, 120, 2):
        chosen[i + 1] = chosen[i] - {rng.choice(sorted(chosen[i]))}
    texts = {i: " ".join(w for at in sorted(own) for w in passages[at]) for i, own in enumerate(chosen)}
    sets, low = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and 175 * len(a & b) >= 75 * (len(a) + len(b))]
    for _ in texts:
        for i, j in links:
            low[i] = low[j] = min(low[i], low[j])
    assert len(links) >= 60
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == low


def test_signatures_hold_one_text_at_a_time():
    # Texts made up for the test: 400 times 2,000 words.
    texts = [" ".join(f"word{(i * 31 + j) % 997}" for j in range(2000)) for i in range(400)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(400), "text_key": range(400), "text": texts})
    size = sum(map(len, texts))
    del texts
    tracemalloc.start()
    try:
        found = list(_signatures(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found[0].num_rows == 400
    assert peak < size / 2


def test_texts_hashed_together_have_their_own_shingles(monkeypatch):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "ONE", "é one two", " ".join(words(rng, 3000)), "x" * 5000 + " y", *(" ".join(words(rng, n)) for n in range(1, 60))]
    buffers = [(t or "").encode() for t in texts]
    together = shingle_sets(buffers)
    assert [len(s) for s in together] == [len(shingles(t)) for t in texts]
    assert together[3].tolist() == together[4].tolist()
    # Long texts are cut between words, which changes no shingle.
    monkeypatch.setattr("iolens.llm.shingles._RUN_BYTES", 1000)
    assert all(np.array_equal(shingle_sets([one])[0], own) for one, own in zip(buffers, together))
    assert sum(map(len, runs(buffers))) == len(buffers) and len(list(runs(buffers))) > 10


def test_signatures_take_few_calls_per_text():
    # Texts made up for the test: 2,000 times 100 words.
    texts = [" ".join(f"word{(i * 31 + j) % 997}" for j in range(100)) for i in range(2000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(2000), "text_key": range(2000), "text": texts})
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(event) if event == "call" else None)
    try:
        list(_signatures(iter([batch])))
    finally:
        sys.setprofile(None)
    assert len(calls) < 10 * len(texts)


def test_long_texts_come_to_python_in_small_batches(spark, monkeypatch):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = spark.range(0, 400, 1, 1).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 3000) AS text")
    before, sizes = spark.conf.get(key, None), spark.sparkContext.accumulator(0)

    def largest(batches):
        for batch in batches:
            sizes.add(int(batch.nbytes > 6_000_000))
            yield from _signatures(iter([batch]))

    monkeypatch.setattr(neardup, "_signatures", largest)
    assert near_duplicates(docs).where("kept").count() == 400
    assert sizes.value == 0
    assert spark.conf.get(key, None) == before
