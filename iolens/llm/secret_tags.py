"""Secrets in documents: fixed patterns, and a conditional random field for what they miss.

The patterns find assignments to password-like names, cloud access keys and long
hexadecimal strings. What they find in a sample of texts also trains a linear-chain
conditional random field that tags every token as begin, inside or outside of a secret.
It sees a token's shape, the words around it and how much of the file is digits, and so
also finds secrets written in other ways. The best tags come from the Viterbi algorithm.

Most lines can't hold a secret: if no token's gain from leaving `outside` is above zero,
even with the best transitions, all-outside is the best path and needs no search.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kind -> pattern and the group that holds the secret. Matches are the longest ones from the left.
PATTERNS = {
    "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = [*PATTERNS, "tagged"]
TRAINING_TEXTS = 12_000
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
_TOKEN = re.compile(r"\n|[\w+/-]+|[^\w\s+/-]+")
_PLACES = 1 << 14
_WINDOW = 32
_NEVER = -1e4
_LEAST_STRETCHES = 3
_CACHED_TOKENS = 300_000


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, end, kind, start of the secret itself) of every match, by start and kind."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind == "assign" and ":" not in text and "=" not in text:
            continue
        found += [(m.start(), m.end(), kind, m.start(group)) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


@functools.cache
def _place(kind: str, value: object) -> int:
    return xxhash.xxh3_64_intdigest(f"{kind} {value}".encode("utf-8", "surrogatepass")) % _PLACES


def _shape(token: str) -> tuple[int, int, int, int]:
    """Size class, kinds of signs, tenths of digits and changes between digits and other signs."""
    kinds = (token != token.upper()) + 2 * (token != token.lower()) + 4 * token.isascii()
    size = min(len(token).bit_length(), 7)
    if token.isalpha():
        return size, kinds, -1, 0
    digits = sum(map(str.isdigit, token))
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:])) if digits else 0
    return size, kinds, 10 * digits // len(token) if digits else -1, min(turns, 6)


def _places(shape: tuple[int, int, int, int], word: str | None) -> list[int]:
    """Weight places: three for a token itself, then as the token before, two before and after another one.

    word is the lower-cased token if it is a known one; others are described by their shape.
    """
    size, kinds, tenths, turns = shape
    word = word or f"#{size} {kinds} {tenths >= 0}"
    own = [_place("kinds", (size, kinds, tenths >= 0)), _place("digits", (size, tenths, turns)), _place("own", word)]
    return own + [_place("before", word), _place("two before", word), _place("after", word)]


def _file_place(digit_share: float) -> int:
    """The file's own feature: tenths of its tokens that hold a digit."""
    return _place("file", int(10 * digit_share))


def training_lines(text: str) -> Iterator[tuple[list[str], list[int], float]]:
    """Stretches of tokens with tags and the text's digit share: all with secrets, and the first other one."""
    spans = [(secret, end) for _, end, _, secret in pattern_spans(text)]
    tokens = _TOKEN.findall(text)
    tags = np.zeros(len(tokens), dtype=np.int64)
    if spans:
        places = np.array([m.span() for m in _TOKEN.finditer(text)])
        for start, end in spans:
            inside = np.flatnonzero((places[:, 0] < end) & (places[:, 1] > start))
            tags[inside] = INSIDE
            tags[inside[:1]] = BEGIN
    share = sum(_shape(t)[2] >= 0 for t in tokens) / max(1, len(tokens))
    plain = False
    for at in range(0, len(tokens), _WINDOW):
        own = tags[at : at + _WINDOW]
        if own.any() or not plain:
            plain |= not own.any()
            yield tokens[at : at + _WINDOW], own.tolist(), share


def _context(tokens: list[str], known: frozenset[str], share: float) -> np.ndarray:
    """Per token: its own places, those of its neighbours that describe it, and the file's (tokens x 7)."""
    p = np.array([_places(_shape(t), t.lower() if t.lower() in known else None) for t in tokens])
    out = np.full((len(p), 7), _place("edge", ""))
    out[:, :3] = p[:, :3]
    out[1:, 3], out[2:, 4], out[:-1, 5] = p[:-1, 3], p[:-2, 4], p[1:, 5]
    out[:, 6] = _file_place(share)
    return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit_tagger(lines: list[tuple[np.ndarray, list[int]]], steps: int = 60, rate: float = 0.1, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Emission weights (places x 3) and transition weights (3 x 3) of greatest likelihood, by forward-backward."""
    n, longest = len(lines), max(len(tags) for _, tags in lines)
    places, tags, held = np.zeros((n, longest, 7), dtype=np.int64), np.zeros((n, longest), dtype=np.int64), np.zeros((n, longest), dtype=bool)
    for i, (own, tag) in enumerate(lines):
        places[i, : len(tag)], tags[i, : len(tag)], held[i, : len(tag)] = own, tag, True
    weights, moves = np.zeros((_PLACES, 3)), np.zeros((3, 3))
    banned = np.zeros((3, 3))
    banned[OUTSIDE, INSIDE] = _NEVER
    start = np.array([0, 0, _NEVER])
    truth = np.eye(3)[tags] * held[:, :, None]
    true_moves = np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:])
    flat = places[held]
    memory = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(moves), np.zeros_like(moves)]
    for step in range(1, steps + 1):
        scores = weights[places].sum(axis=2) * held[:, :, None]
        pair = moves + banned
        forward, backward = np.zeros((n, longest, 3)), np.zeros((n, longest, 3))
        forward[:, 0] = scores[:, 0] + start
        for t in range(1, longest):
            onward = _log_sum(forward[:, t - 1, :, None] + pair, 1) + scores[:, t]
            forward[:, t] = np.where(held[:, t, None], onward, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            back = _log_sum(pair + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(held[:, t + 1, None], back, 0)
        total = _log_sum(forward[:, -1], 1)
        chance = np.exp(forward + backward - total[:, None, None]) * held[:, :, None]
        both = forward[:, :-1, :, None] + pair + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
        seen = np.exp(np.minimum(both, 0)) * held[:, 1:, None, None]
        miss = ((chance - truth) / n)[held]
        slope = np.stack([np.bincount(flat.ravel(), np.repeat(miss[:, y], 7), _PLACES) for y in range(3)], axis=1) + decay / n * weights
        for w, g, m, v in ((weights, slope, memory[0], memory[1]), (moves, (seen.sum(axis=(0, 1)) - true_moves) / n, memory[2], memory[3])):
            m += 0.1 * (g - m)
            v += 0.01 * (g**2 - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return weights, moves + banned


def best_path(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """The best tags of one line by the Viterbi algorithm (scores: tokens x 3)."""
    reach, came = scores[0] + np.array([0, 0, _NEVER]), []
    for own in scores[1:]:
        options = reach[:, None] + moves
        came.append(options.argmax(axis=0))
        reach = options.max(axis=0) + own
    path = [int(reach.argmax())]
    for step in reversed(came):
        path.append(int(step[path[-1]]))
    return path[::-1]


@dataclass
class SecretTagger:
    """Emission and transition weights of the trained field."""

    weights: np.ndarray
    moves: np.ndarray
    known: frozenset[str]

    def finder(self) -> Callable[[str], list[tuple[int, int]]]:
        """A function from text to the spans that the field tags as secrets."""
        weights = self.weights
        edge = weights[_place("edge", "")]
        freedom = 2 * max(0.0, float((self.moves - self.moves[OUTSIDE, OUTSIDE]).max()))
        parts: dict[tuple, int] = {}
        table: list[np.ndarray] = []

        class Rows(dict):
            """Token -> its row in table, which holds the token's share in its own and its neighbours' scores."""

            def __missing__(rows, token: str) -> int:
                word, shape = token.lower(), _shape(token)
                key = shape, word if word in self.known else None
                if key not in parts:
                    parts[key] = len(table)
                    places = _places(*key)
                    table.append(np.concatenate([weights[places[:3]].sum(axis=0), *weights[places[3:]], [shape[2] >= 0]]))
                if len(rows) >= _CACHED_TOKENS:
                    rows.clear()
                rows[token] = parts[key]
                return parts[key]

        rows, packed = Rows(), np.zeros((0, 13))

        def find(text: str) -> list[tuple[int, int]]:
            nonlocal packed
            tokens = _TOKEN.findall(text)
            if not tokens:
                return []
            at = np.fromiter(map(rows.__getitem__, tokens), dtype=np.int64, count=len(tokens))
            if len(table) > len(packed):
                packed = np.array(table)
            return decode(text, tokens, packed[at])

        def decode(text: str, tokens: list[str], own: np.ndarray) -> list[tuple[int, int]]:
            scores = own[:, :3] + weights[_file_place(own[:, 12].mean())]
            scores[1:] += own[:-1, 3:6]
            scores[:1] += edge
            scores[2:] += own[:-2, 6:9]
            scores[:2] += edge
            scores[:-1] += own[1:, 9:12]
            scores[-1:] += edge
            hot = np.flatnonzero(scores[:, 1:].max(axis=1) - scores[:, OUTSIDE] + freedom > 0)
            if not len(hot):
                return []
            matches, spans = list(_TOKEN.finditer(text)), []
            ends = np.array([-1, *(i for i, t in enumerate(tokens) if t == "\n"), len(tokens)])
            for line in np.unique(np.searchsorted(ends, hot, side="left")):
                low, high = ends[line - 1] + 1, ends[line]
                if low >= high:
                    continue
                for i, tag in enumerate(best_path(scores[low:high], self.moves), start=low):
                    if tag == BEGIN:
                        spans.append((matches[i].start(), matches[i].end()))
                    elif tag == INSIDE:
                        spans[-1] = (spans[-1][0], matches[i].end())
            return spans

        return find


def train_secret_tagger(docs: DataFrame, most: int = TRAINING_TEXTS) -> SecretTagger | None:
    """Fit on what the patterns find in about `most` texts of docs (doc_id, text); None if they find nothing there."""

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(d, *line) for d, text in zip(batch["doc_id"], batch["text"]) for line in training_lines(text or "")]
            yield pd.DataFrame(rows, columns=["doc_id", "tokens", "tags", "share"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    share = min(1.0, most / max(1, texts.count()))
    drawn = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    found = drawn.mapInPandas(lines, "doc_id long, tokens array<string>, tags array<int>, share double").withColumn("secret", F.array_max("tags") > 0)
    # One plain stretch in ten is enough to learn what ordinary text looks like.
    found = found.where(F.col("secret") | (F.pmod(F.xxhash64("doc_id", F.lit("plain")), F.lit(10)) == 0)).toPandas()
    if found.empty or not found["secret"].any():
        return None
    found = found.sort_values("doc_id", kind="stable")
    counts = Counter(word for tokens in found["tokens"] for word in {t.lower() for t in tokens})
    known = frozenset(word for word, n in counts.items() if n >= _LEAST_STRETCHES)
    return SecretTagger(*fit_tagger([(_context(list(w), known, s), list(t)) for w, t, s in zip(found["tokens"], found["tags"], found["share"])]), known)


def find_secrets(docs: DataFrame, tagger: SecretTagger | None) -> DataFrame:
    """docs (doc_id, text) with spans, one row each: an array of (start, end, kind) in code points, end exclusive.

    Spans are ordered by start, then kind. Tagged spans that overlap a pattern's match are left out. A null
    or empty text has no spans. Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = shared.value.finder() if shared.value else lambda text: []
        for batch in batches:
            out = []
            for text in batch["text"]:
                fixed = [s[:3] for s in pattern_spans(text)] if text else []
                more = [(a, b, "tagged") for a, b in find(text) if not any(a < end and start < b for start, end, _ in fixed)] if text else []
                found = sorted(fixed + more, key=lambda s: (s[0], KINDS.index(s[2])))
                out.append([{"start": a, "end": b, "kind": kind} for a, b, kind in found])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": out})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInPandas(spans, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")
