"""Word shingles as sorted arrays of 64-bit hashes, computed batch-wise inside tasks.

Words are runs of anything but ASCII white space, with A-Z in lower case. A text's
shingles are its runs of `width` words; a text with fewer words counts as one
shingle, and a text without words (or a null text) has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

WIDTH = 5
_CACHED_WORDS = 100_000
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
    dtype=np.uint64,
)


class WordHashes(dict):
    """Word -> 64-bit hash; remembers a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = value
        return value


_hashes = WordHashes()


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8 bytes."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    found = words(text)
    return np.fromiter(map(_hashes.__getitem__, found), dtype=np.uint64, count=len(found))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser (uint64 in, uint64 out)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_hashes(hashes: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """One hash per run of `width` words, in text order; a shorter text gives a single hash."""
    n = len(hashes)
    if n == 0:
        return hashes
    span = min(width, n)
    total = np.full(n - span + 1, np.uint64(span), dtype=np.uint64)
    for i in range(span):
        # The multiplier makes the sum depend on word order.
        total = total * _MULTIPLIERS[4] + mix(hashes[i : n - span + 1 + i] * _MULTIPLIERS[i % 4])
    return mix(total)


# Texts are hashed together in runs of up to this many bytes and texts, which fit a core's cache.
_RUN_BYTES = 1 << 16
_RUN_TEXTS = 256

_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
# A number for every byte; A-Z have those of a-z.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIERS[0])
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BASE = 0xD1342543DE82EF95


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0, base ** 1 and so on, modulo 2 ** 64."""
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP, _DOWN = _powers(_BASE, _RUN_BYTES), _powers(pow(_BASE, -1, 1 << 64), _RUN_BYTES)


def _hashed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 bytes start, and one hash per word.

    A word's hash is a polynomial of its bytes. Running sums over all bytes give those of all
    words at once: the sum up to a word's end less that up to its start, moved to power 0.
    """
    starts, hashes, at = [], [], 0
    while at < len(data):
        end, size = len(data), _RUN_BYTES
        while at + size < len(data):  # long texts are cut after white space
            spaces = np.flatnonzero(_SPACE[data[at : at + size]])
            if len(spaces):
                end = at + spaces[-1] + 1
                break
            size *= 2
        piece = data[at:end]
        up, down = (_UP, _DOWN) if len(piece) <= _RUN_BYTES else (_powers(_BASE, len(piece)), _powers(pow(_BASE, -1, 1 << 64), len(piece)))
        edges = np.flatnonzero(np.diff(~_SPACE[piece], prepend=False, append=False))
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[piece] * up[: len(piece)], out=sums[1:])
        first, last = edges[::2], edges[1::2]
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        at = end
    return np.concatenate(starts or [np.zeros(0, np.int64)]), np.concatenate(hashes or [np.zeros(0, np.uint64)])


def runs(texts: Iterable) -> Iterator[list]:
    """Texts as UTF-8 buffers, in lists that are worth hashing together."""
    run, size = [], 0
    for text in texts:
        if run and (size + len(text) > _RUN_BYTES or len(run) == _RUN_TEXTS):
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield run


def shingle_sets(texts: list, width: int = WIDTH) -> list[np.ndarray]:
    """The distinct shingles of every text (UTF-8 buffers), sorted."""
    starts, hashes = _hashed_words(np.frombuffer(b" ".join(texts), dtype=np.uint8))
    ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    # Also holds shingles that reach into the next text; no text takes these.
    shingles = shingle_hashes(hashes, width)
    sets, start = [], 0
    for end in ends:
        own = np.sort(shingles[start : end - width + 1] if end - start >= width else shingle_hashes(hashes[start:end], width))
        sets.append(own[np.diff(own, prepend=~own[:1]) != 0])
        start = end
    return sets


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))
