"""Fast similarity sketching of sets of 64-bit hashes.

Every element is placed into one of `size` bins by a fresh hash in each round, and
a bin keeps the smallest (round, value) it has seen. After `size` such rounds,
round `size + b` sends every element to bin b, so every bin of a non-empty set
fills. Large sets fill all bins in the first round or two; the share of equal bins
of two sketches estimates the Jaccard similarity of the sets with the
concentration of `size` independent samples.
"""

from __future__ import annotations

import numpy as np

from iolens.llm.shingles import mix

SIZE = 128
_VALUE_BITS = np.uint64(48)
_PLACED_AT_ONCE = 1 << 13
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketches(elements: np.ndarray, counts: np.ndarray, size: int = SIZE) -> np.ndarray:
    """One row of bins per set: uint64 values comparable between sketches.

    elements holds the sets one after another, counts their sizes; none is empty.
    """
    bins = np.full(len(counts) * size, _EMPTY, dtype=np.uint64)
    first_bin = np.repeat(np.arange(len(counts)) * size, counts)

    def placed_in(rounds: range) -> tuple[np.ndarray, np.ndarray]:
        """Fresh hashes of all elements for each of the rounds, and what a bin remembers of them."""
        number = np.array(rounds, dtype=np.uint64)[:, None]
        placed = mix(elements + (number + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        return placed, (number << _VALUE_BITS) | (placed >> np.uint64(16))

    done = 0
    while done < size and len(elements):
        # The few sets that need many rounds take them together.
        rounds = range(done, min(size, done + max(1, _PLACED_AT_ONCE // len(elements))))
        placed, values = placed_in(rounds)
        into = ((placed & np.uint64(0xFFFF)) * np.uint64(size) >> np.uint64(16)).astype(np.intp)
        np.minimum.at(bins, (first_bin + into).ravel(), values.ravel())
        left = (bins.reshape(-1, size) == _EMPTY).any(axis=1)[first_bin // size]
        elements, first_bin = elements[left], first_bin[left]
        done = rounds.stop
    for at in range(size):
        left = bins[first_bin + at] == _EMPTY
        if left.any():
            np.minimum.at(bins, first_bin[left] + at, placed_in(range(size + at, size + at + 1))[1][0, left])
    return bins.reshape(-1, size)


def band_keys(bins: np.ndarray, rows: int) -> np.ndarray:
    """Per sketch one 64-bit key per band of `rows` neighbouring bins; the band's number is part of the key."""
    grid = bins.reshape(len(bins), -1, rows)
    key = np.arange(1, grid.shape[1] + 1, dtype=np.uint64)
    for i in range(rows):
        key = mix(key * np.uint64(0xC2B2AE3D27D4EB4F) + grid[:, :, i])
    return key
