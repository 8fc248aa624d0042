"""Gradient-boosted binary trees on numpy arrays, for small tables of node features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass
class BoostedTrees:
    """Complete trees of one depth: per tree, split features and bins by level order, then leaf values."""

    edges: np.ndarray  # features x (bins - 1)
    features: np.ndarray  # trees x (2^depth - 1)
    cuts: np.ndarray
    leaves: np.ndarray  # trees x 2^depth
    bias: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of class 1 for every row."""
        binned, rows = bin_columns(x, self.edges), np.arange(len(x))
        total = np.full(len(x), self.bias)
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves):
            at = np.zeros(len(x), dtype=np.int64)
            while at.size and at[0] < len(feature):
                at = 2 * at + 1 + (binned[rows, feature[at]] > cut[at])
            total += leaf[at - len(feature)] if at.size else 0
        return total


def bin_columns(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The bin of every value; edges are sorted per column."""
    return np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.3, penalty: float = 1.0) -> BoostedTrees:
    """Fit to classes y (0 or 1) with the logistic loss, second-order leaf values and histogram splits."""
    edges = np.quantile(x, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0).T
    binned, (n, width) = bin_columns(x, edges), x.shape
    flat = binned + np.arange(width) * _BINS
    bias = float(np.log(max(y.mean(), 1e-6) / max(1 - y.mean(), 1e-6)))
    total, inner = np.full(n, bias), 2**depth - 1
    features, cuts, leaves = (np.zeros((trees, k), dtype=t) for k, t in ((inner, np.int64), (inner, np.int64), (inner + 1, float)))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = y - chance, chance * (1 - chance)
        at = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            place = ((at - first)[:, None] * (width * _BINS) + flat).ravel()
            sums = [np.bincount(place, np.repeat(v, width), count * width * _BINS).reshape(count, width, _BINS).cumsum(axis=2) for v in (slope, bend)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty)
            best = gain.reshape(count, -1).argmax(axis=1)
            features[tree, first : first + count], cuts[tree, first : first + count] = best // _BINS, best % _BINS
            at = 2 * at + 1 + (binned[np.arange(n), features[tree, at]] > cuts[tree, at])
        leaf = at - inner
        leaves[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + penalty)
        total += leaves[tree, leaf]
    return BoostedTrees(edges, features, cuts, leaves, bias)
