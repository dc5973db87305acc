"""A small gradient-boosted tree classifier in numpy, for models that fit on one machine."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier: ``trees`` trees of equal ``depth`` on binned features, logistic loss."""

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32):
        self.count, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
        margin = np.zeros(len(y))
        for _ in range(self.count):
            chance = 1 / (1 + np.exp(-margin))
            slope, curve = y - chance, chance * (1 - chance)
            node = np.zeros(len(y), dtype=np.int64)
            feature = np.zeros(2 ** self.depth - 1, dtype=np.int64)
            above = np.full(2 ** self.depth - 1, np.inf)
            for level in range(self.depth):
                first, width = 2 ** level - 1, 2 ** level
                best = np.full(width, 1e-9)
                chosen = np.full(width, self.bins)
                for f, column in enumerate(binned):
                    cell = node * self.bins + column
                    g, h = (np.bincount(cell, v, width * self.bins).reshape(width, -1).cumsum(1)
                            for v in (slope, curve))
                    left, right = g ** 2 / (h + 1), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                    gain = left + right - (g[:, -1:] ** 2 / (h[:, -1:] + 1))
                    gain[:, len(cuts[f]):] = 0
                    at = gain.argmax(1)
                    better = gain[np.arange(width), at] > best
                    best[better] = gain[np.arange(width), at][better]
                    feature[first:first + width][better] = f
                    chosen[better] = at[better]
                for k in np.flatnonzero(chosen < self.bins):
                    above[first + k] = cuts[feature[first + k]][chosen[k]]
                node = node * 2 + (binned[feature[first + node], np.arange(len(y))] > chosen[node])
            leaves = 2 ** self.depth
            value = self.rate * np.bincount(node, slope, leaves) / (np.bincount(node, curve, leaves) + 1)
            margin += value[node]
            self.trees.append((feature, above, value))
        return self

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 per row."""
        rows, out = np.arange(len(x)), np.zeros(len(x))
        for feature, above, value in self.trees:
            at = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > above[at])
            out += value[at - (2 ** self.depth - 1)]
        return out
