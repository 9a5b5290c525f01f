"""Histogram gradient-boosted trees for two classes, in numpy.

Features are put into a few dozen bins, each level of a tree is grown from
one histogram of gradients, and the trees are kept as flat arrays so that a
whole batch of rows walks down them together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees; node k of a level has the children 2k+1 and 2k+2."""

    features: np.ndarray  # (trees, inner nodes)
    limits: np.ndarray  # (trees, inner nodes): greater values go right
    leaves: np.ndarray  # (trees, leaves)
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row of features."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        depth = self.leaves.shape[1].bit_length() - 1
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
    rate: float = 0.15, penalty: float = 1.0, smallest: int = 10,
) -> BoostedTrees:
    """Grow trees on the logistic loss; with one class or no rows, a constant."""
    inner = 2**depth - 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = BoostedTrees(
        np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
        float(np.log(share / (1 - share))),
    )
    if not len(labels) or labels.min() == labels.max():
        return model
    width = rows.shape[1]
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(e, x, side="left") for e, x in zip(edges, rows.T)], axis=1)
    cells = binned + bins * np.arange(width)
    total = np.full(len(labels), model.base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            count, first = 2**level, 2**level - 1
            at = (cells + (node - first)[:, None] * width * bins).ravel()
            shape = (count, width, bins)
            g, h, n = (
                np.bincount(at, None if x is None else np.repeat(x, width), count * width * bins).reshape(shape).cumsum(axis=2)
                for x in (gradient, weight, None)
            )
            all_g, all_h, all_n = g[:, :, -1:], h[:, :, -1:], n[:, :, -1:]
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            gain[(n < smallest) | (all_n - n < smallest)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in range(count):
                feature, cut = divmod(int(best[k]), bins)
                if gain[k, feature, cut] > 1e-9 and cut < len(edges[feature]):
                    model.features[t, first + k], model.limits[t, first + k] = feature, edges[feature][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), model.features[t, node]] > model.limits[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
        model.leaves[t] = rate * g / (h + penalty)
        total += model.leaves[t, leaf]
    return model
