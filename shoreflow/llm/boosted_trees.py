"""Histogram gradient-boosted trees for binary labels, stored as flat arrays.

Every tree is complete: node ``i`` of a level has children ``2i`` and
``2i + 1`` on the next, so a forest is three arrays and prediction moves all
rows through all trees with one comparison a level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Forest:
    feature: np.ndarray    # (trees, 2**depth - 1) column compared at each inner node, level by level
    threshold: np.ndarray  # same shape; rows above it go to the second child
    value: np.ndarray      # (trees, 2**depth) log-odds added by each leaf
    base: float            # log-odds before the first tree

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        trees, rows = np.arange(len(self.value)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        for level in range(int(np.log2(self.value.shape[1]))):
            at = node + (1 << level) - 1
            node = 2 * node + (x[rows, self.feature[trees, at]] > self.threshold[trees, at])
        return sigmoid(self.base + self.value[trees, node].sum(1))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1,
        bins: int = 64, smoothing: float = 5.0) -> Forest:
    """Fit a forest to rows ``x`` with labels ``y`` (0 or 1) by Newton boosting on binned features."""
    rows, columns = x.shape
    positives = float(y.sum())
    base = float(np.log((positives + 1) / (rows - positives + 1)))
    shape = (trees, (1 << depth) - 1)
    forest = Forest(np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros((trees, 1 << depth)), base)
    if not rows:
        return forest
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(columns)]
    binned = np.stack([np.searchsorted(edges[j], x[:, j]) for j in range(columns)], axis=1)
    slots = binned + np.arange(columns) * bins
    score = np.full(rows, base)
    for tree in range(trees):
        p = sigmoid(score)
        gradient, curvature = p - y, p * (1 - p)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            nodes = 1 << level
            where = (slots + (node * columns * bins)[:, None]).ravel()
            total = lambda v: np.bincount(where, np.repeat(v, columns), nodes * columns * bins).reshape(nodes, columns, bins).cumsum(2)
            g, h = total(gradient), total(curvature)
            part = lambda a, b: a * a / (b + smoothing)
            gain = part(g, h) + part(g[..., -1:] - g, h[..., -1:] - h) - part(g[..., -1:], h[..., -1:])
            best = gain.reshape(nodes, -1).argmax(1)
            split = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-6
            column, cut = best // bins, best % bins
            at = np.arange(nodes) + nodes - 1
            forest.feature[tree, at] = column
            forest.threshold[tree, at] = [edges[c][k] if s and k < len(edges[c]) else np.inf for c, k, s in zip(column, cut, split)]
            node = 2 * node + (x[np.arange(rows), column[node]] > forest.threshold[tree, at][node])
        leaves = 1 << depth
        forest.value[tree] = -rate * np.bincount(node, gradient, leaves) / (np.bincount(node, curvature, leaves) + smoothing)
        score += forest.value[tree][node]
    return forest
