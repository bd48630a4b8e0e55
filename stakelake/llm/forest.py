"""A small random forest for two classes, fitted on a bounded sample and applied inside tasks."""

from __future__ import annotations

import numpy as np


class RandomForest:
    """Trees grown on bootstrap samples; each split is the best of a few random features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees=60, depth=10, least=3, seed=0):
        self.rng, self.depth, self.least = np.random.default_rng(seed), depth, least
        self.tried = max(1, round(x.shape[1] ** 0.5))
        self.trees = []
        for _ in range(trees):
            rows = self.rng.integers(0, len(y), len(y))
            nodes: list[list[float]] = []  # feature, threshold, left, right, share of class 1
            self._grow(nodes, x[rows], y[rows].astype(float), 0)
            self.trees.append(np.array(nodes))
        del self.rng

    def _grow(self, nodes: list, x: np.ndarray, y: np.ndarray, level: int) -> int:
        at = len(nodes)
        nodes.append([-1, 0, at, at, y.mean()])
        if level == self.depth or len(y) < 2 * self.least or y.min() == y.max():
            return at
        best = (np.inf, 0, 0.0)
        sizes = np.arange(1, len(y))
        for feature in self.rng.choice(x.shape[1], self.tried, replace=False):
            order = np.argsort(x[:, feature], kind="stable")
            values, ones = x[order, feature], np.cumsum(y[order])
            left, right = ones[:-1], ones[-1] - ones[:-1]
            gini = left * (1 - left / sizes) + right * (1 - right / (len(y) - sizes))
            usable = (values[1:] > values[:-1]) & (sizes >= self.least) & (len(y) - sizes >= self.least)
            if usable.any():
                k = int(np.argmin(np.where(usable, gini, np.inf)))
                best = min(best, (gini[k], int(feature), (values[k] + values[k + 1]) / 2))
        if best[0] == np.inf:
            return at
        low = x[:, best[1]] <= best[2]
        nodes[at][:2] = best[1:]
        nodes[at][2] = self._grow(nodes, x[low], y[low], level + 1)
        nodes[at][3] = self._grow(nodes, x[~low], y[~low], level + 1)
        return at

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Mean share of class 1 in the leaves that each row reaches."""
        total = np.zeros(len(x))
        each = np.arange(len(x))
        for nodes in self.trees:
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                feature = nodes[at, 0].astype(np.int64)
                low = x[each, np.maximum(feature, 0)] <= nodes[at, 1]
                at = np.where(low, nodes[at, 2], nodes[at, 3]).astype(np.int64)
            total += nodes[at, 4]
        return total / len(self.trees)
