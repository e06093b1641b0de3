"""Gradient-boosted trees in numpy, with monotonic constraints.

Trees are complete binary trees of a fixed depth, grown on quantile bins under the logistic
loss. A finished model is three flat node arrays, which score many rows at once, one array
operation per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Trees one after another; the children of node ``i`` of a tree are ``2i+1`` and ``2i+2``."""

    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of every row (one column per feature)."""
        per_tree = (1 << self.depth + 1) - 1
        first = np.arange(0, len(self.value), per_tree)
        node = np.zeros((len(rows), len(first)), np.int64)
        line = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = node + first
            node = 2 * node + 1 + (rows[line, self.feature[at]] > self.threshold[at])
        return self.base + self.value[node + first].sum(1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(rows), -30, 30)))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, monotonic: np.ndarray, trees: int = 60, depth: int = 3,
    rate: float = 0.2, bins: int = 32, penalty: float = 1.0, least: float = 4.0,
) -> Trees:
    """Fit labels 0/1. ``monotonic`` has -1, 0 or 1 per feature: falling, free or rising.

    A split on a constrained feature is refused when its sides are in the wrong order, and
    all later values on each side are held on that side of the middle between them.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)], 1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(rows), base)
    size = (1 << depth + 1) - 1
    feature, threshold, value = (np.zeros((trees, size), kind) for kind in (np.int64, float, float))
    threshold[:] = np.inf
    for t in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        bounds = np.tile([-np.inf, np.inf], (size, 1))
        for i in range(size):
            own = node == i
            g, w = gradient[own], weight[own]
            low, high = bounds[i]
            value[t, i] = np.clip(g.sum() / (w.sum() + penalty), low, high)
            if 2 * i + 2 >= size:
                continue
            bounds[2 * i + 1] = bounds[2 * i + 2] = bounds[i]
            best = None
            for f in range(rows.shape[1]) if own.any() else ():
                count = len(cuts[f]) + 1
                left_g = np.cumsum(np.bincount(binned[own, f], g, count))[:-1]
                left_w = np.cumsum(np.bincount(binned[own, f], w, count))[:-1]
                right_g, right_w = g.sum() - left_g, w.sum() - left_w
                left, right = np.clip(left_g / (left_w + penalty), low, high), np.clip(right_g / (right_w + penalty), low, high)
                gain = left_g**2 / (left_w + penalty) + right_g**2 / (right_w + penalty) - g.sum() ** 2 / (w.sum() + penalty)
                gain[(left_w < least) | (right_w < least) | ((right - left) * monotonic[f] < 0)] = 0
                if len(gain) and gain.max() > (best[0] if best else 1e-6):
                    k = int(gain.argmax())
                    best = gain[k], f, k, (left[k] + right[k]) / 2
            if best:
                _, f, k, middle = best
                feature[t, i], threshold[t, i] = f, cuts[f][k]
                if monotonic[f]:
                    bounds[2 * i + 1, (1 + monotonic[f]) // 2] = middle
                    bounds[2 * i + 2, (1 - monotonic[f]) // 2] = middle
                node[own] = 2 * i + 1 + (binned[own, f] > k)
            else:
                node[own] = 2 * i + 1
        value[t] *= rate
        margin += value[t, node]
    return Trees(depth, feature.ravel(), threshold.ravel(), value.ravel(), base)
