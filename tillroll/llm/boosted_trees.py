"""Gradient-boosted trees for binary labels, trained on a bounded sample.

Training runs on the Spark driver over at most a few tens of thousands of
rows of dense features. The fitted trees are complete binary trees flattened
into numpy arrays, so tasks score a whole batch with a few array look-ups per
level and the model travels inside the task's closure.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``feature`` and ``threshold`` hold one row per tree and one column per
    inner node (children of node ``i``: ``2i+1`` and ``2i+2``); ``value``
    holds the leaves of each tree from left to right."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row of ``x``."""
        x = np.asarray(x, dtype=np.float64)
        rows = np.arange(len(x))
        total = np.full(len(x), self.base)
        inner = self.feature.shape[1]
        depth = (inner + 1).bit_length() - 1
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        return 1.0 / (1.0 + np.exp(-self.margin(x)))


def fit_boosted_trees(
    x: np.ndarray,
    y: np.ndarray,
    monotonic: dict[int, int] | None = None,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    smoothing: float = 5.0,
) -> BoostedTrees:
    """Fit log-loss boosted trees on features ``x`` and labels ``y`` (0 or 1).

    ``monotonic`` maps a feature's position to +1 or -1 where the score may
    only rise, or only fall, as that feature grows. With no rows, or one
    label only, the result is the constant (smoothed) rate of label 1.
    """
    x, y = np.asarray(x, dtype=np.float64), np.asarray(y, dtype=np.float64)
    rate_of_ones = (y.sum() + 0.5) / (len(y) + 1.0)
    base = float(np.log(rate_of_ones / (1.0 - rate_of_ones)))
    inner = 2**depth - 1
    if len(y) == 0 or y.min() == y.max():
        trees = 0
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T] if trees else []
    binned = [np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)]
    margin = np.full(len(y), base)
    for tree in range(trees):
        p = 1.0 / (1.0 + np.exp(-margin))
        gradient, weight = y - p, p * (1.0 - p)
        node = np.zeros(len(y), dtype=np.int64)
        # The interval that monotonic splits above leave to each node's value.
        bounds = {0: (-np.inf, np.inf)}
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = [(1e-6, None, None, 0.0) for _ in range(width)]
            for f, column in enumerate(binned):
                size = len(edges[f]) + 1
                slot = (node - first) * size + column
                g = np.bincount(slot, gradient, width * size).reshape(width, size).cumsum(axis=1)
                h = np.bincount(slot, weight, width * size).reshape(width, size).cumsum(axis=1)
                left, right = (g[:, :-1], h[:, :-1]), (g[:, -1:] - g[:, :-1], h[:, -1:] - h[:, :-1])
                left_value, right_value = left[0] / (left[1] + smoothing), right[0] / (right[1] + smoothing)
                gain = left[0] * left_value + right[0] * right_value - (g[:, -1] ** 2 / (h[:, -1] + smoothing))[:, None]
                sign = (monotonic or {}).get(f, 0)
                if sign:
                    gain = np.where(sign * (right_value - left_value) >= 0, gain, 0.0)
                if gain.shape[1]:
                    for k, cut in enumerate(gain.argmax(axis=1)):
                        if gain[k, cut] > best[k][0]:
                            best[k] = (gain[k, cut], f, cut, (left_value[k, cut] + right_value[k, cut]) / 2)
            for k, (_, f, cut, middle) in enumerate(best):
                parent = first + k
                low, high = bounds[parent]
                bounds[2 * parent + 1] = bounds[2 * parent + 2] = (low, high)
                if f is None:
                    continue
                feature[tree, parent], threshold[tree, parent] = f, edges[f][cut]
                middle = min(max(middle, low), high)
                if (monotonic or {}).get(f, 0) > 0:
                    bounds[2 * parent + 1], bounds[2 * parent + 2] = (low, middle), (middle, high)
                elif (monotonic or {}).get(f, 0) < 0:
                    bounds[2 * parent + 1], bounds[2 * parent + 2] = (middle, high), (low, middle)
            rows = np.arange(len(y))
            node = 2 * node + 1 + (x[rows, feature[tree, node]] > threshold[tree, node])
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
        limits = np.array([bounds[inner + k] for k in range(inner + 1)])
        value[tree] = rate * np.clip(g / (h + smoothing), limits[:, 0], limits[:, 1])
        margin += value[tree, leaf]
    return BoostedTrees(base, feature, threshold, value)


@dataclass(frozen=True)
class IsotonicCurve:
    """A rising step-free curve from raw scores to probabilities."""

    score: np.ndarray
    probability: np.ndarray

    def __call__(self, score: np.ndarray) -> np.ndarray:
        return np.interp(score, self.score, self.probability)


def fit_isotonic(score: np.ndarray, y: np.ndarray) -> IsotonicCurve:
    """Least-squares rising fit of labels ``y`` to ``score`` by pooling
    neighbours that break the order; points between blocks are interpolated.
    Without rows the curve is the logistic function's middle value."""
    if len(score) == 0:
        return IsotonicCurve(np.zeros(1), np.full(1, 0.5))
    values, inverse = np.unique(score, return_inverse=True)
    blocks: list[list[float]] = []
    for at, total, count in zip(values, np.bincount(inverse, y), np.bincount(inverse)):
        blocks.append([total, count, at, at])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, count, _, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + count, blocks[-1][2], last]
    x = np.array([edge for block in blocks for edge in (block[2], block[3])])
    p = np.repeat([block[0] / block[1] for block in blocks], 2)
    keep = np.append(True, np.diff(x) > 0)
    return IsotonicCurve(x[keep], p[keep])
