"""Gradient-boosted trees over a few numeric features, scored as flat numpy arrays.

Trees are complete and of one depth, so node ``k`` has the children ``2k + 1`` and
``2k + 2`` and a whole forest is three arrays. Scoring walks all rows down all trees
one level at a time without a Python loop over rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """``feature`` and ``threshold`` per inner node, ``leaf`` values, and a base log-odds."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of ``x``."""
        total = np.full(len(x), self.base)
        if len(self.feature) and len(x):
            rows, trees = np.arange(len(x))[:, None], np.arange(len(self.feature))[None, :]
            node = np.zeros((len(x), len(self.feature)), dtype=np.int64)
            inner = self.feature.shape[1]
            while node[0, 0] < inner:
                right = x[rows, self.feature[trees, node]] > self.threshold[trees, node]
                node = 2 * node + 1 + right
            total += self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def _bin_edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    steps = np.linspace(0, 1, bins + 1)[1:-1]
    return [np.unique(np.quantile(column, steps)) for column in x.T]


def _best_split(grad, hess, low, high, direction, ridge):
    """Gain, feature, bin and child values of the best split of one node's histograms."""
    g_left, h_left = np.cumsum(grad, axis=1)[:, :-1], np.cumsum(hess, axis=1)[:, :-1]
    g_all, h_all = grad[0].sum(), hess[0].sum()
    g_right, h_right = g_all - g_left, h_all - h_left
    left = np.clip(-g_left / (h_left + ridge), low, high)
    right = np.clip(-g_right / (h_right + ridge), low, high)

    def loss(g, h, value):
        return g * value + 0.5 * (h + ridge) * value * value

    whole = np.clip(-g_all / (h_all + ridge), low, high)
    gain = loss(g_all, h_all, whole) - loss(g_left, h_left, left) - loss(g_right, h_right, right)
    allowed = (h_left > 1) & (h_right > 1) & ((right - left) * direction[:, None] >= 0)
    gain = np.where(allowed, gain, 0)
    f, b = np.unravel_index(np.argmax(gain), gain.shape)
    return gain[f, b], f, b, left[f, b], right[f, b]


def fit(x: np.ndarray, y: np.ndarray, monotone: dict[int, int] | None = None, trees: int = 60,
        depth: int = 4, rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> Forest:
    """Boost logistic-loss trees on histograms of ``x``.

    ``monotone`` maps a feature's index to +1 (the score never falls as it grows) or -1.
    A split on such a feature also bounds the values below it by the middle of its two
    children, which keeps the whole tree monotonic. With no rows, or one label only,
    the forest is empty and every score is the smoothed share of label 1.
    """
    ones = float(np.sum(y))
    base = float(np.log((ones + 1) / (len(y) - ones + 1)))
    inner = 2 ** depth - 1
    if not 0 < ones < len(y):
        none = np.zeros((0, inner))
        return Forest(base, none.astype(np.int64), none, np.zeros((0, inner + 1)))

    n_features = x.shape[1]
    edges = _bin_edges(x, bins)
    codes = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)])
    direction = np.zeros(n_features)
    for k, sign in (monotone or {}).items():
        direction[k] = sign
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = p - y, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        value, low, high = np.zeros(2 * inner + 1), np.full(2 * inner + 1, -4.0), np.full(
            2 * inner + 1, 4.0)
        value[0] = np.clip(-grad.sum() / (hess.sum() + ridge), -4, 4)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            slot = (node - first) * bins
            shape = (n_features, width, bins)
            g, h = (np.stack([np.bincount(slot + c, weights=w, minlength=width * bins)
                              for c in codes]).reshape(shape) for w in (grad, hess))
            for k in range(first, first + width):
                a, b = 2 * k + 1, 2 * k + 2
                gain, f, cut, left, right = _best_split(
                    g[:, k - first], h[:, k - first], low[k], high[k], direction, ridge)
                low[[a, b]], high[[a, b]] = low[k], high[k]
                value[[a, b]] = value[k]
                if gain > 1e-6 and cut < len(edges[f]):
                    feature[t, k], threshold[t, k] = f, edges[f][cut]
                    value[a], value[b] = left, right
                    middle = (left + right) / 2
                    if direction[f] > 0:
                        high[a] = low[b] = middle
                    elif direction[f] < 0:
                        low[a] = high[b] = middle
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        leaf[t] = rate * value[inner:]
        total += leaf[t, node - inner]
    return Forest(base, feature, threshold, leaf)
