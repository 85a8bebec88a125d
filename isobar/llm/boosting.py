"""Gradient-boosted trees for yes-or-no labels, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of equal depth: a node's children are at twice its place plus one and plus two."""

    start: float
    features: np.ndarray  # (trees, inner nodes)
    thresholds: np.ndarray  # a row goes left if its value is at most this
    leaves: np.ndarray  # (trees, leaves)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a yes for each row, all rows going down a tree together."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(rows) and node[0] < len(features):
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray, labels: np.ndarray, monotonic: list[int], trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 48
) -> BoostedTrees:
    """Trees whose score never falls (1), never rises (-1) or is free (0) as a feature grows.

    A split on a constrained feature is taken only if its two sides' values are
    in order, and the middle between them then bounds all that lies below.
    """
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    start, inner = float(np.log(share / (1 - share))), (1 << depth) - 1
    shape = (trees, inner)
    model = BoostedTrees(start, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros((trees, inner + 1)))
    if not len(rows):
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(cuts, column) for cuts, column in zip(edges, rows.T)])
    total = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        members, bounds = {0: np.arange(len(rows))}, {0: (-np.inf, np.inf)}
        for node in range(2 * inner + 1):
            own, (low, high) = members.pop(node), bounds.pop(node)
            if node >= inner:
                value = _value(gradient[own].sum(), weight[own].sum(), low, high)
                model.leaves[tree, node - inner] = rate * value
                total[own] += rate * value
                continue
            feature, cut, middle = _best_split(binned[:, own], gradient[own], weight[own], edges, monotonic, low, high)
            left, right = 2 * node + 1, 2 * node + 2
            if feature is None:  # all go left
                members |= {left: own, right: own[:0]}
                bounds |= {left: (low, high), right: (low, high)}
                continue
            model.features[tree, node], model.thresholds[tree, node] = feature, edges[feature][cut]
            goes_left = binned[feature, own] <= cut
            members |= {left: own[goes_left], right: own[~goes_left]}
            below, above = (low, middle), (middle, high)
            bounds |= {left: (low, high), right: (low, high)} if not monotonic[feature] else (
                {left: below, right: above} if monotonic[feature] > 0 else {left: above, right: below}
            )
    return model


def _value(gradient, weight, low: float, high: float):
    return np.clip(gradient / (weight + 1.0), low, high)


def _best_split(binned, gradient, weight, edges, monotonic, low, high):
    """(feature, last bin that goes left, middle of the sides' values) of the split that gains most, or Nones."""
    best, found = 1e-6, (None, None, None)
    whole_g, whole_w = gradient.sum(), weight.sum()
    for feature, cuts in enumerate(edges):
        if not len(cuts) or not len(gradient):
            continue
        left_g = np.bincount(binned[feature], gradient, len(cuts) + 1).cumsum()[:-1]
        left_w = np.bincount(binned[feature], weight, len(cuts) + 1).cumsum()[:-1]
        left, right = _value(left_g, left_w, low, high), _value(whole_g - left_g, whole_w - left_w, low, high)
        gain = left * left_g + right * (whole_g - left_g) - whole_g**2 / (whole_w + 1.0)
        gain[(monotonic[feature] * (right - left) < 0) | (left_w < 1e-3) | (whole_w - left_w < 1e-3)] = 0
        if gain.max() > best:
            best, cut = gain.max(), int(gain.argmax())
            found = (feature, cut, (left[cut] + right[cut]) / 2)
    return found
