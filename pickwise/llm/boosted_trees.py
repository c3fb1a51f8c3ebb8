"""Gradient-boosted trees for small tables of numeric features, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 16


@dataclass
class Trees:
    """Full binary trees of one depth: split features and limits by level order, and leaf values."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        rows, out = np.arange(len(x)), np.zeros(len(x))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):  # all rows are on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            out += leaf[node - len(feature)]
        return out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 4, rate: float = 0.3, damping: float = 1.0) -> Trees:
    """Fit log-odds of ``y`` (0 or 1) by second-order boosting over binned features."""
    is_flag = ((x == 0) | (x == 1)).all(axis=0)  # flags have one split, so plain sums will do
    flags, numbers = np.flatnonzero(is_flag), np.flatnonzero(~is_flag)
    flag, number = x[:, flags].astype(np.float32), x[:, numbers]
    edges = np.quantile(number, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], number[:, f], "left") + f * BINS for f in range(len(numbers))], axis=1)
    split_feature = np.concatenate([np.repeat(numbers, BINS - 1), flags])
    split_limit = np.concatenate([edges.T.ravel(), np.full(len(flags), 0.5)])
    logits, inner = np.zeros(len(y)), 2 ** depth - 1
    features, limits, leaves = [], [], []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-logits))
        gradient, curve = y - p, p * (1 - p)
        node, feature, limit = np.zeros(len(y), np.int64), np.zeros(inner, np.int64), np.full(inner, np.inf)
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            if len(rows):
                below, total, cells, set_ = [], [], binned[rows].ravel(), flag[rows]
                for v in (gradient[rows], curve[rows]):
                    total.append(v.sum())
                    sums = np.bincount(cells, np.repeat(v, len(numbers)), len(numbers) * BINS).reshape(-1, BINS).cumsum(axis=1)
                    below.append(np.concatenate([sums[:, :-1].ravel(), total[-1] - v.astype(np.float32) @ set_]))
                (g, h), (all_g, all_h) = below, total
                h = np.clip(h, 0, all_h)
                gain = g ** 2 / (h + damping) + (all_g - g) ** 2 / (all_h - h + damping) - all_g ** 2 / (all_h + damping)
                best = int(gain.argmax())
                if gain[best] > 1e-3:
                    feature[i], limit[i] = split_feature[best], split_limit[best]
            node[rows] = 2 * i + 1 + (x[rows, feature[i]] > limit[i])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curve, inner + 1) + damping)
        logits += value[leaf]
        features.append(feature), limits.append(limit), leaves.append(value)
    return Trees(np.stack(features), np.stack(limits), np.stack(leaves))
