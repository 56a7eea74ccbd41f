"""Gradient-boosted decision trees for two classes, on binned features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 16


@dataclass
class Trees:
    """edges: bin borders by feature; each tree: (features, bins) of its inner nodes, level by level, and leaf values."""

    edges: np.ndarray
    base: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)], axis=1).astype(np.uint8)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        bins, total = self.binned(x), np.full(len(x), self.base)
        rows = np.arange(len(x))
        for features, cuts, leaves in self.trees:
            node = np.zeros(len(x), dtype=np.int64)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (bins[rows, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return total


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.3, smoothing: float = 1.0) -> Trees:
    """Boost the logistic loss; every split is the best over all features and bins."""
    share = np.clip(y.mean(), 0.01, 0.99)
    borders = np.linspace(0, 1, BINS + 1)[1:-1]  # between distinct values, so that rare ones get a bin as well
    model = Trees(np.array([np.quantile(np.unique(column), borders) for column in x.T]), float(np.log(share / (1 - share))))
    bins = model.binned(x).astype(np.int64)
    n_features = x.shape[1]
    cells = bins + np.arange(n_features) * BINS
    total = np.full(len(x), model.base)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        features, cuts = np.zeros(2**depth - 1, dtype=np.int64), np.full(2**depth - 1, BINS, dtype=np.int64)
        node = np.zeros(len(x), dtype=np.int64)
        for at in range(2**depth - 1):
            rows = np.flatnonzero(node == at)
            if len(rows):
                sums = [np.bincount(cells[rows].ravel(), np.repeat(w[rows], n_features), n_features * BINS)
                        .reshape(n_features, BINS).cumsum(axis=1) for w in (slope, bend)]
                left, right = [s[:, :-1] for s in sums], [s[:, -1:] - s[:, :-1] for s in sums]
                gain = left[0] ** 2 / (left[1] + smoothing) + right[0] ** 2 / (right[1] + smoothing)
                features[at], cuts[at] = divmod(int(gain.argmax()), BINS - 1)
                node[rows] = 2 * at + 1 + (bins[rows, features[at]] > cuts[at])
        leaf = node - (2**depth - 1)
        leaves = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + smoothing)
        model.trees.append((features, cuts, leaves))
        total += leaves[leaf]
    return model
