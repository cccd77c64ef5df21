"""Histogram gradient-boosted trees for two classes, in plain numpy.

Features are put into quantile bins once; a tree grows level by level, each
split chosen from sums of gradients per bin.  Trees are complete and lie in
flat arrays (the children of node i are 2i + 1 and 2i + 2), so a batch of rows
goes down all of them with a few array operations a level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """features, cuts: (trees, inner nodes); leaves: (trees, leaves); base: log odds without any tree."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    base: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of class 1 for each row; a row goes right where its value is above the cut."""
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(leaves)))):
                node = 2 * node + 1 + (rows[each, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2, bins: int = 64, ridge: float = 1.0
) -> Forest:
    """Boosted trees for 0/1 `labels`.  One class alone gives its share as every score, no rows give one half."""
    labels = np.asarray(labels, float)
    share = np.clip((labels.sum() + 0.5) / (len(labels) + 1), 1e-6, 1 - 1e-6)
    inner, wide = 2**depth - 1, rows.shape[1]
    forest = Forest(
        np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share)))
    )
    if len(np.unique(labels)) < 2:
        return forest
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T, strict=True)], axis=1)
    flat = binned + np.arange(wide) * bins
    total = np.full(len(rows), forest.base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        pull, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (wide * bins) + flat).ravel()
            left = [
                np.bincount(at, np.repeat(v, wide), width * wide * bins).reshape(width, wide, bins).cumsum(axis=2) for v in (pull, weight)
            ]
            whole = [s[:, :, -1:] for s in left]
            gain = left[0] ** 2 / (left[1] + ridge) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + ridge)
            gain -= whole[0] ** 2 / (whole[1] + ridge)
            best = gain.reshape(width, -1).argmax(axis=1)
            for i, (feature, cut) in enumerate(zip(best // bins, best % bins, strict=True)):
                forest.features[tree, first + i] = feature
                forest.cuts[tree, first + i] = edges[feature][cut] if cut < len(edges[feature]) else np.inf
            node = 2 * node + 1 + (rows[np.arange(len(rows)), forest.features[tree, node]] > forest.cuts[tree, node])
        leaf = node - inner
        sums = [np.bincount(leaf, v, inner + 1) for v in (pull, weight)]
        forest.leaves[tree] = rate * sums[0] / (sums[1] + ridge)
        total += forest.leaves[tree][leaf]
    return forest
