"""A generalised additive model with pairwise terms, boosted in cycles over the features.

Every term is a lookup table over the bins of one feature, or of two.  In each
cycle, each term in turn fits a tree of a few cuts to what is still unexplained
and adds a small part of it to its table.  Scoring adds up table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        bins = _binned(features, self.edges)
        total = np.full(len(features), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(edges)])


def _leaf(gradient: float, weight: float) -> float:
    return gradient / (weight + 1.0)


def _cut(gradients: np.ndarray, weights: np.ndarray) -> tuple[int, float]:
    """The best place to cut a run of bins in two, and what it gains."""
    g, w = np.cumsum(gradients)[:-1], np.cumsum(weights)[:-1]
    rest_g, rest_w = gradients.sum() - g, weights.sum() - w
    gain = g**2 / (w + 1) + rest_g**2 / (rest_w + 1) - gradients.sum() ** 2 / (weights.sum() + 1)
    at = int(np.argmax(gain))
    return at + 1, float(gain[at])


def _tree(gradients: np.ndarray, weights: np.ndarray, depth: int) -> np.ndarray:
    """The values of a tree over one feature's bins."""
    if depth and len(gradients) > 1:
        at, gain = _cut(gradients, weights)
        if gain > 1e-9:
            return np.concatenate([_tree(gradients[:at], weights[:at], depth - 1),
                                   _tree(gradients[at:], weights[at:], depth - 1)])
    return np.full(len(gradients), _leaf(gradients.sum(), weights.sum()))


def _quadrants(gradients: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """The values of a tree with one cut in each of two features, the second chosen for each side."""
    values, gain = np.zeros_like(gradients), 0.0
    if min(gradients.shape) < 2:
        return values, gain
    row, _ = max((_cut(gradients[:, :k].sum(1), weights[:, :k].sum(1)) for k in (gradients.shape[1] // 2, gradients.shape[1])),
                 key=lambda x: x[1])
    for side in (slice(None, row), slice(row, None)):
        g, w = gradients[side].sum(0), weights[side].sum(0)
        column, more = _cut(g, w)
        gain += more
        for part in (slice(None, column), slice(column, None)):
            values[side, part] = _leaf(g[part].sum(), w[part].sum())
    return values, gain


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    bins: int = 32,
    cycles: int = 150,
    pairs: int = 5,
    rate: float = 0.15,
) -> AdditiveModel:
    """Fit to rows of features and labels 0 or 1.  Without rows, every score is one half."""
    count = features.shape[1]
    rate_of_ones = (labels.sum() + 0.5) / (len(labels) + 1.0)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    if not len(labels):
        return AdditiveModel([np.empty(0)] * count, 0.0, [np.zeros(1)] * count)
    edges = [np.unique(np.quantile(features[:, k], np.linspace(0, 1, bins + 1)[1:-1])) for k in range(count)]
    cells = _binned(features, edges)
    sizes = [len(e) + 1 for e in edges]
    model = AdditiveModel(edges, base, [np.zeros(n) for n in sizes])
    total = np.full(len(labels), base)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(cycles):
        for k in range(count):
            gradient, weight = unexplained()
            step = rate * _tree(np.bincount(cells[:, k], gradient, sizes[k]), np.bincount(cells[:, k], weight, sizes[k]), 2)
            model.tables[k] += step
            total += step[cells[:, k]]

    def grid(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cell = cells[:, a] * sizes[b] + cells[:, b]
        gradient, weight = unexplained()
        shape = (sizes[a], sizes[b])
        return (np.bincount(cell, gradient, shape[0] * shape[1]).reshape(shape),
                np.bincount(cell, weight, shape[0] * shape[1]).reshape(shape), cell)

    gains = {pair: _quadrants(*grid(*pair)[:2])[1] for pair in combinations(range(count), 2)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pair_tables = [np.zeros((sizes[a], sizes[b])) for a, b in model.pairs]
    for _ in range(cycles // 3):
        for pair, table in zip(model.pairs, model.pair_tables):
            gradient, weight, cell = grid(*pair)
            step = rate * _quadrants(gradient, weight)[0]
            table += step
            total += step.ravel()[cell]
    return model
