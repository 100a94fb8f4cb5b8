"""Generalised additive model with pairwise interactions for yes/no labels.

The score is a sum of lookup tables: one per feature over its bins, and one per chosen pair of
features over both their bins. Boosting visits the features in turn and adds to each table a
small step of a shallow tree fitted to what the sum still gets wrong; then it does the same for
the pairs that help most. Scoring adds up table entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
ROUNDS = 120
PAIRS = 6
STEP = 0.2
SMOOTH = 1.0


@dataclass
class AdditiveModel:
    """Bin edges, tables and offset of a fitted model."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]
    offset: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(features), self.offset)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, i], "right")]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.pair_edges[i], features[:, i], "right"),
                           np.searchsorted(self.pair_edges[j], features[:, j], "right")]
        return _probability(total)


def _probability(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope ** 2 / (weight + SMOOTH)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Steps for ordered bins: split where it helps most, ``depth`` times over."""
    if depth and len(slope) > 1:
        left_slope, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gains = _gain(left_slope, left_weight) + _gain(slope.sum() - left_slope,
                                                       weight.sum() - left_weight)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(slope.sum(), weight.sum()) + 1e-9:
            return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1),
                                   _tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), slope.sum() / (weight.sum() + SMOOTH))


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best cut of a pair's bins into four parts."""
    total = _gain(slope.sum(), weight.sum())
    best, steps = 0.0, np.zeros_like(slope)
    sums = [np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (slope, weight)]
    for i in range(1, slope.shape[0]):
        for j in range(1, slope.shape[1]):
            parts = [np.array([s[i, j], s[i, -1] - s[i, j], s[-1, j] - s[i, j],
                               s[-1, -1] - s[i, -1] - s[-1, j] + s[i, j]]) for s in sums]
            gain = _gain(*parts).sum() - total
            if gain > best + 1e-9:
                value = parts[0] / (parts[1] + SMOOTH)
                best, steps = gain, np.empty_like(slope)
                steps[:i, :j], steps[:i, j:], steps[i:, :j], steps[i:, j:] = value
    return best, steps


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins)) if len(values) else values


def fit_additive(features: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS,
                 pairs: int = PAIRS) -> AdditiveModel:
    """Fit the model; with no rows or only one label it gives the same score to every text."""
    count = features.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    edges = [_edges(features[:, i], BINS) for i in range(count)]
    coarse = [_edges(features[:, i], PAIR_BINS) for i in range(count)]
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges], [], coarse, [],
                          float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    bins = [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(edges)]
    total = np.full(len(labels), model.offset)
    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            chance = _probability(total)
            step = STEP * _tree(np.bincount(bins[i], labels - chance, len(table)),
                                np.bincount(bins[i], chance * (1 - chance), len(table)))
            table += step
            total += step[bins[i]]

    cells = [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(coarse)]

    def quadrants(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        cell, chance = cells[i] * shape[1] + cells[j], _probability(total)
        return _quadrants(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape)
                            for x in (labels - chance, chance * (1 - chance))))

    ranked = sorted(combinations(range(count), 2), key=lambda pair: -quadrants(*pair)[0])
    model.pairs = ranked[:pairs]
    model.pair_tables = [np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1))
                         for i, j in model.pairs]
    for _ in range(rounds // 4):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            step = STEP * quadrants(i, j)[1]
            table += step
            total += step[cells[i], cells[j]]
    return model
