"""Cutting stock by column generation: fill equal bins with pieces of given sizes.

A pattern says how many pieces of each size share a bin. A linear program over the patterns
found so far prices each size; a knapsack over those prices finds the pattern that would help
most; when none helps, the patterns are good enough and their counts are rounded down. What
rounding leaves over is packed largest first.
"""

from __future__ import annotations

import numpy as np


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size (ascending) to put in one bin for the highest price."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if n := fitting[room]:
            totals = value[room - sizes[:n]] + prices[:n]
            best = int(totals.argmax())
            if totals[best] > value[room] + 1e-12:
                value[room], choice[room] = totals[best], best
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return pattern


def solve_relaxed(sizes: np.ndarray, demand: np.ndarray, capacity: int,
                  tolerance: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row) and their fractional counts, within ``tolerance`` of the least
    number of bins."""
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1.0 / np.diag(patterns))
    counts = inverse @ demand
    for _ in range(50 * len(sizes)):
        prices = np.ones(len(sizes)) @ inverse
        pattern = best_pattern(sizes, prices, capacity)
        if prices @ pattern <= 1 + tolerance:
            break
        change = inverse @ pattern
        rising = change > 1e-9
        ratios = np.where(rising, counts / np.where(rising, change, 1), np.inf)
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        counts = np.maximum(counts - step * change, 0)
        counts[leaving] = step
        patterns[leaving] = pattern
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
    return patterns.astype(np.int64), counts


def pack_rest(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns, with how often to use each, that take all pieces left, largest first."""
    packed, left = [], left.copy()
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        packed.append((pattern, times))
        left -= times * pattern
    return packed


def cut_stock(demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and whole counts that take every piece exactly once.

    ``demand[s - 1]`` is the number of pieces of size s, for sizes up to ``capacity``. The
    patterns' columns are the sizes. No demand gives no patterns.
    """
    present = np.flatnonzero(demand)
    if not len(present):
        return np.zeros((0, len(demand)), np.int64), np.zeros(0, np.int64)
    sizes, wanted = present + 1, demand[present].astype(np.int64)
    patterns, counts = solve_relaxed(sizes, wanted.astype(float), capacity)
    whole = np.floor(counts + 1e-9).astype(np.int64)
    while (over := patterns.T @ whole > wanted).any():
        whole[np.flatnonzero((patterns[:, over] > 0).any(axis=1) & (whole > 0))] -= 1
    rest = pack_rest(sizes, wanted - patterns.T @ whole, capacity)
    chosen = np.array([*patterns[whole > 0], *(p for p, _ in rest)]).reshape(-1, len(sizes))
    full = np.zeros((len(chosen), len(demand)), np.int64)
    full[:, present] = chosen
    return full, np.concatenate([whole[whole > 0], [n for _, n in rest]]).astype(np.int64)
