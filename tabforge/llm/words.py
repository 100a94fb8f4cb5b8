"""Words and word shingles of many texts at once, as numpy arrays over Arrow batches.

A word is a run of characters other than space and the five ASCII controls from tab to
carriage return. Texts are read as UTF-8 bytes, in slices of a bounded number of bytes, so
the working memory does not depend on how many rows an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# For terms: everything but digits, letters and characters beyond ASCII divides them.
IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS = _powers(_BASE, SLICE_BYTES + 1)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to the n-th."""
    if n <= SLICE_BYTES:
        return _POWERS, _INVERSES
    return _powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1)


def combine_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per run of values, the same wherever the run stands."""
    powers, inverses = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


@dataclass
class Texts:
    """Some rows' texts: their bytes, and the bounds of each text and each word in them.

    ``first`` and ``last`` bound the rows within the batch, ``bounds`` has one more entry
    than there are rows, and words ``word_bounds[i]`` to ``word_bounds[i + 1]`` are row i's.
    """

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray
    divides: np.ndarray

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        """One 64-bit hash per word; equal words get equal hashes wherever they stand."""
        return self.hashes(self.starts, self.ends, lower)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """One 64-bit hash per stretch of bytes, the same wherever the stretch stands."""
        data = LOWER[self.data] if lower else self.data
        return combine_runs(data.astype(np.uint64) + np.uint64(1), starts, ends)

    def take(self, rows: np.ndarray) -> Texts:
        """The texts of some rows only, in ascending order, as if read alone."""
        sizes = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.bounds[rows] - bounds[:-1], sizes) + np.arange(bounds[-1])
        return _texts(self.first, self.first + len(rows), self.data[at], bounds, self.divides)

    def shingles(self, size: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words, and each row's bounds among them.

        A row with fewer words has one shingle, the whole sequence; one without words none.
        """
        counts = np.diff(self.word_bounds)
        padded = np.concatenate([words, np.zeros(size, np.uint64)])
        runs = np.zeros(len(words), np.uint64)
        for k in range(size):
            runs = runs * _STEP + padded[k:k + len(words)]
        for row in np.flatnonzero((counts > 0) & (counts < size)):
            start, end = self.word_bounds[row], self.word_bounds[row + 1]
            whole = np.uint64(end - start)
            with np.errstate(over="ignore"):
                for word in words[start:end]:
                    whole = whole * _STEP + word
            runs[start] = whole
        sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        keep = np.repeat(self.word_bounds[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1])
        return mix(runs[keep]), bounds


def read_texts(column: pa.Array, slice_bytes: int = SLICE_BYTES,
               divides: np.ndarray = IS_SPACE) -> Iterator[Texts]:
    """The rows of a string column in order, a slice of about ``slice_bytes`` at a time.

    ``divides`` tells for every byte whether it stands between words. Null counts as empty. A single text longer than the slice gets a slice of its own.
    """
    column = pa.array(column).cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield _texts(first, last, data[offsets[first]:offsets[last]],
                     offsets[first:last + 1] - offsets[first], divides)
        first = last


def _texts(first: int, last: int, data: np.ndarray, bounds: np.ndarray,
           divides: np.ndarray) -> Texts:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~divides[data]
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    touching = inner[inside[inner] & inside[inner + 1]]
    starts[touching] = ends[touching] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Texts(first, last, data, bounds, starts, ends, np.searchsorted(starts, bounds),
                 divides)
