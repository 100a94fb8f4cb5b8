"""Counts that describe a text's form, for many texts at once.

Each function takes the ``Texts`` of one slice and returns one number per row.
"""

from __future__ import annotations

import numpy as np

from tabforge.llm.words import IS_SPACE, Texts, mix

REPEAT_WINDOW = 8
_BYTES = np.arange(256)
FIRST_BYTE = (_BYTES & 0xC0) != 0x80


def _table(characters: str) -> np.ndarray:
    return np.isin(_BYTES, list(characters.encode()))


SYMBOLS = _table("#*$%&|<>")
CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
SMALL = _table("abcdefghijklmnopqrstuvwxyz")
DIGITS = _table("0123456789")
MARKS = _table("!?")
STOPS = _table(".,;:")


def count_bytes(texts: Texts, table: np.ndarray) -> np.ndarray:
    """Bytes of each row that the table of 256 flags selects."""
    sums = np.concatenate([[0], np.cumsum(table[texts.data])])
    return np.diff(sums[texts.bounds])


def word_count(texts: Texts) -> np.ndarray:
    return np.diff(texts.word_bounds)


def word_chars(texts: Texts) -> np.ndarray:
    """Code points that stand in words."""
    return count_bytes(texts, FIRST_BYTE & ~IS_SPACE)


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its row has it again, and whether it is the row's first."""
    keyed = mix(keys + mix(rows.astype(np.uint64) + np.uint64(1)))
    _, first, inverse, counts = np.unique(keyed, return_index=True, return_inverse=True,
                                          return_counts=True)
    is_first = np.zeros(len(keys), bool)
    is_first[first] = True
    return counts[inverse] > 1, is_first


def duplicate_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    rows = len(texts.bounds) - 1
    edges = np.union1d(texts.bounds, np.flatnonzero(texts.data == 10) + 1)
    starts, ends = edges[:-1], edges[1:].copy()
    if not len(starts):
        return np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    ends -= texts.data[ends - 1] == 10
    solid = np.concatenate([[0], np.cumsum(~IS_SPACE[texts.data])])
    filled = solid[ends] > solid[starts]
    starts, ends = starts[filled], ends[filled]
    row = np.searchsorted(texts.bounds, starts, "right") - 1
    _, first = _repeats(texts.hashes(starts, ends), row)
    return (np.bincount(row[~first], minlength=rows).astype(np.int64),
            np.bincount(row, minlength=rows).astype(np.int64))


def repeated_words(texts: Texts, words: np.ndarray, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Words that stand in a run of ``window`` words found twice or more in their text."""
    counts = word_count(texts)
    runs, bounds = texts.shingles(window, words)
    row = np.repeat(np.arange(len(counts)), np.diff(bounds))
    again, _ = _repeats(runs, row)
    at = np.arange(len(runs))[again] - bounds[row[again]] + texts.word_bounds[row[again]]
    length = len(words) + window + 1
    covered = np.bincount(at, minlength=length) - np.bincount(at + window, minlength=length)
    sums = np.concatenate([[0], np.cumsum(np.cumsum(covered)[:len(words)] > 0)])
    return np.diff(sums[texts.word_bounds])


def distinct_words(texts: Texts, words: np.ndarray) -> np.ndarray:
    counts = word_count(texts)
    row = np.repeat(np.arange(len(counts)), counts)
    return np.bincount(row[_repeats(words, row)[1]], minlength=len(counts))


def stuttered_words(texts: Texts, words: np.ndarray) -> np.ndarray:
    """Words equal to the word just before them."""
    same = np.zeros(len(words) + 1, bool)
    same[1:-1] = words[1:] == words[:-1]
    same[texts.word_bounds[:-1]] = False
    return np.diff(np.concatenate([[0], np.cumsum(same[:len(words)])])[texts.word_bounds])
