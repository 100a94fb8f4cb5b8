"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Every window of consecutive words of the benchmark's texts is a pattern. Documents are normalised
the same way and read once, whatever the number of patterns. Words found are mapped back to their
places in the original text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.item_blocks import item_blocks
from tabforge.llm.tables import read_table, stored, text_of
from tabforge.llm.words import IS_MARK, LOWER

WINDOW_WORDS = 10
ITEM_BYTES = 1 << 19
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMAL = bytes(np.where(IS_MARK, 32, LOWER).tolist())
FOUND = "struct<n_words: bigint, hits: array<int>, items: array<string>>"
SPANS = "array<struct<start: bigint, end: bigint>>"


def _normal_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMAL).split()


def _windows(items: list[Row], size: int) -> dict[str, tuple[int, list[str]]]:
    """Each window as text, with its number of words and the items that hold it."""
    found = {}
    for item in items:
        words = _normal_words(item.text)
        for start in range(max(len(words) - size, 0) + 1 if words else 0):
            window = words[start:start + size]
            text = f" {b' '.join(window).decode()} "
            names = found.setdefault(text, (len(window), []))[1]
            name = "" if item.item_id is None else str(item.item_id)
            if name not in names:
                names.append(name)
    return found


@lru_cache(maxsize=1)
def _automaton(windows: tuple):
    import ahocorasick
    automaton = ahocorasick.Automaton()
    for place, (text, _, _) in enumerate(windows):
        automaton.add_word(text, place)
    automaton.make_automaton()
    return automaton


def _scan(windows: tuple):
    """Arrow function adding the words and items found in each text to those found before."""
    def scan(texts: pa.Array, found: pa.Array) -> pa.Array:
        automaton, rows = _automaton(windows) if windows else None, []
        for text, before in zip(texts, found):
            words = _normal_words(text.as_py())
            normal = f" {b' '.join(words).decode()} "
            before = before.as_py() or {"hits": [], "items": []}
            hits, items = before["hits"], set(before["items"])
            if matches := automaton and list(automaton.iter(normal)):
                ends, places = np.array(matches).T
                for place in np.unique(places):
                    items.update(windows[place][2])
                spaces = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), np.uint32) == 32)
                last = np.searchsorted(spaces, ends)
                sizes = np.array([size for _, size, _ in windows])[places]
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, last - sizes, 1)
                np.add.at(change, last, -1)
                inside = np.cumsum(change)[:-1] > 0
                inside[hits] = True
                hits = np.flatnonzero(inside).tolist()
            rows.append({"n_words": len(words), "hits": hits, "items": sorted(items)})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())),
                                         ("items", pa.list_(pa.string()))]))
    return F.arrow_udf(scan, FOUND)


def _places(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Runs of found words as code points of the original text, end exclusive."""
    rows = []
    for text, words in zip(texts, hits):
        spans = []
        if words := words.as_py():
            bounds = [match.span() for match in _WORD.finditer(text.as_py())]
            runs = np.split(words, np.flatnonzero(np.diff(words) > 1) + 1)
            spans = [{"start": bounds[run[0]][0], "end": bounds[run[-1]][1]} for run in runs]
        rows.append(spans)
    return pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                            text_column: str = "text", item_column: str = "item_id",
                            item_text_column: str = "text",
                            window_words: int = WINDOW_WORDS) -> DataFrame:
    """What every document shares with the texts of ``items``.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside a window of
    ``window_words`` consecutive item words), ``items`` (ids of the items concerned, as sorted
    text) and ``spans`` (runs of such words: ``start`` and ``end`` in code points of the original
    text). A word is a run of digits, letters and characters beyond ASCII, A-Z as lower case; an
    item with fewer words than a window is one window.

    Null and empty texts have no words and neither find nor are found. Items that repeat an id
    count as one, and a null id is the empty text. Without items, nothing is hit.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"),
                       F.lit(None).cast(FOUND).alias("found"))
    for number, block in enumerate(item_blocks(items, item_column, item_text_column, ITEM_BYTES)):
        if number:  # one automaton in memory at a time
            rows = stored(rows, "scanned-documents")
        windows = tuple((text, size, tuple(names))
                        for text, (size, names) in _windows(block, window_words).items())
        rows = rows.withColumn("found", _scan(windows)("text", "found"))
    return rows.select("doc_id", "found.n_words", F.size("found.hits").cast("long").alias("n_hit"),
                       "found.items", F.arrow_udf(_places, SPANS)("text", "found.hits").alias("spans"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that share no window with ``items``, with their columns unchanged."""
    row = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    found = find_benchmark_passages(row, items, "row", "text", **options)
    return found.filter("n_hit = 0").select("doc_id.*")


def _digest(items: str) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of a folder of tables hold passages of its benchmark, and how much."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _digest("items").alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
