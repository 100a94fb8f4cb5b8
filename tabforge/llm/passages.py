"""Removing passages that repeat across documents, found by hashing lines and sentences.

A text is divided into units: lines, sentences, and parts of sentences where no end stands near.
The digests of all units are grouped, and the earliest occurrence of each stays. Neighbouring units
that were seen before form a run, which is then compared word by word with the texts that stay and
extended into the unit before and after it. Runs of enough words are cut out. Words are compared
normalised (A-Z as lower case, any white space as one space); places refer to the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.measures import FIRST_BYTE
from tabforge.llm.tables import read_table, stored, text_of
from tabforge.llm.words import Texts, combine_runs, read_texts

MIN_WORDS = 50
# A sentence is also divided where no end stands within so many words, at the word of least hash.
NEAR_WORDS = 5
_ENDS = np.isin(np.arange(256), list(b".!?"))

BEFORE, UNIT, AFTER = -1, 0, 1


def _unit_starts(texts: Texts, words: np.ndarray) -> np.ndarray:
    """The first word of every unit, and the number of words at the end.

    Only the words nearby decide where a unit ends, so a shared passage is divided alike in every
    text but for its edges.
    """
    order = words >> np.uint64(1)
    lines = np.concatenate([[0], np.cumsum(texts.data == 10)])
    breaks = lines[texts.starts[1:]] > lines[texts.ends[:-1]]
    order[_ENDS[texts.data[texts.ends - 1]]] = 0
    order[:-1][breaks] = 0
    order[texts.word_bounds[1:][np.diff(texts.word_bounds) > 0] - 1] = 0
    edge = np.zeros(NEAR_WORDS, np.uint64)
    around = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, order, edge]),
                                                      2 * NEAR_WORDS + 1)
    return np.concatenate([[0], np.flatnonzero(order == around.min(1)) + 1])


def _find_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every unit: its text's key, first word, number of words, those of its neighbours, hash."""
    for batch in batches:
        for texts in read_texts(batch.column("text")):
            words = texts.word_hashes(lower=True)
            if not len(words):
                continue
            bounds = _unit_starts(texts, words)
            starts, sizes = bounds[:-1], np.diff(bounds)
            row = np.searchsorted(texts.word_bounds, starts, "right") - 1
            same = np.diff(row) == 0
            beside = np.zeros(len(sizes), np.int64)
            beside[1:] += sizes[:-1] * same
            beside[:-1] += sizes[1:] * same
            at = pa.array(row + texts.first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("row_key").take(at),
                 pa.array(starts - texts.word_bounds[row], pa.int32()), pa.array(sizes, pa.int32()),
                 pa.array(beside, pa.int32()),
                 pa.array(combine_runs(words, starts, bounds[1:]).view(np.int64))],
                ["doc_id", "row_key", "word", "n_words", "beside", "hash"])


def _choose_runs(min_words: int):
    """Arrow function giving what to compare a text's repeated units with.

    A run that cannot reach ``min_words`` even with its neighbours is left out. One row per stretch
    of units that stay side by side, and two more per run for the words before and after it.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("units")
            units = column.flatten()
            if not len(units):
                continue
            row = np.repeat(np.arange(len(batch)), column.value_lengths().to_numpy())
            order = np.lexsort([units.field(0).to_numpy(), row])
            row, units = row[order], units.take(pa.array(order))
            word, size, beside, key, place = (
                units.field(i).to_numpy().astype(np.int64) for i in range(5))
            starts = np.ones(len(row), bool)
            starts[1:] = (row[1:] != row[:-1]) | (word[1:] != (word + size)[:-1])
            first = np.flatnonzero(starts)
            last = np.append(first[1:], len(row)) - 1
            reach = np.add.reduceat(size, first) + beside[first] + beside[last] + 2 * NEAR_WORDS
            enough = reach >= min_words
            # Stretches that stay in one place, too.
            starts[1:] |= (key[1:] != key[:-1]) | ((place - word)[1:] != (place - word)[:-1])
            stretch = np.flatnonzero(starts)
            sizes = np.add.reduceat(size, stretch)
            inside = enough[np.searchsorted(first, stretch, "right") - 1]
            first, last = first[enough], last[enough]
            at = np.concatenate([stretch[inside], first, last])
            side = np.repeat([UNIT, BEFORE, AFTER], [inside.sum(), len(first), len(last)])
            sizes = np.concatenate([sizes[inside], size[first], size[last]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key").take(pa.array(row[at])), pa.array(word[at], pa.int32()),
                 pa.array(sizes, pa.int32()), pa.array(side, pa.int32()), pa.array(key[at]),
                 pa.array(place[at], pa.int32()), units.field(5).take(pa.array(at))],
                ["row_key", "word", "n_words", "side", "kept_key", "kept_word", "kept_in"])
    return choose


def _read_kept(min_words: int):
    """Arrow function giving the wanted stretches of a text, or up to ``min_words`` words beside."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            for texts in read_texts(batch.column("text")):
                rows, kept = [], []
                for i, (start, end) in enumerate(zip(texts.word_bounds[:-1], texts.word_bounds[1:])):
                    places = wanted.slice(texts.first + i, 1).flatten()
                    word, size, side = (places.field(j).to_numpy().astype(np.int64) for j in range(3))
                    low = start + np.where(side == AFTER, word + size, word)
                    high = np.where(side == UNIT, low + size, np.minimum(low + min_words, end))
                    high = np.where(side == BEFORE, low, high)
                    low = np.where(side == BEFORE, np.maximum(low - min_words, start), low)
                    kept += [texts.data[texts.starts[a]:texts.ends[b - 1]].tobytes() if b > a else b""
                             for a, b in zip(low, high)]
                    rows.append(places)
                if rows:
                    places = pa.concat_arrays(rows)
                    sizes = [len(row) for row in rows]
                    keys = batch.column("row_key").take(pa.array(
                        texts.first + np.repeat(np.arange(len(rows)), sizes)))
                    yield pa.RecordBatch.from_arrays(
                        [keys, *places.flatten(), pa.array(kept, pa.binary())],
                        ["of_key", "of_word", "of_words", "of_side", "kept"])
    return read


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = text_of(text_column)
    return docs.select(F.col(id_column).alias("doc_id"),
                       F.xxhash64(F.col(id_column), text).alias("row_key"), text.alias("text"))


def _words_seen_before(rows: DataFrame, min_words: int) -> DataFrame:
    """``(row_key, seen)``: for each text with repeated units, what stays of them elsewhere.

    ``seen`` lists place and side of a stretch, its number of words, the document where the same
    words stay and these words themselves, or those beside them.
    """
    id_type = rows.schema["doc_id"].dataType.simpleString()
    units = stored(rows.mapInArrow(_find_units, f"doc_id {id_type}, row_key long, word int, "
                                   "n_words int, beside int, hash long"), "units")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "word")
    earliest = units.groupBy("hash").agg(F.min(place).alias("kept"), F.count("*").alias("times"))
    earliest = stored(earliest.filter("times > 1").select(
        "hash", F.col("kept.row_key").alias("kept_key"), F.col("kept.word").alias("kept_word"),
        F.col("kept.doc_id").alias("kept_in")), "repeated-units")
    # Within one text, a unit near its earliest occurrence is a part of the same passage.
    apart = (F.col("row_key") != F.col("kept_key")) | (F.col("word") >= F.col("kept_word") + min_words)
    again = units.join(earliest, "hash").filter(apart).groupBy("row_key").agg(F.collect_set(F.struct(
        "word", "n_words", "beside", "kept_key", "kept_word", "kept_in")).alias("units"))
    asked = stored(again.mapInArrow(
        _choose_runs(min_words), "row_key long, word int, n_words int, side int, kept_key long, "
        f"kept_word int, kept_in {id_type}"), "repeated-runs")
    wanted = asked.groupBy(F.col("kept_key").alias("of_key")).agg(F.collect_set(F.struct(
        F.col("kept_word").alias("word"), "n_words", "side")).alias("wanted"))
    kept = stored(rows.join(wanted, F.col("row_key") == F.col("of_key")).select(
        "row_key", "text", "wanted").mapInArrow(
        _read_kept(min_words), "of_key long, of_word int, of_words int, of_side int, kept binary"),
        "kept-words")
    same = ((F.col("kept_key") == F.col("of_key")) & (F.col("kept_word") == F.col("of_word"))
            & (F.col("n_words") == F.col("of_words")) & (F.col("side") == F.col("of_side")))
    return stored(asked.join(kept, same).groupBy(F.col("row_key").alias("of")).agg(F.collect_set(
        F.struct("word", "n_words", "side", "kept_in", "kept")).alias("seen")), "seen-before")


def _mark_seen(words: list[bytes], seen: list[dict]) -> list[int]:
    """For every word of a text, the entry of ``seen`` whose words it repeats, or -1."""
    marks = [-1] * len(words)
    for i, entry in enumerate(seen):
        start, end, kept = entry["word"], entry["word"] + entry["n_words"], entry["words"]
        if entry["side"] == UNIT:
            if words[start:end] == kept:
                marks[start:end] = [i] * (end - start)
        elif entry["side"] == BEFORE:
            while kept and start and words[start - 1] == kept.pop():
                start -= 1
                marks[start] = i
        else:
            for word, other in zip(words[end:], kept):
                if word != other:
                    break
                marks[end] = i
                end += 1
    return marks


PLACES = "array<struct<start:long, end:long>>"


def _passage_type(kept_in: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("n_words", pa.int64()),
                               ("kept_in", kept_in)]))


def _find_passages(min_words: int):
    """Arrow function giving each text's passages of ``min_words`` words or more, all seen before."""
    def find(column: pa.Array, seen: pa.Array) -> pa.Array:
        rows = []
        for texts in read_texts(column):
            points = np.concatenate([[0], np.cumsum(FIRST_BYTE[texts.data])])
            for i, (first, last) in enumerate(zip(texts.word_bounds[:-1], texts.word_bounds[1:])):
                entries = seen[texts.first + i].as_py()
                passages = []
                if entries:
                    for entry in entries:
                        entry["words"] = entry["kept"].lower().split()
                    # Units last, so that a passage is said to stay where its beginning does.
                    entries.sort(key=lambda e: (e["side"] == UNIT, e["word"]))
                    start, end = texts.bounds[i], texts.bounds[i + 1]
                    marks = np.array(_mark_seen(texts.data[start:end].tobytes().lower().split(),
                                                entries))
                    edges = np.flatnonzero(np.diff(marks >= 0, prepend=False, append=False))
                    for a, b in edges.reshape(-1, 2):
                        if b - a >= min_words:
                            passages.append({
                                "start": points[texts.starts[first + a]] - points[start],
                                "end": points[texts.ends[first + b - 1]] - points[start],
                                "n_words": b - a, "kept_in": entries[marks[a]]["kept_in"]})
                rows.append(passages or None)
        return pa.array(rows, _passage_type(seen.type.value_type.field("kept_in").type))
    return find


def _with_passages(docs: DataFrame, id_column: str, text_column: str, min_words: int) -> DataFrame:
    """``doc_id``, ``row_key``, ``text`` and ``removed`` (null if nothing is) of every row."""
    rows = _keyed(docs, id_column, text_column)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    find = F.arrow_udf(_find_passages(min_words), "array<struct<start:long, end:long, n_words:long, "
                       f"kept_in:{id_type}>>")
    return rows.join(_words_seen_before(rows, min_words), F.col("row_key") == F.col("of"),
                     "left").select("doc_id", "row_key", "text", find("text", "seen").alias("removed"))


def find_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that earlier documents, or the same one further
    up, already have.

    One row per passage: ``doc_id``, ``start`` and ``end`` (code points of the original text,
    end exclusive), ``n_words`` and ``kept_in``, the document where its beginning stays. The
    earliest occurrence is that of least id, null last, then nearest to the beginning. Texts
    that are null, empty or blank have none. Rows that repeat id and text count as one document.
    An empty table gives an empty result.
    """
    found = _with_passages(docs, id_column, text_column, min_words).filter("removed is not null")
    return found.dropDuplicates(["row_key"]).select("doc_id", F.inline("removed"))


PIECES = f"struct<text:string, pieces:{PLACES}>"


def _cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(texts.to_pylist(), removed.to_pylist()):
        pieces, done = [], 0
        for span in [*(spans or []), {"start": len(text), "end": len(text)}]:
            if span["start"] > done:
                pieces.append({"start": done, "end": span["start"]})
            done = span["end"]
        rows.append({"text": "".join(text[p["start"]:p["end"]] for p in pieces), "pieces": pieces})
    place = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(rows, pa.struct([("text", pa.string()), ("pieces", pa.list_(place))]))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Every document without the passages that ``find_repeated_passages`` finds.

    One row per row of ``docs``: ``doc_id``, ``text`` (what remains, null as the empty text),
    ``pieces`` (where its parts stand in the original, in order) and ``removed`` (the passages
    cut out, null if there are none).
    """
    return _with_passages(docs, id_column, text_column, min_words).select(
        "doc_id", F.arrow_udf(_cut, PIECES)("text", "removed").alias("left"), "removed").select(
        "doc_id", "left.text", "left.pieces", "removed")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from the documents of a folder of tables."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))
