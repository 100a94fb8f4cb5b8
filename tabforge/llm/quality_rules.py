"""Rule-based quality filter run as a short-circuit cascade.

Each rule looks at one aspect of a text and rejects it or passes it on. The executors measure every
rule's cost and the share of texts it rejects on a small sample; the rules then run in order of
rejection per cost, and each sees only what the ones before it passed. The order changes how
fast the filter is, never what it keeps.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import measures as m
from tabforge.llm.tables import read_table, text_of
from tabforge.llm.words import Texts, read_texts

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 1000
HASH_STEPS = 1 << 40


@dataclass(frozen=True)
class Rule:
    """A name, and a function from texts to a flag per row: true to reject it."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def many_symbols(texts: Texts) -> np.ndarray:
    """More than one of #*$%&|<> for every four words."""
    return _share(m.count_bytes(texts, m.SYMBOLS), m.word_count(texts)) > 0.25


def mostly_capitals(texts: Texts) -> np.ndarray:
    """More capital than small letters, of A to Z."""
    return m.count_bytes(texts, m.CAPITALS) > m.count_bytes(texts, m.SMALL)


def odd_word_length(texts: Texts) -> np.ndarray:
    """Words shorter than 2 or longer than 20 characters on average."""
    length = _share(m.word_chars(texts), m.word_count(texts))
    return (length < 2) | (length > 20)


def few_letters(texts: Texts) -> np.ndarray:
    """Digits and marks make up more than half of the characters in words."""
    other = m.count_bytes(texts, m.DIGITS | m.MARKS | m.STOPS | m.SYMBOLS)
    return _share(other, m.word_chars(texts)) > 0.5


def repeated_lines(texts: Texts) -> np.ndarray:
    """More than half of the lines equal an earlier one."""
    again, lines = m.duplicate_lines(texts)
    return _share(again, lines) > 0.5


def stuttering(texts: Texts) -> np.ndarray:
    """More than 20% of the words repeat the one just before."""
    return _share(m.stuttered_words(texts, texts.word_hashes()), m.word_count(texts)) > 0.2


RULES = (Rule("many_symbols", many_symbols), Rule("mostly_capitals", mostly_capitals),
         Rule("odd_word_length", odd_word_length), Rule("few_letters", few_letters),
         Rule("repeated_lines", repeated_lines), Rule("stuttering", stuttering))


def measure_rules(texts: DataFrame, rules: Sequence[Rule] = RULES) -> dict[str, tuple[float, int]]:
    """Seconds that every rule takes on ``texts``, and how many of them it rejects."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for some in read_texts(batch.column("text")):
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[i] += int(rule.rejects(some).sum())
                    seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays(
            [pa.array([rule.name for rule in rules]), pa.array(seconds),
             pa.array(rejected, pa.int64())], ["name", "seconds", "rejected"])

    found = texts.select("text").mapInArrow(measure, "name string, seconds double, rejected long")
    return {row[0]: (row[1], row[2]) for row in found.groupBy("name").agg(
        F.sum("seconds"), F.sum("rejected")).collect()}


def order_rules(measured: dict[str, tuple[float, int]], rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules by rejections per second, best first; as given if nothing was measured."""
    def worth(rule: Rule) -> float:
        seconds, rejected = measured.get(rule.name, (0.0, 0))
        return rejected / max(seconds, 1e-9)
    return sorted(rules, key=worth, reverse=True)


def run_cascade(texts: Texts, kept: np.ndarray, rules: Sequence[Rule]) -> np.ndarray:
    """Which of the ``kept`` rows pass every rule; a rule reads only rows still kept."""
    kept = kept.copy()
    for rule in rules:
        left = np.flatnonzero(kept)
        if not len(left):
            break
        kept[left] = ~rule.rejects(texts if len(left) == len(kept) else texts.take(left))
    return kept


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measures of every text and whether it is kept.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in 8-word runs found twice or more), ``base_failed`` (under 20
    words, or over 30% repeated) and ``kept``. Null counts as the empty text, which fails. An empty
    table gives an empty result. About ``sample_rows`` texts, chosen by a hash of their id, set
    the order of the rules.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"))
    share = int(min(sample_rows / max(rows.count(), 1), 1) * HASH_STEPS)
    sample = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(HASH_STEPS)) < share)
    ordered = order_rules(measure_rules(sample, rules), rules)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in read_texts(batch.column("text")):
                n_words = m.word_count(texts)
                repeated = m.repeated_words(texts, texts.word_hashes())
                failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
                columns = [n_words, m.word_chars(texts), m.count_bytes(texts, m.SYMBOLS),
                           m.duplicate_lines(texts)[0], repeated]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(n_words)),
                     *(pa.array(column.astype(np.int64)) for column in columns),
                     pa.array(failed), pa.array(run_cascade(texts, ~failed, ordered))],
                    ["doc_id", *counts, "base_failed", "kept"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in counts)
                           + ", base_failed boolean, kept boolean")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to the documents of a folder of tables."""
    return judge_documents(read_table(spark, data_dir, "documents"))
