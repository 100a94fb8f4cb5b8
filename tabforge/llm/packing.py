"""Packing tokenized documents into sequences of equal length with little padding.

Documents are tokenized once and cut into pieces no longer than a sequence. The histogram of
piece lengths, in steps of a few tokens, goes through ``cutting_stock``, which says how many
sequences to fill by which pattern of lengths. Pieces are then ranked within their length step
and the ranks assigned to the patterns' places. A piece as long as a sequence fills one alone and
needs no rank. Only counts per length step and rank group reach the driver.

Ranks are found from the pieces' lengths alone. Their tokens are moved once, at the end.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabforge.llm.cutting_stock import cut_stock
from tabforge.llm.tables import read_table, stored, text_of
from tabforge.llm.token_ids import encoder
from tabforge.llm.words import read_texts

SEQUENCE_TOKENS = 4096
STEP_TOKENS = 16
END_ID = 2
# Pieces of one length step are ranked in groups of about so many.
GROUP_PIECES = 1 << 20
TOKENIZER_FILE = "word_bpe_49k.json"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def cut_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                  text_column: str = "text", sequence_tokens: int = SEQUENCE_TOKENS,
                  end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenize every text and cut it into pieces of at most ``sequence_tokens`` ids.

    One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and, if
    asked for, ``ids``. Each document ends with ``end_id``, so an empty or null text is one id.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            for texts in read_texts(batch.column("text")):
                ids, bounds = words.encode(texts)
                found = []
                for row in range(texts.last - texts.first):
                    document = np.append(ids[bounds[row]:bounds[row + 1]], end_id).astype("<u4")
                    for start in range(0, len(document), sequence_tokens):
                        piece = document[start:start + sequence_tokens]
                        found.append((texts.first + row, start, len(piece), zlib.crc32(piece),
                                      len(document), piece if with_ids else None))
                row, *columns, pieces = zip(*found)
                arrays = [batch.column("doc_id").take(pa.array(row)),
                          *(pa.array(column, pa.int64()) for column in columns)]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    arrays.append(pa.array(pieces, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, names + ["ids"] * with_ids)

    return rows.mapInArrow(cut, f"doc_id {id_type.simpleString()}, start long, length long, "
                           "ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids)


def _places(demand: np.ndarray, capacity: int):
    """Function from (step, rank) to a sequence by the patterns for this demand, and the number of
    sequences."""
    patterns, times = cut_stock(demand, capacity)
    first_sequence = np.cumsum(times) - times
    uses, ends = {}, {}
    for step in np.flatnonzero(demand):
        uses[step] = np.flatnonzero(patterns[:, step])
        ends[step] = np.cumsum(patterns[uses[step], step] * times[uses[step]])

    def assign(steps: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        sequences = np.empty(len(steps), np.int64)
        for step in np.unique(steps):
            rows = np.flatnonzero(steps == step)
            at = np.searchsorted(ends[step], ranks[rows], "right")
            pattern = uses[step][at]
            before = np.concatenate([[0], ends[step]])[at]
            sequences[rows] = (first_sequence[pattern]
                               + (ranks[rows] - before) // patterns[pattern, step])
        return sequences
    return assign, int(times.sum())


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS,
                step_tokens: int = STEP_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a unique ``piece`` and a ``length``.

    The pieces of a sequence lie one after another from offset 0 and never exceed
    ``sequence_tokens``. ``pieces`` should be stored, as it is read several times.
    """
    steps = -(-sequence_tokens // step_tokens)
    stepped = pieces.withColumn("step", F.expr(f"cast((length - 1) div {step_tokens} as int)"))
    demand = np.zeros(steps, np.int64)
    for step, count in stepped.groupBy("step").count().collect():
        demand[step] = count
    demand[-1] = 0
    assign, sequences = _places(demand, sequence_tokens // step_tokens) if demand.any() else (None, 0)
    alone = stepped.filter(f"step = {steps - 1}").select(
        *pieces.columns, (F.col("piece") + sequences).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    if not sequences:
        return alone

    groups = F.element_at(F.array(*(F.lit(int(n)) for n in -(-demand // group_pieces))),
                          F.col("step") + 1)
    grouped = stepped.filter(f"step < {steps - 1}").withColumn(
        "rank_group", F.pmod(F.xxhash64("piece"), groups).cast("int"))
    before, so_far = {}, np.zeros(steps, np.int64)
    for step, group, count in sorted(grouped.groupBy("step", "rank_group").count().collect()):
        before[step, group] = so_far[step]
        so_far[step] += count
    columns = pieces.columns
    ranked = grouped.withColumn("place", F.row_number().over(
        W.partitionBy("step", "rank_group").orderBy("piece")))

    def to_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, group, place = (batch.column(name).to_numpy(zero_copy_only=False)
                                for name in ("step", "rank_group", "place"))
            first = np.array([before[key] for key in zip(at.tolist(), group.tolist())], np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in columns), pa.array(assign(at, first + place - 1))],
                [*columns, "sequence_id"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    packed = ranked.mapInArrow(to_sequences, f"{schema}, sequence_id long")
    so_far_in = W.partitionBy("sequence_id").orderBy(F.desc("length"), "piece").rowsBetween(
        W.unboundedPreceding, W.currentRow)
    return alone.union(packed.withColumn(
        "offset", F.sum("length").over(so_far_in) - F.col("length")))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = False,
                   sequence_tokens: int = SEQUENCE_TOKENS, step_tokens: int = STEP_TOKENS,
                   group_pieces: int = GROUP_PIECES, **options) -> DataFrame:
    """Where every token of every document lies in the packed sequences.

    One row per piece: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, with ``with_ids`` the ``ids`` themselves, ``sequence_id`` and
    ``offset``. Null counts as the empty text, which is the end id alone. Rows that repeat an id
    are packed like any others. An empty table gives no sequences. ``tokenizer`` is a file that
    every executor can open, by default the one in the folder TOKENIZER_DIR.
    """
    pieces = stored(cut_documents(
        docs, tokenizer or default_tokenizer(), with_ids=with_ids, sequence_tokens=sequence_tokens,
        **options).withColumn("piece", F.monotonically_increasing_id()), "pieces")
    packed = pack_pieces(pieces.drop("ids"), sequence_tokens, step_tokens, group_pieces)
    if with_ids:
        packed = packed.join(pieces.select("piece", "ids"), "piece")
    return packed.drop("piece")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents of a folder of tables into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
