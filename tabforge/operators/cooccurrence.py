"""How columns of a wide 0/1 table go together, counted in one scan.

Each task keeps square tables of counts, one row and column per flag, filled by matrix products
over Arrow batches. Their size depends on the number of flags alone, and they add up across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which values of a batch are there, and which are there and other than 0.

    As single-precision numbers, whose products count up to 16 million rows of a batch exactly.
    """
    for batch in batches:
        present = np.column_stack([c.is_valid().to_numpy(False) for c in batch.columns])
        values = np.column_stack([c.fill_null(0).to_numpy(False) for c in batch.columns])
        yield present.astype(np.float32), (present & (values != 0)).astype(np.float32)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = None
    for present, on in _matrices(batches):
        found = np.stack([present.T @ present, on.T @ on, on.T @ present, present.T @ on])
        totals = found.astype(np.int64) + (0 if totals is None else totals)
    if totals is not None:
        a, b = np.triu_indices(totals.shape[1], 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int32()), pa.array(b, pa.int32()), *map(pa.array, totals[:, a, b])],
            ["a", "b", "rows", "both_set", "a_set", "b_set"])


def _names(columns: Sequence[str], place: str):
    return F.element_at(F.array(*map(F.lit, columns)), F.col(place) + 1)


def count_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Joint counts of every two of ``columns`` over the rows where neither is null.

    One row per pair, ``feature_a`` being the one listed first: ``rows``, and how many of them have
    both values, the first or the second other than 0. A table without rows gives no pairs.
    """
    counts = ["rows", "both_set", "a_set", "b_set"]
    found = df.select(*[F.col(c).cast("double") for c in columns]).mapInArrow(
        _count_pairs, "a int, b int, rows long, both_set long, a_set long, b_set long")
    return found.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in counts]).select(
        _names(columns, "a").alias("feature_a"), _names(columns, "b").alias("feature_b"), *counts)


def pair_correlation(pairs: DataFrame) -> DataFrame:
    """Add the Pearson correlation of each pair's 0/1 values; null if either is constant."""
    n, a, b = (F.col(c).cast("double") for c in ("rows", "a_set", "b_set"))
    spread = F.sqrt(a * (1 - a / n) * b * (1 - b / n))
    varies = (F.col("a_set") * F.col("b_set") > 0) & (a < n) & (b < n)
    size = (F.col("both_set") - a * (b / n)) / spread
    return pairs.withColumn("correlation", F.when(
        varies, F.when(F.abs(size) < 1e-12, 0.0).otherwise(F.greatest(F.lit(-1.0), F.least(
            F.lit(1.0), size)))))


def _count_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column is the target; ``b`` and ``c`` repeat the flag before in smaller sets."""
    totals = None
    for _, on in _matrices(batches):
        flags, target = on[:, :-1], on[:, -1:]
        found = np.stack([[(flags * flags[:, i:i + 1] * weight).T @ flags for i in range(flags.shape[1])]
                          for weight in (np.float32(1), target)])
        totals = found.astype(np.int64) + (0 if totals is None else totals)
    if totals is not None:
        a, b, c = (places.ravel() for places in np.indices(totals.shape[1:]))
        kept = (a <= b) & (b <= c) & ((a < b) | (b == c))
        yield pa.RecordBatch.from_arrays(
            [*[pa.array(x[kept], pa.int32()) for x in (a, b, c)],
             *[pa.array(x.ravel()[kept]) for x in totals]], ["a", "b", "c", "members", "targets"])


def count_sets(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Rows that hold all flags of a set, and how many of these have ``target`` equal to 1.

    One row per set of one to three different ``columns``, as places ``a <= b <= c`` among them: a
    single flag stands in all three, a pair's second flag twice. Null and 0 count as not held.
    """
    rows = df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c)
                       for c in columns], (F.col(target) == 1).cast("double").alias("_target"))
    return rows.mapInArrow(_count_sets, "a int, b int, c int, members long, targets long").groupBy(
        "a", "b", "c").agg(F.sum("members").alias("members"), F.sum("targets").alias("targets"))


def set_gains(sets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairs and triples of ``count_sets`` with their target rate, and what it gains over the best
    of the set's smaller parts."""
    rated = sets.withColumn("target_rate", F.try_divide("targets", "members"))
    single = (F.col("a") == F.col("b")) & (F.col("b") == F.col("c"))
    triple = (F.col("a") < F.col("b")) & (F.col("b") < F.col("c"))
    # A part is named as in count_sets: its last flag fills the places left.
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    parts = F.when(triple, F.array(
        *[F.struct(x.alias("a"), y.alias("b"), z.alias("c")) for x, y, z in (
            (a, a, a), (b, b, b), (c, c, c), (a, b, b), (a, c, c), (b, c, c))])).otherwise(
        F.array(*[F.struct(x.alias("a"), x.alias("b"), x.alias("c")) for x in (a, b)]))
    asked = rated.where(~single).select("a", "b", "c", F.explode(parts).alias("part"))
    smaller = rated.select(F.struct("a", "b", "c").alias("part"), F.col("target_rate").alias("rate"))
    best = asked.join(smaller, "part").groupBy("a", "b", "c").agg(F.max("rate").alias("best"))
    gain = F.col("target_rate") - F.col("best")
    return rated.join(best, ["a", "b", "c"]).select(
        _names(columns, "a").alias("flag_a"), _names(columns, "b").alias("flag_b"),
        F.when(triple, _names(columns, "c")).alias("flag_c"), "members", "targets", "target_rate",
        F.when(F.abs(gain) < 1e-12, 0.0).otherwise(gain).alias("gain"))
