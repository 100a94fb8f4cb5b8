"""Whitening embeddings: uncorrelated components of unit variance.

The covariance of two dimensions follows from three variances, those of each and of their sum:
``2 cov(i, j) = var(i + j) - var(i) - var(j)``. So one kind of sum is enough, of squares of
centred values, for every dimension and every pair. Vectors are taken as fixed-point integers,
which keeps these sums exact in whatever order they are added. Only the covariance matrix, whose
size is that of a vector squared, reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.tables import read_table, stored

STEPS = 1024
SHIFT = 100_000
COMPONENTS = 8
BLOCK_ROWS = 4096


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A batch's rows, some at a time, with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            yield part, part.column("x").flatten().to_numpy().reshape(len(part), -1)


def _exact(x: np.ndarray, largest: int, terms: int) -> np.ndarray:
    """``x`` such that sums of ``terms`` products with factors up to ``largest`` stay exact."""
    most = int(np.abs(x).max(initial=0))
    return x if most * max(most, largest) * terms < 1 << 62 else x.astype(object)


def _add_squares(centre: np.ndarray):
    """Arrow function summing a task's squared centred values per dimension and pair."""
    width = len(centre)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [[0] * (width - i) for i in range(width)]
        for _, x in _blocks(batches):
            x = _exact(x - centre, 0, 4 * len(x))
            for i in range(width):
                both = x[:, i:] + x[:, i:i + 1]
                both[:, 0] = x[:, i]
                totals[i] = [a + int(b) for a, b in zip(totals[i], (both * both).sum(0))]
        first, second = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(first, pa.int32()), pa.array(second, pa.int32()),
             pa.array([str(total) for row in totals for total in row])], ["i", "j", "squares"])
    return add


def _centre(sums: list[int], n: int) -> tuple[np.ndarray, list[int]]:
    """The mean as whole numbers, and what the sums have left beside ``n`` times that."""
    centre = [(2 * total + n) // (2 * n) for total in sums]
    return np.array(centre, np.int64), [s - n * middle for s, middle in zip(sums, centre)]


def exact_covariance(vectors: DataFrame, sums: list[int], n: int) -> np.ndarray:
    """Covariance matrix of integer vectors ``x`` with known ``sums``, rounded only at the end."""
    width = len(sums)
    centre, rest = _centre(sums, n)
    partial = vectors.select("x").mapInArrow(_add_squares(centre),
                                             "i int, j int, squares string")
    spread = [[0] * width for _ in range(width)]  # n squared times the variance
    for i, j, squares in partial.groupBy("i", "j").agg(
            F.sum(F.col("squares").cast("decimal(38,0)"))).collect():
        left = rest[i] if i == j else rest[i] + rest[j]
        spread[i][j] = n * int(squares) - left * left
    covariance = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            exact = spread[i][i] if i == j else Fraction(
                spread[i][j] - spread[i][i] - spread[j][j], 2)
            covariance[i, j] = covariance[j, i] = float(Fraction(exact, n * n))
    return covariance


def _deviations(x: np.ndarray, rest: list[int], n: int) -> list[Decimal]:
    """Exact ``sum((n * x - rest) ** 2)`` of every row."""
    x = _exact(x, max(map(abs, rest)), x.shape[1])
    squares, products = (x * x).sum(1), (x * np.array(rest, x.dtype)).sum(1)
    constant = sum(r * r for r in rest)
    return [Decimal(n * n * int(s) - 2 * n * int(p) + constant) for s, p in zip(squares, products)]


def whiten_vectors(vectors: DataFrame, id_column: str = "vec_id",
                   vector_column: str = "embedding", n_components: int = COMPONENTS) -> DataFrame:
    """The vectors' first ``n_components`` principal components, scaled to unit variance.

    One row per vector: ``vec_id``, ``n`` (vectors fitted), ``deviation`` (exact sum over the
    dimensions of the squared distance from the mean, times ``n`` squared), ``whitened`` and
    ``explained`` (arrays, largest variance first) and ``identity_error``, how far the covariance
    measured on all whitened vectors is from the identity at most.

    An entry c, of less than 2**40, becomes the integer ``floor(1024 * c) + 100000``. Vectors that are null or hold a
    null, NaN or infinite entry are left out. Repeated rows count each time. Directions without
    any variance are no components, so equal vectors, like an empty table, give an empty result.
    All vectors must have the same length.
    """
    id_type = vectors.schema[id_column].dataType.simpleString()
    entries = F.col(vector_column).cast("array<double>")
    whole = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    fixed = stored(vectors.filter(entries.isNotNull() & (F.size(entries) > 0) & whole).select(
        F.col(id_column).alias("vec_id"), F.transform(
            entries, lambda c: F.floor(c * STEPS).cast("long") + SHIFT).alias("x")), "fixed-point")
    totals = fixed.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)")), F.count("*")).orderBy("pos").collect()
    spark = vectors.sparkSession
    schema = (f"vec_id {id_type}, n long, deviation decimal(38,0), whitened array<double>, "
              "explained array<double>, identity_error double")
    if not totals:
        return spark.createDataFrame([], schema)
    if len({count for _, _, count in totals}) > 1:
        raise ValueError(f"vectors in {vector_column} differ in length")
    sums, n = [int(total) for _, total, _ in totals], totals[0][2]
    covariance = exact_covariance(fixed, sums, n)
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:n_components]
    order = order[values[order] > values.max() * len(sums) * np.finfo(float).eps]
    if not len(order):
        return spark.createDataFrame([], schema)
    explained = values[order] / np.trace(covariance)
    scaled = directions[:, order] / np.sqrt(values[order])
    centre, rest = _centre(sums, n)
    beside = np.array([left / n for left in rest])

    def project(x: np.ndarray) -> np.ndarray:
        return (x - centre - beside) @ scaled

    def add_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((len(order) + 1, len(order) + 1))
        for _, x in _blocks(batches):
            white = np.column_stack([np.ones(len(x)), project(x)])
            moments += white.T @ white
        places = np.arange(moments.size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(moments.ravel())],
                                         ["place", "moment"])

    moments = np.zeros((len(order) + 1) ** 2)
    for place, moment in fixed.select("x").mapInArrow(add_products, "place long, moment double").groupBy(
            "place").agg(F.sum("moment")).collect():
        moments[place] = moment / n
    moments = moments.reshape(len(order) + 1, -1)
    measured = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    identity_error = float(np.abs(measured - np.eye(len(order))).max())

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches):
            white = project(x)
            rows, width = white.shape
            bounds = pa.array(np.arange(rows + 1) * width, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(np.full(rows, n)),
                 pa.array(_deviations(x - centre, rest, n), pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(bounds, pa.array(white.ravel())),
                 pa.ListArray.from_arrays(bounds, pa.array(np.tile(explained, rows))),
                 pa.array(np.full(rows, identity_error))],
                ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])
    return fixed.mapInArrow(whiten, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of the embeddings of a folder of tables, one row per component."""
    found = whiten_vectors(read_table(spark, data_dir, "embeddings"))
    pairs = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "pair")
    return found.select("vec_id", "n", "deviation", "identity_error", pairs).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n",
        F.col("deviation").cast("long").alias("deviation"), "pair.whitened", "pair.explained",
        "identity_error")
