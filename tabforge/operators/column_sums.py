"""Sums over rows from which least squares and its feature stages follow.

Encoders and scalers treat every column for itself. What a regression learns from the encoded
rows then depends on few numbers: how often two categories occur together, and the sums of the
number columns and their products. They are added up in one pass, whatever is fitted afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Up to this many categories in all, each task holds the counts of all pairs.
MAX_CATEGORIES = 1000


@dataclass
class ColumnSums:
    """Products of the rows' entries, added up.

    The entries of a row are 1, its ``numbers`` less their ``centers``, and for each of the
    ``categories``, (column, value) pairs, 1 if the row has it and 0 if not.
    """

    categories: list[tuple]
    numbers: list[str]
    centers: np.ndarray
    types: T.StructType
    products: np.ndarray

    def __add__(self, other: ColumnSums) -> ColumnSums:
        return replace(self, products=self.products + other.products)

    @property
    def rows(self) -> int:
        return round(self.products[0, 0])

    def counts(self, column: str) -> dict:
        """Rows by value of a category column, for the values that occur."""
        found = self.products[0, 1 + len(self.numbers):]
        return {value: round(rows) for (name, value), rows in zip(self.categories, found)
                if name == column and rows}

    def deviation(self, number: str) -> float:
        """Sample standard deviation of a number column."""
        place = 1 + self.numbers.index(number)
        squares = self.products[place, place] - self.products[0, place] ** 2 / self.rows
        return float(np.sqrt(max(squares, 0) / max(self.rows - 1, 1)))

    def examples(self, spark: SparkSession) -> DataFrame:
        """A first row with all numbers 0, then rows that differ from it in one column, numbered
        by ``entry``: one with each number 1 and one with each category that occurs."""
        columns = self.types.names
        first = {c: 0.0 if c in self.numbers else next(iter(self.counts(c))) for c in columns}
        changes = [{}, *[{n: 1.0} for n in self.numbers], *[{c: v} for c, v in self.categories]]
        used = self.products.diagonal() > 0
        used[:1 + len(self.numbers)] = True
        rows = [(entry, *(first | change).values()) for entry, change in enumerate(changes)
                if used[entry]]
        return spark.createDataFrame(
            rows, T.StructType([T.StructField("entry", T.IntegerType()), *self.types])).coalesce(1)

    def encoded(self, spark: SparkSession, stages: PipelineModel, label: str,
                features: str = "features") -> tuple[np.ndarray, np.ndarray]:
        """Means and population covariances of the vectors that ``stages`` make of the rows,
        followed by the label."""
        found = stages.transform(self.examples(spark)).select(
            "entry", vector_to_array(features).alias("vector")).collect()
        vectors = {row.entry: np.array(row.vector) for row in found}
        amounts = np.zeros((len(self.products), len(vectors[0]) + 1))
        for entry, vector in vectors.items():
            amounts[entry, :-1] = vector - vectors[0] if entry else vector
        amounts[1 + self.numbers.index(label), -1] = 1
        means = self.products[0] / self.rows
        covariances = self.products / self.rows - np.outer(means, means)
        means[1:1 + len(self.numbers)] += self.centers
        return means @ amounts, amounts.T @ covariances @ amounts


def sum_columns(df: DataFrame, categories: Sequence[str], numbers: Sequence[str], group: str,
                groups: int) -> list[ColumnSums] | None:
    """Sums of the rows of each ``group``, a column of numbers below ``groups``.

    None without rows, if a number is missing, or with more than ``MAX_CATEGORIES`` categories.
    """
    values = [F.col(n).cast("double") for n in numbers]
    missing = F.greatest(*[v.isNull() | F.isnan(v) for v in values])
    found = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"),
                   F.array(*map(F.avg, values)).alias("centers"),
                   *[F.collect_set(c).alias(c) for c in categories]).first()
    # Null is a category as well.
    known = {c: pa.array([*sorted(found[c]), None]) for c in categories}
    size = 1 + len(numbers) + sum(map(len, known.values()))
    if not found.rows or found.missing or size > MAX_CATEGORIES:
        return None
    centers = np.array(found.centers)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((groups, size, size))
        for batch in batches:
            dealt = batch[group].to_numpy()
            entries, start = [], 1 + len(numbers)
            for column, options in known.items():
                entries.append(start + pc.index_in(batch[column], options).to_numpy())
                start += len(options)
            own = np.array(entries, dtype=np.int64)
            pairs = (dealt * size + own)[:, None] * size + own
            products += np.bincount(pairs.ravel(), minlength=products.size).reshape(products.shape)
            amounts = np.array([np.ones(len(dealt)), *[
                batch[n].to_numpy() - center for n, center in zip(numbers, centers)]])
            places = (dealt * size + own).ravel()
            for i, amount in enumerate(amounts):
                sums = np.bincount(places, np.tile(amount, len(own)), groups * size)
                products[:, i] += sums.reshape(groups, size)
                products[:, :, i] += sums.reshape(groups, size)
            for g in range(groups):
                some = amounts[:, dealt == g]
                products[g, :len(some), :len(some)] += some @ some.T
        places = products.ravel().nonzero()[0]
        yield pa.RecordBatch.from_pydict({"place": places, "amount": products.ravel()[places]})

    sums = df.select(F.col(group).cast("long").alias(group), *categories,
                     *[v.alias(n) for v, n in zip(values, numbers)]).mapInArrow(
        add_up, "place long, amount double").groupBy("place").agg(F.sum("amount").alias("amount"))
    products = np.zeros(groups * size * size)
    for place, amount in sums.collect():
        products[place] = amount
    types = T.StructType([T.StructField(n, T.DoubleType()) for n in numbers]
                         + [df.schema[c] for c in categories])
    options = [(c, v) for c in categories for v in known[c].to_pylist()]
    return [ColumnSums(options, list(numbers), centers, types, of_group)
            for of_group in products.reshape(groups, size, size)]
