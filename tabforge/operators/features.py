"""Feature engineering on stock ``pyspark.ml`` stages.

Operators that learn from data take the training rows and return a fitted model, which is
then applied to any side, so scoring rows never influence a learned statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import (OneHotEncoder, QuantileDiscretizer, StandardScaler, StringIndexer,
                                VectorAssembler, VectorIndexer, VectorSlicer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions import text_of


def assembler(cols: Sequence[str], output: str = "features",
              handle_invalid: str = "error") -> VectorAssembler:
    """Stage that concatenates numbers and vectors into one vector, in the given order."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid=handle_invalid)


def assemble_features(df: DataFrame, cols: Sequence[str] | None = None,
                      exclude: Sequence[str] = (), output: str = "features",
                      handle_invalid: str = "error") -> DataFrame:
    """Add a vector of the listed columns (default: all but ``exclude``), in table order."""
    skip = set(exclude)
    names = list(cols) if cols is not None else [c for c in df.columns if c not in skip]
    return assembler(names, output, handle_invalid).transform(df)


def bin_columns(train: DataFrame, cols: Sequence[str], bins: int, suffix: str = "_bin"):
    """Fit a stage that numbers the ranges each column falls in, about equally many rows in each.

    Missing values get a number of their own.
    """
    return QuantileDiscretizer(inputCols=list(cols), outputCols=[f"{c}{suffix}" for c in cols],
                               numBuckets=bins, relativeError=0.1 / bins,
                               handleInvalid="keep").fit(train)


def index_vector(train: DataFrame, col: str = "features", output: str = "indexed",
                 max_categories: int = 4, handle_invalid: str = "error"):
    """Fit a vector indexer: slots with at most ``max_categories`` values become categories.

    In a categorical slot 0.0 maps to category 0 and other values follow in ascending order.
    """
    return VectorIndexer(inputCol=col, outputCol=output, maxCategories=max_categories,
                         handleInvalid=handle_invalid).fit(train)


def vector_category_maps(model, feature_names: Sequence[str]) -> list[tuple]:
    """(slot, feature, value, category) rows of a fitted vector indexer (model-sized)."""
    rows = []
    for slot, mapping in sorted(model.categoryMaps.items()):
        for value, category in sorted(mapping.items(), key=lambda kv: kv[1]):
            rows.append((int(slot), feature_names[slot], float(value), int(category)))
    return rows


def scaler(col: str = "features", output: str = "scaled") -> StandardScaler:
    """Stage dividing each slot by its sample deviation, without centering; a constant
    slot becomes 0."""
    return StandardScaler(inputCol=col, outputCol=output, withMean=False, withStd=True)


def scale_features(train: DataFrame, col: str = "features", output: str = "scaled"):
    """Fit a scaler dividing each slot by its sample deviation, without centering."""
    return scaler(col, output).fit(train)


def sample_deviations(train: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Sample standard deviation of each column over its present values (one scan)."""
    row = train.agg(*[F.stddev_samp(F.col(c)).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def apply_scale(df: DataFrame, deviations: dict[str, float | None], suffix: str = "_scaled"
                ) -> DataFrame:
    """Divide each column by its deviation; a zero (or unknown) deviation gives 0."""
    exprs = []
    for c, s in deviations.items():
        if s is None or s == 0 or s != s:
            exprs.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c + suffix))
        else:
            exprs.append((F.col(c).cast("double") / F.lit(float(s))).alias(c + suffix))
    return df.select("*", *exprs)


def category_indexer(cols: Sequence[str], suffix: str = "_idx",
                     handle_invalid: str = "keep") -> StringIndexer:
    """Stage mapping values to frequency ranks, most frequent first, ties by text.

    With ``keep``, unseen values and null get the index equal to the number of known values.
    """
    return StringIndexer(inputCols=list(cols), outputCols=[c + suffix for c in cols],
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def index_categories(train: DataFrame, cols: Sequence[str], suffix: str = "_idx",
                     handle_invalid: str = "keep"):
    """Fit frequency-rank category indexers for ``cols`` on the training rows."""
    return category_indexer(cols, suffix, handle_invalid).fit(train)


def one_hot(cols: Sequence[str], suffix: str = "_vec", handle_invalid: str = "keep"
            ) -> OneHotEncoder:
    """Stage turning category numbers into indicator vectors; the last slot is dropped.

    For raw numbers use ``keep``: a value above the training maximum becomes the dropped
    slot, an all-zero vector. For the output of a ``keep`` category indexer use ``error``:
    the indexer's own bucket for unseen values is already the last slot, so unseen values
    give all zeros and the width equals the number of known values.
    """
    return OneHotEncoder(inputCols=list(cols), outputCols=[c + suffix for c in cols],
                         handleInvalid=handle_invalid, dropLast=True)


def one_hot_encode(train: DataFrame, cols: Sequence[str], suffix: str = "_vec",
                   handle_invalid: str = "keep"):
    """Fit indicator-vector encoders for category-number columns on the training rows."""
    return one_hot(cols, suffix, handle_invalid).fit(train)


def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, rows) for every non-null value of the listed columns as text.

    One scan: each row emits one (column, value) pair per column and partial aggregation
    collapses them before the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), text_of(c).alias("value"))
                      for c in cols])
    return (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def frequency_ranks(counts: DataFrame) -> DataFrame:
    """Rank each column's values by descending count, ties by ascending text, from 0, and
    give the column's number of values as ``width``.

    The window holds one column's distinct values, the same set a fitted string indexer
    keeps in memory; rank and width come from the same window partition.
    """
    from pyspark.sql import Window
    by_column = Window.partitionBy("column_name")
    ordered = by_column.orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.select("*", (F.row_number().over(ordered) - 1).cast("int").alias("idx"),
                         F.count(F.lit(1)).over(by_column).cast("int").alias("width"))


def vector_slots(df: DataFrame, keys: Sequence[str], vector_col: str, names: Sequence[str]
                 | None = None, nonzero_only: bool = False) -> DataFrame:
    """Flatten a vector column into (keys..., slot, [feature], value) rows."""
    arr = vector_to_array(F.col(vector_col))
    out = df.select(*keys, F.posexplode(arr).alias("slot", "value"))
    out = out.withColumn("slot", F.col("slot").cast("int"))
    if names is not None:
        out = out.withColumn("feature", F.element_at(
            F.array(*[F.lit(n) for n in names]), F.col("slot") + 1))
    if nonzero_only:
        out = out.where(F.col("value") != 0)
    return out


def chi_square_scores(df: DataFrame, features_col: str, label: str) -> list[tuple]:
    """(slot, statistic, dof, p_value) of Pearson's independence test for every slot.

    The counting is distributed; the result has one entry per feature.
    """
    result = ChiSquareTest.test(df, features_col, label, flatten=True).collect()
    return sorted((int(r.featureIndex), float(r.statistic), int(r.degreesOfFreedom),
                   float(r.pValue)) for r in result)


def rank_chi_square(scores: list[tuple], zero_below: float = 1e-12) -> list[tuple]:
    """(slot, statistic, dof, p_value, rank): p-values below ``zero_below`` count as 0;
    rank by ascending p-value, equal p-values by lower slot."""
    cleaned = [(s, stat, dof, 0.0 if p < zero_below else p) for s, stat, dof, p in scores]
    ordered = sorted(cleaned, key=lambda t: (t[3], t[0]))
    return [(*t, i + 1) for i, t in enumerate(ordered)]


def select_slots(df: DataFrame, features_col: str, slots: Sequence[int],
                 output: str = "selected") -> DataFrame:
    """Keep only the given slots of a vector column, in slot order."""
    return VectorSlicer(inputCol=features_col, outputCol=output,
                        indices=sorted(int(s) for s in slots)).transform(df)


def select_chi_square(train: DataFrame, features_col: str, label: str, k: int = 5,
                      output: str = "selected") -> tuple[DataFrame, list[int]]:
    """Keep the ``k`` slots most dependent on ``label`` by chi-square test.

    Slots are ranked by p-value (below 1e-12 counting as 0), ties by lower slot; the
    reduced vector keeps slot order. Returns the rows with the reduced vector and the
    chosen slots.
    """
    ranked = rank_chi_square(chi_square_scores(train, features_col, label))
    slots = sorted(s for s, *_ in ranked[:k])
    return select_slots(train, features_col, slots, output), slots
