"""Group quantiles: approximate (mergeable sketch) and exact lower quantiles.

The approximate path is Spark's ``percentile_approx``: each partition builds a small sketch
per group and the sketches merge, so memory per group is bounded by the accuracy, not by
the group's size.

The exact path narrows the range that holds each group's quantile. Every pass counts the group's
values per bin of that range and goes on with the bin in which the wanted rank falls, until only one
value is left. Counts are added up before any shuffle, so a pass moves at most a bin's count per
group and task, however large a group is, and no values are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions import nan_to_null
from tabforge.operators.joins import join_small
from tabforge.session import checkpoint_base

BINS = 1024
_LARGEST = 1.7976931348623157e308


def _present(df: DataFrame, value: str):
    col = F.col(value)
    if isinstance(df.schema[value].dataType, (T.DoubleType, T.FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def _present_values(df: DataFrame, value: str) -> DataFrame:
    return df.where(_present(df, value))


def approx_group_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                           quantiles: Sequence[float], names: Sequence[str],
                           accuracy: int = 100_000, count_name: str | None = None
                           ) -> DataFrame:
    """Approximate quantiles of ``value`` per group; null and NaN values are left out.

    The rank error is at most n / ``accuracy`` for a group of n values.
    """
    v = nan_to_null(value) if isinstance(df.schema[value].dataType,
                                         (T.DoubleType, T.FloatType)) else F.col(value)
    aggs = [F.percentile_approx(v, list(quantiles), accuracy).alias("_q")]
    if count_name:
        aggs.append(F.count(v).alias(count_name))
    grouped = _present_values(df, value).groupBy(*keys).agg(*aggs)
    extra = [count_name] if count_name else []
    return grouped.select(*keys, *extra,
                          *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def exact_lower_quantile(df: DataFrame, keys: Sequence[str], value: str, q: float = 0.5,
                         out: str = "quantile", count_name: str = "n",
                         weight: str | None = None) -> DataFrame:
    """Exact lower quantile of ``value`` per group of ``keys``, as a double.

    The result is the smallest value v of the group such that at least ``q`` of the group's
    values are at most v (for 1, 2, 3, 4 and q = 0.5 that is 2). Null and NaN values are
    left out; groups without values give no row. Null keys form their own groups.
    ``count_name`` holds the number of values of the group. With ``weight``, each row
    stands for that many copies of its value (rows already counted per distinct value).

    ``df`` is read once for the ranges and then once per pass, of which two or three are usual.
    """
    if not keys:
        everything = df.withColumn("_all", F.lit(0))
        return exact_lower_quantile(everything, ["_all"], value, q, out, count_name, weight).drop("_all")
    keys = list(keys)
    checkpoint_base(df.sparkSession)
    rows = _present_values(df, value).select(
        *keys, F.col(value).cast("double").alias("_value"),
        (F.col(weight) if weight else F.lit(1)).cast("long").alias("_copies"))
    ranges = rows.groupBy(*keys).agg(F.sum("_copies").alias("_n"), F.min("_value").alias("_low"),
                                     F.max("_value").alias("_high"))
    ranges = ranges.withColumn("_rank", F.greatest(F.ceil(F.col("_n") * F.lit(q)), F.lit(1)))
    columns = [*keys, "_n", "_rank", "_low", "_high"]
    ranges = ranges.select(columns).checkpoint()
    while not (wide := ranges.where("_low < _high")).isEmpty():
        ranges = ranges.where("_low = _high").union(
            _narrow(rows, wide, keys).select(columns)).checkpoint()
    return ranges.select(*keys, F.col("_n").alias(count_name), F.col("_low").alias(out))


def _narrow(rows: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Each group's range cut down to the bin of the wanted rank, and the rank within it.

    The ends of a range have bins of their own, so every pass gets further, infinite ends included.
    """
    inside = join_small(rows, ranges, keys, "inner", null_safe=True).where(
        F.col("_value").between(F.col("_low"), F.col("_high")))
    low, high = F.greatest("_low", F.lit(-_LARGEST)), F.least("_high", F.lit(_LARGEST))
    share = (F.col("_value") / 2 - low / 2) / (high / 2 - low / 2)
    number = (F.when(F.col("_value") == F.col("_low"), F.lit(-1))
              .when(F.col("_value") == F.col("_high"), F.lit(BINS))
              .otherwise(F.least(F.floor(share * BINS), F.lit(BINS - 1)))).cast("int")
    bins = inside.groupBy(*keys, "_n", "_rank", number.alias("_bin")).agg(
        F.sum("_copies").alias("_count"), F.min("_value").alias("_low"),
        F.max("_value").alias("_high"))
    upto = F.sum("_count").over(Window.partitionBy(*keys).orderBy("_bin"))
    before = F.col("_upto") - F.col("_count")
    return bins.withColumn("_upto", upto).where(
        (before < F.col("_rank")) & (F.col("_rank") <= F.col("_upto"))).withColumn(
        "_rank", F.col("_rank") - before)
