"""Group-statistic imputation: learn a value per group on training rows, fill any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions import present
from tabforge.operators.joins import join_small
from tabforge.operators.quantiles import approx_group_quantiles, exact_lower_quantile


def group_median(df: DataFrame, col: str, keys: Sequence[str], exact: bool = True,
                 name: str = "median", accuracy: int = 100_000) -> DataFrame:
    """Median of present values of ``col`` per group of ``keys`` (null keys form groups).

    Exact gives the lower median, an observed value; approximate uses a mergeable sketch
    whose rank error is at most n / ``accuracy``.
    """
    if exact:
        return exact_lower_quantile(df, keys, col, 0.5, name, "_n").select(*keys, name)
    return approx_group_quantiles(df, keys, col, [0.5], [name], accuracy)


def fill_from_groups(df: DataFrame, values: DataFrame, col: str, keys: Sequence[str],
                     value_col: str) -> DataFrame:
    """Keep present values of ``col``; give missing ones their group's ``value_col``.

    ``values`` holds one row per group; it is broadcast once its size is checked. Groups
    without a value leave the gap null. Column order of ``df`` is kept.
    """
    joined = join_small(df, values.select(*keys, value_col), keys, how="left",
                        null_safe=True)
    filled = F.when(present(col), F.col(col)).otherwise(F.col(value_col))
    return joined.select(*[(filled.alias(c) if c == col else F.col(c)) for c in df.columns])


def impute_group_median(train: DataFrame, df: DataFrame, col: str, keys: Sequence[str],
                        exact: bool = True) -> DataFrame:
    """Fill missing ``col`` in ``df`` with group medians learned only from ``train``."""
    medians = group_median(train, col, keys, exact, "_group_median")
    return fill_from_groups(df, medians, col, keys, "_group_median")
