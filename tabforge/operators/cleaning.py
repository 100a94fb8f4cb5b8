"""Missing-value operators: filters and fills."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions import lookup_rules, missing


def _is_floating(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def missing_condition(df: DataFrame, col: str) -> Column:
    """Null, or NaN for floating-point columns."""
    return missing(col, _is_floating(df, col))


def rows_with_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is missing (null, or NaN for floating point)."""
    return df.where(missing_condition(df, col))


def drop_missing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove rows missing a value in any of ``cols``.

    The filter is written as ``isNotNull`` terms so Parquet scans receive it as pushed
    filters (``dropna`` builds a predicate the scan cannot use).
    """
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        if _is_floating(df, c):
            term = term & ~F.isnan(F.col(c))
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill missing values (null, and NaN for floating point) per column.

    The fill takes the column's type, as ``fillna`` does: 2.9 filled into an integer
    column becomes 2.
    """
    out = []
    for c in df.columns:
        if c in values:
            dtype = df.schema[c].dataType
            out.append(F.when(missing_condition(df, c), F.lit(values[c]).cast(dtype))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def fill_by_rules(df: DataFrame, col: str, keys: list[str], rules: Mapping[tuple, float],
                  sentinel: float | None = None) -> DataFrame:
    """Fill ``col`` from constants keyed on ``keys``.

    Without ``sentinel``, missing values take the rule for their keys and stay missing when
    no rule matches. With ``sentinel``, missing values first become the sentinel and then
    every value equal to it is replaced by its rule, so unmatched keys keep the sentinel and
    a real value equal to the sentinel is overwritten.
    """
    value = F.col(col)
    rule = lookup_rules(keys, rules)
    if sentinel is None:
        filled = F.when(missing_condition(df, col), rule).otherwise(value)
    else:
        base = F.when(missing_condition(df, col), F.lit(sentinel)).otherwise(value)
        filled = F.when(base == F.lit(sentinel), F.coalesce(rule, F.lit(sentinel))
                        ).otherwise(base)
    dtype = df.schema[col].dataType
    return df.select(*[filled.cast(dtype).alias(c) if c == col else F.col(c)
                       for c in df.columns])
