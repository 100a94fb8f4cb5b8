"""Projection and per-row column operators.

Each operator is a single ``select`` (one Project node), so long chains of column changes
do not stack projections and every expression stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions import as_col, flag, recode


def select_columns(df: DataFrame, cols: Iterable[str] | None = None,
                   rename: Mapping[str, str] | None = None) -> DataFrame:
    """Project all or the listed columns, renaming some of them."""
    rename = dict(rename or {})
    names = list(cols) if cols is not None else df.columns
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in names])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*cols)


def _replace(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace or append columns in one projection, keeping column order."""
    out = [exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns]
    out += [e.alias(c) for c, e in exprs.items() if c not in df.columns]
    return df.select(*out)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast named columns in place; values that do not convert become null."""
    exprs = {}
    for c, t in types.items():
        if t in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
            # Text such as '1.7' is null when cast straight to an integer; go through double.
            exprs[c] = F.col(c).try_cast("double").try_cast(t)
        else:
            exprs[c] = F.col(c).try_cast(t)
    return _replace(df, exprs)


def cast_all(df: DataFrame, dtype: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Cast every column except ``exclude`` to ``dtype`` in one projection."""
    skip = set(exclude)
    return df.select(*[F.col(c) if c in skip else F.col(c).try_cast(dtype).alias(c)
                       for c in df.columns])


def cast_all_double(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Every column except ``exclude`` as double; text that is not a number becomes null."""
    return cast_all(df, "double", exclude)


def cast_all_boolean(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Every column except ``exclude`` as boolean: 0 is false, other numbers true."""
    return cast_all(df, "boolean", exclude)


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Substitute exact text values of ``col``; unmapped values and null pass unchanged."""
    return _replace(df, {col: recode(col, mapping)})


def derive_flag(df: DataFrame, name: str, condition: Column) -> DataFrame:
    """Add a 0/1 column that is 1 where ``condition`` holds (null counts as not holding)."""
    return _replace(df, {name: flag(condition)})


def add_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Add a literal column, such as an all-zero baseline prediction."""
    return _replace(df, {name: F.lit(value)})


def lowercase_columns(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Lower-case the listed (default: all) columns as text; numbers become text first."""
    names = set(cols) if cols is not None else set(df.columns)
    return df.select(*[F.lower(F.col(c).cast("string")).alias(c) if c in names else F.col(c)
                       for c in df.columns])


def multiply_columns(df: DataFrame, cols: Iterable[str], by: str,
                     suffix: str = "_x") -> DataFrame:
    """Append the product of each listed column with ``by`` as ``<col><suffix>``."""
    return _replace(df, {c + suffix: F.col(c) * F.col(by) for c in cols})


def interactions_long(df: DataFrame, key: str, cols: list[str], by: str,
                      name_col: str = "feature", value_col: str = "product") -> DataFrame:
    """One row per (key, column) with the column's product with ``by`` (null if either is)."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col),
                               (F.col(c) * F.col(by)).cast("double").alias(value_col))
                      for c in cols])
    return df.select(F.col(key), F.inline(pairs))


def count_positive(cols: Iterable[str | Column]) -> Column:
    """Number of the given values on a row that are strictly above 0; nulls do not count."""
    total = None
    for c in cols:
        term = F.when(as_col(c) > 0, F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0)


def count_positive_features(df: DataFrame, vector_col: str, name: str = "positives"
                            ) -> DataFrame:
    """Count, per row, the entries of a vector column strictly above 0."""
    from pyspark.ml.functions import vector_to_array
    arr = vector_to_array(F.col(vector_col))
    return _replace(df, {name: F.size(F.filter(arr, lambda x: x > 0))})
