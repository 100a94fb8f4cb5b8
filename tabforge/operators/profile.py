"""Column profiles computed in one scan.

Every profile is a single aggregation with one set of expressions per column (partial
aggregation on each partition, one tiny final merge), then an ``inline`` that turns the
one-row result into one row per column. A profile of N columns reads the table once,
never N times.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions import nan_to_null, present

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, _NUMERIC) and f.name not in skip]


def stats_aggregates(cols: Sequence[str], stats: dict[str, callable]) -> list[Column]:
    """Aggregate expressions ``stats[s](c)`` for every column, named for ``stats_rows``."""
    return [fn(c).alias(f"_{i}_{s}") for i, c in enumerate(cols) for s, fn in stats.items()]


def stats_rows(one: DataFrame, cols: Sequence[str], stats: dict[str, callable],
               name_col: str = "column_name", label: dict[str, Column] | None = None
               ) -> DataFrame:
    """Turn the one-row result of ``stats_aggregates`` into one row per column."""
    label = label or {}
    rows = F.array(*[
        F.struct(*[v.alias(k) for k, v in label.items()],
                 F.lit(c).alias(name_col),
                 *[F.col(f"_{i}_{s}").alias(s) for s in stats])
        for i, c in enumerate(cols)])
    return one.select(F.inline(rows))


def unpivot_stats(df: DataFrame, cols: Sequence[str], stats: dict[str, callable],
                  name_col: str = "column_name",
                  label: dict[str, Column] | None = None) -> DataFrame:
    """Aggregate ``stats[s](c)`` for every column ``c`` in one pass; one row per column.

    ``stats`` maps an output field name to a function from a column name to an aggregate
    expression. ``label`` adds constant fields (such as a table name) to every row.
    """
    one = df.agg(*stats_aggregates(cols, stats))
    return stats_rows(one, cols, stats, name_col, label)


def profile_stats(df: DataFrame) -> dict[str, callable]:
    """Non-null count, sum (0 when none) and non-zero count; booleans count as 0/1."""
    def val(c):
        col = F.col(c)
        return col.cast("double") if isinstance(df.schema[c].dataType, T.BooleanType) else col

    return {
        "non_null": lambda c: F.count(F.col(c)),
        "total": lambda c: F.coalesce(F.sum(val(c)).cast("double"), F.lit(0.0)),
        "nonzero": lambda c: F.count(F.when(val(c) != 0, F.lit(1))),
    }


def column_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count, sum (0 when none) and non-zero count per column, in one scan.

    Booleans are summed as 0/1, so their sum is the number of true values.
    """
    return unpivot_stats(df, cols, profile_stats(df))


def count_non_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count per column; zeros count."""
    return unpivot_stats(df, cols, {"non_null": lambda c: F.count(F.col(c))})


def sum_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sum per column; booleans count their true values."""
    return column_profile(df, cols).select("column_name", "total")


def count_nonzero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-zero count per column; nulls are not counted."""
    return column_profile(df, cols).select("column_name", "nonzero")


def count_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row counts, overall or per group."""
    if not by:
        return df.agg(F.count(F.lit(1)).alias("rows"))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Typed summary per column: count, mean, sample deviation, min and max.

    Unlike ``DataFrame.describe`` the statistics stay numbers, not text. The deviation is
    null below two values.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    return unpivot_stats(df, cols, {
        "count": lambda c: F.count(F.col(c)),
        "mean": lambda c: F.avg(F.col(c)).cast("double"),
        "stddev": lambda c: F.stddev_samp(F.col(c)).cast("double"),
        "min": lambda c: F.min(F.col(c)).cast("double"),
        "max": lambda c: F.max(F.col(c)).cast("double"),
    })


def present_value_summary(df: DataFrame, cols: Sequence[str],
                          label: dict[str, Column] | None = None) -> DataFrame:
    """Rows, missing (null or NaN) count, and mean, population deviation and max of the
    present values, per column."""
    def value(c):
        return nan_to_null(c) if _is_floating(df, c) else F.col(c)

    def is_missing(c):
        return ~present(c) if _is_floating(df, c) else F.col(c).isNull()

    return unpivot_stats(df, cols, {
        "rows": lambda c: F.count(F.lit(1)),
        "missing": lambda c: F.count(F.when(is_missing(c), F.lit(1))),
        "mean": lambda c: F.avg(value(c)).cast("double"),
        "stddev": lambda c: F.stddev_pop(value(c)).cast("double"),
        "max": lambda c: F.max(value(c)).cast("double"),
    }, label=label)


# Text that counts as a placeholder for a missing value: empty, ASCII white space only
# (space, tab, line feed, carriage return, form feed, vertical tab), or 'NA'.
MISSING_TEXT = r"^[ \t\n\r\f\x0B]*\z"
MISSING_TOKEN = "NA"


def missing_report(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, NaN values (floating point only) and placeholder text."""
    fields = {f.name: f.dataType for f in df.schema.fields}

    def nans(c):
        if isinstance(fields[c], (T.DoubleType, T.FloatType)):
            return F.count(F.when(F.isnan(F.col(c)), F.lit(1)))
        return F.lit(0).cast("bigint")

    def texts(c):
        if isinstance(fields[c], T.StringType):
            col = F.col(c)
            return F.count(F.when(col.rlike(MISSING_TEXT) | (col == F.lit(MISSING_TOKEN)),
                                  F.lit(1)))
        return F.lit(0).cast("bigint")

    return unpivot_stats(df, df.columns, {
        "rows": lambda c: F.count(F.lit(1)),
        "nulls": lambda c: F.count(F.when(F.col(c).isNull(), F.lit(1))),
        "nans": nans,
        "missing_text": texts,
    }, label={"table_name": F.lit(table_name)})


def repeated_keys(df: DataFrame, keys: Sequence[str], name: str = "copies") -> DataFrame:
    """Keys held by more than one row, with their row counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > 1))
