"""Joins against small, derived tables, the two-key value lookup, nearest rows and group totals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.ordering import count_before


def join_small(left: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left",
               null_safe: bool = False) -> DataFrame:
    """Join ``left`` with a derived table on ``keys``.

    Spark broadcasts the table when its measured size is below the session's limit; otherwise
    it shuffles both sides and splits skewed partitions.
    With ``null_safe`` a null key matches a null key (a null group is its own group).
    The result keeps the columns of ``left`` followed by the other columns of ``small``.
    """
    if not null_safe:
        extra = [c for c in small.columns if c not in keys]
        return left.join(small, on=list(keys), how=how).select(*left.columns, *extra)
    renamed = {k: f"_right_{i}" for i, k in enumerate(keys)}
    right = small.select(*[F.col(c).alias(renamed.get(c, c)) for c in small.columns])
    cond = [left[k].eqNullSafe(right[renamed[k]]) for k in keys]
    return left.join(right, on=cond, how=how).drop(*renamed.values())


def lookup_value(df: DataFrame, table: DataFrame, keys: Sequence[str], value: str,
                 output: str) -> DataFrame:
    """Give every row of ``df`` the smallest non-null ``value`` of ``table`` matching on
    all ``keys``.

    Every row of ``df`` is kept exactly once: the table is first reduced to one row per key
    (partial aggregation absorbs duplicate and hot keys before any shuffle). A null key,
    no match, or only null values give null.
    """
    reduced = (table.where(F.col(value).isNotNull())
               .groupBy(*keys).agg(F.min(value).alias(output)))
    for k in keys:
        reduced = reduced.where(F.col(k).isNotNull())
    return join_small(df, reduced, keys, how="left")


def join_nearest(df: DataFrame, table: DataFrame, keys: Sequence[str], value: str, k: int,
                 tie: str, columns: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows of ``table`` nearest in ``value`` to every row of ``df``, among those with
    the same ``keys``.

    One row per row of ``df`` and found row: the columns of ``df``, ``rank`` (from 1), ``gap`` (the
    absolute difference), ``tie`` (equal gaps go by its lowest value) and ``columns``. Null keys
    and values match nothing; rows without a match give no row.

    No pairs are built beyond ``2 * k`` values for every different one asked for. Values of both
    sides are sorted together; those of ``table`` are numbered, and a value asked for learns how
    many come before it, which names its neighbours. So one key with most rows is spread like any.
    """
    known = [F.col(c).isNotNull() for c in (*keys, value)]
    table, asked = table.where(reduce(Column.__and__, known)), df.where(reduce(Column.__and__, known))
    # Of rows with the same value, only the first k can be among the nearest.
    place = F.row_number().over(Window.partitionBy(*keys, value).orderBy(tie))
    levels = (table.withColumn("_place", place).where(F.col("_place") <= k)
              .groupBy(*keys, value).agg(F.collect_list(F.struct(tie, *columns)).alias("_rows")))
    asked = asked.select(*keys, value).distinct().withColumn(
        "_rows", F.lit(None).cast(levels.schema["_rows"].dataType))
    held = F.col("_rows").isNotNull()
    # A value asked for stands before the equal value of the table.
    numbered = count_before(levels.unionByName(asked), [*keys, value, held], held, "_number")
    near = numbered.where(~held).select(*keys, F.col(value).alias("_asked"), F.explode(
        F.sequence(F.col("_number") - k, F.col("_number") + k - 1)).alias("_number"))
    gap = F.abs(F.col(value) - F.col("_asked")).alias("gap")
    rows = F.transform("_rows", lambda r: F.struct(gap, *[r[c].alias(c) for c in (tie, *columns)]))
    found = (near.join(numbered.where(held), [*keys, "_number"])
             .groupBy(*keys, "_asked")
             .agg(F.slice(F.array_sort(F.flatten(F.collect_list(rows))), 1, k).alias("_found"))
             .withColumnRenamed("_asked", value))
    return (df.join(found, [*keys, value])
            .select(*[df[c] for c in df.columns], F.posexplode("_found").alias("_rank", "_row"))
            .select(*df.columns, (F.col("_rank") + 1).alias("rank"), "_row.*"))


def with_others(df: DataFrame, keys: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """Add totals over the other rows of each row's group.

    ``totals`` maps a new column to what each row adds to it; a row's own part is left out, so
    a label can be summed up without telling a row its own. Null keys form groups of their own.
    The groups are summed before they are joined back, which keeps a large group out of one task.
    Groups of a single row are not joined back: their row is all there is to sum.
    """
    sums = df.groupBy(*keys).agg(F.count("*").alias("_rows"), *[
        F.sum(part).alias(f"_all_{name}") for name, part in totals.items()]).where("_rows > 1")
    joined = join_small(df, sums.drop("_rows"), keys, null_safe=True)
    return joined.select(*df.columns, *[(F.coalesce(f"_all_{name}", part) - part).alias(name)
                                        for name, part in totals.items()])
