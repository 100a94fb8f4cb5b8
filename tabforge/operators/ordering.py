"""Sorting, numbering, limits and random splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions import as_col
from tabforge.session import checkpoint_base

# Low 33 bits of monotonically_increasing_id: the row's place inside its partition.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def _orders(keys: Sequence[str | Column]) -> list[Column]:
    return [as_col(k).asc_nulls_first() if isinstance(k, str) else k for k in keys]


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Ascending sort on several keys, nulls first (a range-partitioned global sort)."""
    return df.orderBy(*_orders(keys))


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None
               ) -> DataFrame:
    """The first ``n`` rows in the given order (a per-partition top-n, then a merge)."""
    if order_by:
        return df.orderBy(*_orders(order_by)).limit(n)
    return df.limit(n)


def assign_positions(df: DataFrame, keys: Sequence[str | Column], name: str = "position"
                     ) -> DataFrame:
    """Number rows 1..n in the order of ``keys`` (which should make the order total).

    A window over the whole table would put every row into one task. Instead the rows are
    range-partitioned and sorted; each partition's row count (a table with one row per
    partition) gives its starting offset, and a row's position is that offset plus its
    place inside the partition. The partitioned rows are checkpointed, so that both are
    taken from the same partitions.
    """
    orders = _orders(keys)
    ranged = (df.repartitionByRange(*orders).sortWithinPartitions(*orders)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit(_ROW_IN_PARTITION_MASK))))
    checkpoint_base(df.sparkSession)
    ranged = ranged.checkpoint()
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(
        F.col("_pid").alias("_spid"),
        F.coalesce(F.sum("_size").over(Window.partitionBy(F.lit(0)).orderBy("_pid")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    # One row per partition: a bounded table, safe to broadcast.
    joined = ranged.join(F.broadcast(starts), ranged["_pid"] == starts["_spid"])
    position = (F.col("_start") + F.col("_row") + F.lit(1)).cast("bigint").alias(name)
    return joined.select(position, *[F.col(c) for c in df.columns])


def count_before(df: DataFrame, keys: Sequence[str | Column], counted: Column, name: str
                 ) -> DataFrame:
    """For every row, how many rows before it in the order of ``keys`` meet ``counted``.

    As in ``assign_positions``, rows are range-partitioned, so no key is gathered in one task:
    a row's count is that of earlier partitions plus that within its own.
    """
    orders = _orders(keys)
    checkpoint_base(df.sparkSession)
    ranged = (df.withColumn("_counted", counted.cast("long")).repartitionByRange(*orders)
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    # One row per partition.
    earlier = Window.partitionBy(F.lit(0)).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_pid").agg(F.sum("_counted").alias("_size")).select(
        "_pid", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_pid").orderBy(*orders).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum("_counted").over(inside), F.lit(0))
    return ranged.withColumn("_local", local).join(F.broadcast(starts), "_pid").select(
        *df.columns, (F.col("_start") + F.col("_local")).alias(name))


def split_rows(df: DataFrame, keys: Sequence[str], train_fraction: float = 0.7,
               seed: int = 42, side: str = "side",
               names: tuple[str, str] = ("train", "holdout")) -> DataFrame:
    """Tag each row independently: ``names[0]`` with probability ``train_fraction``.

    The tag is a hash of the seed, the row's ``keys`` and its number among the rows that share
    them, so copies are split independently and the same seed gives the same split however
    the input is partitioned. Rows with equal keys must be copies of each other.
    """
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    share = F.pmod(F.xxhash64(F.lit(seed), *keys, copy), F.lit(1 << 32)) / F.lit(float(1 << 32))
    return df.withColumn(side, F.when(share < F.lit(train_fraction), F.lit(names[0]))
                         .otherwise(F.lit(names[1])))


def split_by_key(df: DataFrame, key: str, train_fraction: float = 0.7, seed: int = 42,
                 side: str = "side", names: tuple[str, str] = ("train", "holdout")
                 ) -> DataFrame:
    """Tag rows by a hash of their key, independent of partitioning (copies stay together)."""
    bucket = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))),
                                1, 8), 16, 10).cast("double") / F.lit(float(1 << 32))
    return df.withColumn(side, F.when(bucket < F.lit(train_fraction), F.lit(names[0]))
                         .otherwise(F.lit(names[1])))
