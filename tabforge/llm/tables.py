"""Reading, storing and filtering document tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.session import checkpoint_base


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for one intermediate table, in storage that every executor reaches."""
    return f"{checkpoint_base(spark)}/tabforge/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then see the same rows however often they read them or recompute a lost
    task, and Spark knows the table's size when it chooses a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str) -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def keep_documents(docs: DataFrame, kept: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` named by ``kept``, with their columns unchanged.

    ``kept`` has one row per document to keep: ``doc_id``, ``text_sha256`` and ``copies``,
    the number of rows that repeat both. Such repeats come back as one row.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("row_id"),
                       F.sha2(text_of(text_column), 256).alias("row_hash"))
    found = rows.join(kept, F.col("row_id").eqNullSafe(F.col("doc_id"))
                      & (F.col("row_hash") == F.col("text_sha256")))
    once = found.filter("copies = 1").select("row.*")
    repeated = found.filter("copies > 1").groupBy("row_id", "row_hash").agg(
        F.first("row").alias("row")).select("row.*")
    return once.unionByName(repeated)
