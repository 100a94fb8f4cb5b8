"""Readers for delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.sources.schemas import SCHEMAS, schema_of


# Exports have a header row and write a quote inside quoted text as two quotes.
CSV_OPTIONS = {"header": "true", "escape": '"'}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             **options) -> DataFrame:
    """Read delimited files with a header row.

    With ``schema`` the reader skips inference and keeps text columns as text; without it
    Spark infers types in an extra pass over the files.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def read_delivered(spark: SparkSession, path: str, schema: T.StructType,
                   fmt: str = "parquet", **options) -> DataFrame:
    """Read one delivered file (or folder of files) with its declared schema."""
    if fmt == "csv":
        return read_csv(spark, path, schema, **options)
    reader = spark.read.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str,
               source: str | None = None) -> DataFrame:
    """Read a delivered Parquet table from ``data_dir`` with its declared schema.

    ``source`` names another place for it: a path, which has a slash, or a stored table such
    as ``models.passengers``.
    """
    if source and "/" not in source:
        return spark.table(source)
    return read_delivered(spark, source or table_path(data_dir, table), schema_of(table))


def read_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """What ``source`` names: a delivered table of ``data_dir``, a file or folder (it has a slash;
    delimited if it ends in ``.csv``, else Parquet) or a stored table such as ``models.passengers``."""
    if source in SCHEMAS:
        return read_input(spark, data_dir, source)
    if "/" not in source:
        return spark.table(source)
    if source.rstrip("/").endswith(".csv"):
        return read_csv(spark, source)
    return spark.read.parquet(source)


def delivered_files(*inputs: DataFrame) -> list[tuple]:
    """Number and digest of the files behind each of ``inputs``, by name, size and time.

    They change whenever files are added or replaced. No column of the data is read.
    """
    found = []
    for df in inputs:
        files = df.select("_metadata.file_path", "_metadata.file_size",
                          "_metadata.file_modification_time").distinct()
        found.append(tuple(files.agg(F.count("*"), F.sum(
            F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()))
    return found
