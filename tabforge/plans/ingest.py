"""Loading delivered files into raw tables, keyed upserts and the raw missing report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.operators.profile import missing_report
from tabforge.session import job_dir
from tabforge.sources import (ensure_database, merge_by_key, read_delivered, read_input,
                              replace_table, schema_of, table_path)

DATABASE = "tabforge_raw"


def ingest_files(spark: SparkSession, files: dict[str, tuple[str, str]], database: str,
                 output: str, fmt: str = "parquet", **options) -> dict[str, DataFrame]:
    """Replace one raw table per delivered file and return the stored tables.

    ``files`` maps a table name to (path, schema table name). Each file is read with its
    declared schema, so text stays text byte for byte and nothing is inferred. Rerunning
    leaves the same tables.
    """
    ensure_database(spark, database, f"{output}/_db/{database}.db")
    stored = {}
    for name, (path, schema_name) in files.items():
        df = read_delivered(spark, path, schema_of(schema_name), fmt, **options)
        stored[name] = replace_table(df, database, name, f"{output}/{name}")
    return stored


def ingest_passenger_files(spark: SparkSession, data_dir: str, database: str = DATABASE,
                           output: str | None = None, fmt: str = "parquet",
                           labeled: str | None = None, pending: str | None = None
                           ) -> DataFrame:
    """Load the labeled and pending passenger files into raw tables; return the labeled one.

    ``labeled`` and ``pending`` override the input locations (for example delimited
    exports with ``fmt='csv'``).
    """
    output = output or job_dir(spark, "ingest_passenger_files", data_dir)
    files = {
        "passenger_manifest": (labeled or table_path(data_dir, "passenger_manifest"),
                               "passenger_manifest"),
        "passenger_pending": (pending or table_path(data_dir, "passenger_pending"),
                              "passenger_pending"),
    }
    options = {"header": "true"} if fmt == "csv" else {}
    return ingest_files(spark, files, database, output, fmt, **options)["passenger_manifest"]


def ingest_house_files(spark: SparkSession, data_dir: str, database: str = DATABASE,
                       output: str | None = None, fmt: str = "parquet",
                       sales: str | None = None, listings: str | None = None) -> DataFrame:
    """Load the house sale and listing files into raw tables; return the sales table."""
    output = output or job_dir(spark, "ingest_house_files", data_dir)
    files = {
        "house_sales": (sales or table_path(data_dir, "house_sales"), "house_sales"),
        "house_listings": (listings or table_path(data_dir, "house_listings"),
                           "house_listings"),
    }
    options = {"header": "true"} if fmt == "csv" else {}
    return ingest_files(spark, files, database, output, fmt, **options)["house_sales"]


def merge_passenger_delivery(spark: SparkSession, data_dir: str, database: str = DATABASE,
                             output: str | None = None, delivery: str | None = None,
                             table: str | None = None) -> DataFrame:
    """Upsert the labeled delivery into the stored raw table keyed by PassengerID.

    New keys are inserted, stored keys updated; merging the same delivery again, or after a
    stop part-way, leaves the same table. Without ``table`` and ``output``, every folder of
    delivered tables has a merged table of its own; name one to merge deliveries of several.
    """
    folder = job_dir(spark, "merge_passenger_delivery", data_dir)
    if table is None:
        table = "passenger_manifest_merged" + ("" if output else "_" + folder.rsplit("/", 1)[-1])
    output = output or folder
    ensure_database(spark, database, f"{output}/_db/{database}.db")
    path = delivery or table_path(data_dir, "passenger_manifest")
    incoming = read_delivered(spark, path, schema_of("passenger_manifest"))
    return merge_by_key(incoming, database, table, ["PassengerID"], f"{output}/tables")


def raw_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaN values and placeholder text per column of the four raw tables."""
    reports = [missing_report(read_input(spark, data_dir, t), t)
               for t in ("passenger_manifest", "passenger_pending", "house_sales",
                         "house_listings")]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
