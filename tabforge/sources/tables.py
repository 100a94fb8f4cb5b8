"""Catalog tables: databases, replacement, SQL over views and keyed upserts."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_BUCKETS = 64
_BUCKET_FILE = re.compile(r"(.*/buckets=(\d+))/(version=[^/]+/key_bucket=(\d+))/[^/]+$")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, name: str) -> str:
    """Database-qualified name, so a temporary view of the same name never hides it."""
    return f"{_quote(database)}.{_quote(name)}"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if missing, with its files under ``location`` when given."""
    sql = f"CREATE DATABASE IF NOT EXISTS {_quote(database)}"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def read_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Scan a stored table of ``database``."""
    return spark.table(qualified(database, name))


def table_exists(spark: SparkSession, database: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{name}")


def query_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Answer the question ``sql``, which reads each frame under its keyword name.

    The names hold for this question alone: they hide stored tables and views of the same name
    while it is read, and leave no views in the session.
    """
    views = {name: f"view_{uuid.uuid4().hex}" for name in frames}
    for name, view in views.items():
        frames[name].createTempView(view)
    bound = ", ".join(f"{_quote(name)} AS (SELECT * FROM {view})" for name, view in views.items())
    try:
        question = sql.strip().rstrip(";")
        return spark.sql(f"WITH {bound} SELECT * FROM (\n{question}\n)" if bound else question)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def _point_table(spark: SparkSession, database: str, name: str, location: str,
                 schema, fmt: str) -> None:
    """Make ``database.name`` an external table over ``location`` in one catalog step."""
    full = qualified(database, name)
    if table_exists(spark, database, name):
        stored = [(f.name, f.dataType) for f in spark.table(full).schema.fields]
        if stored == [(f.name, f.dataType) for f in schema.fields]:
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
            spark.catalog.refreshTable(full)
            return
        # A changed schema needs a new definition; dropping an external table keeps files.
        spark.sql(f"DROP TABLE {full}")
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {full} ({columns}) USING {fmt} LOCATION '{location}'")


def replace_table(df: DataFrame, database: str, name: str, path: str | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Replace the stored table ``database.name`` with ``df`` and return the stored table.

    With ``path`` the rows go to a new version folder below it and the table is then
    pointed at that folder in one catalog step: readers see the old or the new table, never
    a half-written one, and no earlier files are deleted. Without ``path`` Spark manages the
    table's folder and overwrites it. Rerunning with the same input leaves the same table,
    never a doubled one.
    """
    spark = df.sparkSession
    if not path:
        df.write.mode("overwrite").format(fmt).saveAsTable(qualified(database, name))
        return read_table(spark, database, name)
    version = f"{path.rstrip('/')}/version={uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).save(version)
    _point_table(spark, database, name, version, df.schema, fmt)
    return read_table(spark, database, name)


def _bucket_folders(stored: DataFrame) -> tuple[str | None, int, dict[int, str]]:
    """Where a merged table lies, its number of buckets, and every bucket's folder in there."""
    found = [_BUCKET_FILE.match(unquote(path)).groups() for path in stored.inputFiles()]
    base, buckets = found[0][:2] if found else (None, 0)
    return base, int(buckets), {int(bucket): folder for _, _, folder, bucket in found}


def _point_view(spark: SparkSession, database: str, name: str, base: str, folders: dict[int, str],
                schema) -> None:
    """Make ``database.name`` read these folders below ``base``, in one catalog step."""
    if folders:
        columns = ", ".join(_quote(f.name) for f in schema.fields)
        source = f"SELECT {columns} FROM parquet.`{base}/{{{','.join(sorted(folders.values()))}}}`"
    else:
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote(f.name)}"
                          for f in schema.fields)
        source = f"SELECT {empty} WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(database, name)} AS {source}")


def merge_by_key(delivery: DataFrame, database: str, name: str, keys: list[str],
                 root: str, buckets: int = KEY_BUCKETS) -> DataFrame:
    """Upsert ``delivery`` into the merged table ``database.name`` keyed on ``keys``.

    Keys not yet stored are inserted and stored keys take the delivered values; copies of a
    key inside the delivery are assumed identical and collapse to one row.

    Rows lie in ``buckets`` folders by a hash of their key, below ``root``; the first merge settles
    both. A merge reads and rewrites only the buckets that the delivery has keys of. They go to new
    folders, and the table, a view over one folder per bucket, is then switched in
    one catalog step: a job stopped part-way leaves the previous table intact, and a rerun of the
    same delivery gives the same table. Earlier folders are kept as older versions.
    """
    spark = delivery.sparkSession
    base, folders, schema = None, {}, delivery.schema
    if table_exists(spark, database, name):
        stored = read_table(spark, database, name)
        schema = stored.schema
        base, settled, folders = _bucket_folders(stored)
        buckets = settled or buckets
    base = base or f"{root.rstrip('/')}/{name}/buckets={buckets}"
    columns = [f.name for f in schema.fields]
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("key_bucket")
    incoming = delivery.dropDuplicates(keys).select(*columns, bucket)
    touched = sorted(row[0] for row in delivery.select(bucket).distinct().collect())
    merged = incoming
    if old := [f"{base}/{folders[b]}" for b in touched if b in folders]:
        before = spark.read.schema(schema).parquet(*old).select(*columns, bucket)
        changed = incoming.select(*[F.col(k).alias(f"_new_{i}") for i, k in enumerate(keys)])
        kept = before.join(changed, [before[k].eqNullSafe(changed[f"_new_{i}"])
                                     for i, k in enumerate(keys)], "left_anti")
        merged = kept.unionByName(incoming)
    version = f"version={uuid.uuid4().hex}"
    merged.repartition("key_bucket").write.mode("errorifexists").partitionBy("key_bucket").parquet(
        f"{base}/{version}")
    folders |= {b: f"{version}/key_bucket={b}" for b in touched}
    _point_view(spark, database, name, base, folders, schema)
    return read_table(spark, database, name)
