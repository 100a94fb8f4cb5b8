"""Stored tables: reruns replace rather than double, upserts are idempotent and resumable,
quarantine splits the rows."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from tabforge.plans import ingest, passengers
from tabforge.sources import merge_by_key, read_input

from .compare import normalized


def _sorted(df):
    return sorted(normalized(tuple(r) for r in df.collect()).elements(), key=repr)


def test_ingest_twice_leaves_the_same_tables(spark, small_dir, scratch):
    db = f"t_{uuid.uuid4().hex[:8]}"
    first = _sorted(ingest.ingest_passenger_files(spark, small_dir, db, scratch))
    second = ingest.ingest_passenger_files(spark, small_dir, db, scratch)
    assert _sorted(second) == first
    assert spark.table(f"{db}.passenger_pending").count() == read_input(
        spark, small_dir, "passenger_pending").count()


def test_ingest_reads_delimited_exports_with_declared_schema(spark, small_dir, scratch):
    raw = read_input(spark, small_dir, "house_sales")
    raw.write.option("header", "true").csv(f"{scratch}/sales_csv")
    read_input(spark, small_dir, "house_listings").write.option("header", "true").csv(
        f"{scratch}/listings_csv")
    db = f"t_{uuid.uuid4().hex[:8]}"
    stored = ingest.ingest_house_files(spark, small_dir, db, f"{scratch}/out", fmt="csv",
                                       sales=f"{scratch}/sales_csv",
                                       listings=f"{scratch}/listings_csv")
    assert dict(stored.dtypes)["TotalBsmtSF"] == "string"
    assert stored.count() == raw.count()


def test_merge_inserts_updates_and_is_idempotent(spark, scratch):
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k long, v string")
    merge_by_key(first, db, "m", ["k"], scratch)
    delivery = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    once = _sorted(merge_by_key(delivery, db, "m", ["k"], scratch))
    assert once == [(1, "a"), (2, "B"), (3, "c")]
    # A stop part-way leaves an orphan folder behind; the table still points at its
    # committed version, and merging again gives the same table.
    delivery.write.parquet(f"{scratch}/m/version=orphan")
    assert _sorted(merge_by_key(delivery, db, "m", ["k"], scratch)) == once


def test_small_merge_leaves_untouched_buckets_as_they_are(spark, scratch):
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    rows = spark.range(1000).selectExpr("id as k", "'old' as v")
    before = set(merge_by_key(rows, db, "m", ["k"], scratch, buckets=16).inputFiles())
    assert len(before) == 16
    out = merge_by_key(spark.createDataFrame([(7, "new"), (None, "new")], "k long, v string"), db,
                       "m", ["k"], scratch)
    assert len(before & set(out.inputFiles())) >= 14
    assert out.count() == 1001 and {r.k for r in out.where("v = 'new'").collect()} == {7, None}
    # Nothing delivered changes nothing, and a table may begin empty.
    assert merge_by_key(rows.limit(0), db, "m", ["k"], scratch).count() == 1001
    assert merge_by_key(rows.limit(0), db, "e", ["k"], scratch).count() == 0
    assert merge_by_key(rows, db, "e", ["k"], scratch).count() == 1000


def test_merges_of_different_folders_stay_apart(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir, small_dir):
        passengers_delivered = read_input(spark, folder, "passenger_manifest")
        assert ingest.merge_passenger_delivery(spark, folder).count() == (
            passengers_delivered.select("PassengerID").distinct().count())


def test_merge_delivery_has_one_row_per_passenger(spark, odd_dir, scratch):
    db = f"t_{uuid.uuid4().hex[:8]}"
    out = ingest.merge_passenger_delivery(spark, odd_dir, db, scratch)
    ids = out.groupBy("PassengerID").count()
    assert ids.where("count > 1").count() == 0
    assert out.count() == read_input(spark, odd_dir, "passenger_manifest").select(
        "PassengerID").distinct().count()


def test_quarantine_splits_valid_and_failing_rows(spark, odd_dir, scratch):
    db = f"t_{uuid.uuid4().hex[:8]}"
    reasons = passengers.quarantine_unmapped_passengers(spark, odd_dir, db, scratch)
    valid = spark.table(f"{db}.passenger_manifest")
    failing = spark.table(f"{db}.passenger_quarantine")
    total = read_input(spark, odd_dir, "passenger_manifest").count()
    assert valid.count() + failing.count() == total
    assert valid.join(reasons, "PassengerID", "inner").count() == 0
    assert valid.where(~F.col("Sex").isin("female", "male")).count() == 0


def test_latest_version_skips_incomplete_versions(spark, scratch):
    from tabforge.sources.versions import latest_version, new_version
    assert latest_version(spark, f"{scratch}/out") is None
    first = new_version(f"{scratch}/out")
    spark.range(3).write.parquet(first)
    second = new_version(f"{scratch}/out")
    spark.range(5).write.parquet(second)
    assert first < second
    assert latest_version(spark, f"{scratch}/out") == second
    # A version whose write never committed holds no data files and is never picked.
    spark.range(1).limit(0).write.parquet(f"{new_version(f'{scratch}/out')}/_temporary")
    assert latest_version(spark, f"{scratch}/out") == second
    assert spark.read.parquet(latest_version(spark, f"{scratch}/out")).count() == 5
