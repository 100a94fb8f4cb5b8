"""Streaming jobs across batches and restarts, over landing folders the tests fill."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabforge.operators.profile import column_profile
from tabforge.plans import survival
from tabforge.sources import read_input
from tabforge.streaming import jobs

from .compare import normalized


def _deliver(df, landing: str, table: str, part: int) -> None:
    """Write one delivery file named like the table into the landing folder."""
    tmp = f"{landing}/_staging_{table}_{part}"
    df.coalesce(1).write.parquet(tmp)
    hadoop = df.sparkSession._jvm.org.apache.hadoop.fs
    fs = hadoop.FileSystem.get(df.sparkSession._jsc.hadoopConfiguration())
    src = [s.getPath() for s in fs.listStatus(hadoop.Path(tmp))
           if s.getPath().getName().endswith(".parquet")][0]
    fs.rename(src, hadoop.Path(f"{landing}/{table}_{part:04d}.parquet"))


def _halves(df):
    return df.where(F.col(df.columns[0]) % 2 == 0), df.where(F.col(df.columns[0]) % 2 == 1)


def test_ingest_stream_appends_each_file_once_across_restarts(spark, odd_dir, scratch):
    manifest = read_input(spark, odd_dir, "passenger_manifest")
    first, second = _halves(manifest)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _deliver(first, landing, "passenger_manifest", 1)
    assert jobs.stream_ingest_passenger_files(spark, odd_dir, "t_stream", out,
                                              landing).count() == first.count()
    # A restart with nothing new adds nothing.
    jobs.stream_ingest_passenger_files(spark, odd_dir, "t_stream", out, landing)
    _deliver(second, landing, "passenger_manifest", 2)
    stored = jobs.stream_ingest_passenger_files(spark, odd_dir, "t_stream", out, landing)
    assert normalized(map(tuple, stored.collect())) == normalized(
        map(tuple, manifest.collect()))


def test_dedupe_stream_keeps_one_row_per_key_across_batches(spark, odd_dir, scratch):
    manifest = read_input(spark, odd_dir, "passenger_manifest")
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _deliver(manifest, landing, "passenger_manifest", 1)
    jobs.stream_dedupe_passengers(spark, odd_dir, out, landing)
    # The same rows delivered again are all seen keys.
    _deliver(manifest, landing, "passenger_manifest", 2)
    kept = jobs.stream_dedupe_passengers(spark, odd_dir, out, landing)
    assert kept.count() == manifest.select("PassengerID").distinct().count()
    assert kept.groupBy("PassengerID").count().where("count > 1").count() == 0


def test_running_counts_and_profile_equal_batch_results(spark, odd_dir, scratch):
    manifest = read_input(spark, odd_dir, "passenger_manifest")
    flags = read_input(spark, odd_dir, "flag_matrix")
    landing = f"{scratch}/landing"
    for i, half in enumerate(_halves(manifest)):
        _deliver(half, landing, "passenger_manifest", i)
        counts = jobs.stream_survival_counts(spark, odd_dir, f"{scratch}/counts", landing)
    for i, half in enumerate(_halves(flags)):
        _deliver(half, landing, "flag_matrix", i)
        profile = jobs.stream_flag_column_profile(spark, odd_dir, f"{scratch}/prof", landing)
    want = manifest.groupBy("Pclass", "Sex").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count(F.when(F.col("Survived") == 1, 1)).alias("survivors"))
    assert sorted(map(tuple, counts.collect()), key=repr) == sorted(
        map(tuple, want.collect()), key=repr)
    cols = ["Target"] + [c for c in flags.columns if c.startswith("Column_")]
    assert sorted(map(tuple, profile.collect())) == sorted(
        map(tuple, column_profile(flags, cols).collect()))


def test_scoring_stream_equals_batch_scores_of_the_saved_model(spark, small_dir, scratch):
    model = survival.train_survival_model(read_input(spark, small_dir, "passenger_manifest"),
                                          depths=(2,), tree_counts=(5,))
    model.pipeline.write().save(f"{scratch}/model")
    pending = read_input(spark, small_dir, "passenger_pending")
    landing = f"{scratch}/landing"
    for i, half in enumerate(_halves(pending)):
        _deliver(half, landing, "passenger_pending", i)
    streamed = jobs.stream_score_pending_passengers(spark, small_dir, f"{scratch}/out",
                                                    landing, model_path=f"{scratch}/model")
    batch = survival.score_pending(model.pipeline, pending)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
