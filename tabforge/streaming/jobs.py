"""Structured Streaming jobs: ingestion, deduplication, running profiles and scoring.

Each job reads files as they land in a folder (single files or folders of part files, with
the declared schema), keeps its progress in a checkpoint folder and writes to a sink that is
exactly-once across restarts: a file sink with its commit log for appended rows, or a
new version of the full result from ``foreachBatch`` for running aggregates. Jobs run with an
``availableNow`` trigger by default: they process every file present and stop; rerunning
from the same checkpoint processes only files that arrived since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.joins import lookup_value
from tabforge.operators.profile import profile_stats, stats_aggregates, stats_rows
from tabforge.plans import price, survival
from tabforge.plans.flags import LABEL as FLAG_LABEL
from tabforge.session import job_dir
from tabforge.sources import delivered_files, ensure_database, read_input, schema_of
from tabforge.sources.files import CSV_OPTIONS
from tabforge.sources.tables import qualified
from tabforge.sources.versions import latest_version, new_version

DATABASE = "tabforge_stream"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landing_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                   fmt: str = "parquet", max_files_per_trigger: int | None = None,
                   **options) -> DataFrame:
    """Stream the files of ``table`` landing in ``folder`` with the table's declared schema.

    ``pattern`` selects entries of the folder, each a file or a folder of part files. By
    default these are ``<table>.<fmt>`` and later deliveries such as ``<table>_0002.<fmt>``.
    """
    reader = spark.readStream.schema(schema_of(table))
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(
        f"{folder.rstrip('/')}/{pattern or table + '{,_[0-9]*}.' + fmt + '*'}")


def _output(spark: SparkSession, job: str, data_dir: str, landing: str | None,
            *tables: str) -> str:
    """Default folder for the progress and result of a stream.

    A landing folder keeps its folder as files arrive. For delivered tables it also depends on
    the files of ``tables``: later deliveries beside them are added to the result, a replaced
    table starts a new one.
    """
    state = None if landing else delivered_files(*(read_input(spark, data_dir, t) for t in tables))
    return job_dir(spark, job, data_dir, landing or data_dir, state=state)


def _finish(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def append_to_files(stream: DataFrame, path: str, checkpoint: str, once: bool = True,
                    fmt: str = "parquet"):
    """Append the stream to a file sink; its commit log makes restarts exactly-once."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        _finish(query)
    return query


def publish_each_batch(stream: DataFrame, path: str, checkpoint: str,
                       reshape: Callable[[DataFrame], DataFrame] | None = None,
                       once: bool = True):
    """Keep a running aggregate: each batch adds the full result as a new version below ``path``.

    The aggregate's state lives in the checkpoint, so a restart resumes the counts; a
    replayed batch adds the same result again. ``read_published`` sees whole results only.
    """
    def write(batch: DataFrame, _batch_id: int) -> None:
        version = new_version(path)
        (reshape(batch) if reshape else batch).write.parquet(f"{version}/rows")
        # Written last: a version that has it is complete.
        batch.sparkSession.range(1).write.parquet(f"{version}/complete")

    writer = (stream.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        _finish(query)
    return query


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result below ``path``; later batches don't change what was read."""
    return spark.read.parquet(f"{latest_version(spark, path, 'complete/part-*')}/rows")


def _register(spark: SparkSession, database: str, name: str, path: str, output: str) -> None:
    """Point the catalog table ``database.name`` at the sink folder ``path``."""
    ensure_database(spark, database, f"{output}/_db/{database}.db")
    full = qualified(database, name)
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(full)


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state in RocksDB (off-heap, spills to local disk) unless the session
    already chose a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def stream_ingest_passenger_files(spark: SparkSession, data_dir: str,
                                  database: str = DATABASE, output: str | None = None,
                                  landing: str | None = None) -> DataFrame:
    """Append labeled passenger files from the landing folder to the raw table, once each."""
    output = output or _output(spark, "stream_ingest_passenger_files", data_dir, landing,
                               "passenger_manifest")
    stream = landing_stream(spark, landing or data_dir, "passenger_manifest")
    append_to_files(stream, f"{output}/table", f"{output}/progress")
    _register(spark, database, "passenger_manifest_raw", f"{output}/table", output)
    return spark.read.schema(schema_of("passenger_manifest")).parquet(f"{output}/table")


def stream_dedupe_passengers(spark: SparkSession, data_dir: str, output: str | None = None,
                             landing: str | None = None) -> DataFrame:
    """Keep the first row of each PassengerID across batches and restarts.

    Seen keys are streaming state (in RocksDB), so a key is dropped in any later batch.
    """
    output = output or _output(spark, "stream_dedupe_passengers", data_dir, landing,
                               "passenger_manifest")
    _use_rocksdb_state(spark)
    stream = landing_stream(spark, landing or data_dir, "passenger_manifest")
    append_to_files(stream.dropDuplicates(["PassengerID"]), f"{output}/table",
                    f"{output}/progress")
    return spark.read.schema(schema_of("passenger_manifest")).parquet(f"{output}/table")


def stream_survival_counts(spark: SparkSession, data_dir: str, output: str | None = None,
                           landing: str | None = None) -> DataFrame:
    """Running passenger and survivor counts per class and raw Sex."""
    output = output or _output(spark, "stream_survival_counts", data_dir, landing,
                               "passenger_manifest")
    stream = landing_stream(spark, landing or data_dir, "passenger_manifest")
    counts = stream.groupBy("Pclass", "Sex").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count(F.when(F.col("Survived") == 1, F.lit(1))).alias("survivors"))
    publish_each_batch(counts, f"{output}/result", f"{output}/progress")
    return read_published(spark, f"{output}/result")


def stream_flag_column_profile(spark: SparkSession, data_dir: str, output: str | None = None,
                               landing: str | None = None) -> DataFrame:
    """Running non-null count, sum and non-zero count of Target and every flag."""
    output = output or _output(spark, "stream_flag_column_profile", data_dir, landing,
                               "flag_matrix")
    stream = landing_stream(spark, landing or data_dir, "flag_matrix")
    cols = [FLAG_LABEL] + [c for c in stream.columns if c not in ("ID", FLAG_LABEL)]
    stats = profile_stats(stream)
    running = stream.agg(*stats_aggregates(cols, stats))
    publish_each_batch(running, f"{output}/result", f"{output}/progress",
                       reshape=lambda batch: stats_rows(batch, cols, stats))
    return read_published(spark, f"{output}/result")


def stream_enrich_probes(spark: SparkSession, data_dir: str, output: str | None = None,
                         landing: str | None = None) -> DataFrame:
    """Enrich arriving probes with distances from the static lookup table."""
    output = output or _output(spark, "stream_enrich_probes", data_dir, landing,
                               "distance_probes", "distance_lookup")
    probes = landing_stream(spark, landing or data_dir, "distance_probes")
    lookup = read_input(spark, data_dir, "distance_lookup")
    enriched = lookup_value(probes.select("ID", "column1", "column2"), lookup,
                            ["column1", "column2"], "column3", "distance")
    append_to_files(enriched, f"{output}/table", f"{output}/progress")
    return spark.read.parquet(f"{output}/table")


def stream_score_pending_passengers(spark: SparkSession, data_dir: str,
                                    output: str | None = None, landing: str | None = None,
                                    model_path: str | None = None) -> DataFrame:
    """Score arriving passengers with the saved survival model.

    By default the model is the one ``predict_survival`` saved for the same labeled data;
    it is tuned and saved first if missing.
    """
    output = output or _output(spark, "stream_score_pending_passengers", data_dir, landing,
                               "passenger_pending", "passenger_manifest")
    model = survival.saved_survival_model(spark, data_dir, model_path)
    pending = landing_stream(spark, landing or data_dir, "passenger_pending")
    append_to_files(survival.score_pending(model, pending), f"{output}/table",
                    f"{output}/progress")
    return spark.read.schema(survival.PREDICTION_SCHEMA).parquet(f"{output}/table")


def stream_price_house_listings(spark: SparkSession, data_dir: str,
                                output: str | None = None, landing: str | None = None,
                                model_path: str | None = None) -> DataFrame:
    """Price arriving listings with the saved price model.

    By default the model is the one ``predict_house_price`` saved for the same sales; it is
    tuned and saved first if missing.
    """
    output = output or _output(spark, "stream_price_house_listings", data_dir, landing,
                               "house_listings", "house_sales")
    model = price.saved_price_model(spark, data_dir, model_path)
    listings = landing_stream(spark, landing or data_dir, "house_listings")
    append_to_files(price.score_listings(model, listings), f"{output}/table",
                    f"{output}/progress")
    return spark.read.schema(price.PRICE_SCHEMA).parquet(f"{output}/table")
