"""Deliveries in every shape: folders of part files, later files, quoted text, many partitions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabforge.operators.ordering import assign_positions, split_rows
from tabforge.operators.quantiles import exact_lower_quantile
from tabforge.plans import survival
from tabforge.sources import read_csv, read_input, schema_of
from tabforge.streaming import jobs
from tabforge.streaming.jobs import append_to_files, landing_stream


def _streamed(spark, folder, scratch, run, **options):
    stream = landing_stream(spark, folder, "passenger_manifest", **options)
    append_to_files(stream, f"{scratch}/{run}", f"{scratch}/{run}-progress")
    return spark.read.schema(schema_of("passenger_manifest")).parquet(f"{scratch}/{run}")


def test_stream_reads_folders_of_part_files_and_later_deliveries(spark, small_dir, scratch):
    rows = read_input(spark, small_dir, "passenger_manifest")
    landing = f"{scratch}/landing"
    rows.repartition(5).write.parquet(f"{landing}/passenger_manifest.parquet")
    rows.limit(3).write.parquet(f"{landing}/passenger_manifest_valid.parquet")
    assert _streamed(spark, landing, scratch, "first").count() == rows.count()
    rows.limit(7).coalesce(1).write.parquet(f"{landing}/passenger_manifest_0002.parquet")
    assert _streamed(spark, landing, scratch, "first").count() == rows.count() + 7
    assert _streamed(spark, small_dir, scratch, "file").count() == rows.count()


def test_csv_exports_keep_commas_and_doubled_quotes(spark, scratch):
    # Invented passengers with quotes and commas in their names.
    names = ['Braund, Mr. "Owen" Harris', 'O""Neil, "Ann"', "plain", 'a,"b",c']
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/passenger_manifest.csv", "w", encoding="utf-8") as out:
        out.write(",".join(schema_of("passenger_manifest").names) + "\n")
        for i, name in enumerate(names):
            quoted = name.replace('"', '""')
            out.write(f'{i},1,3,"{quoted}",male,22.0,1,0,A/5,7.25,,S\n')
    batch = read_csv(spark, f"{scratch}/in", schema_of("passenger_manifest"))
    streamed = _streamed(spark, f"{scratch}/in", scratch, "csv", fmt="csv")
    for rows in (batch, streamed):
        found = rows.orderBy("PassengerID").collect()
        assert [row.Name for row in found] == names
        assert {(row.Sex, row.Embarked) for row in found} == {("male", "S")}


def test_positions_and_medians_hold_over_many_partitions(spark, mid_dir):
    rows = read_input(spark, mid_dir, "passenger_manifest").dropDuplicates(["PassengerID"])
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.exchange.reuse": "false", "spark.sql.shuffle.partitions": "32"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        placed = assign_positions(rows, ["Sex", "Age", "PassengerID"]).toPandas()
        medians = exact_lower_quantile(rows, ["Pclass"], "Fare").toPandas()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    wanted = rows.orderBy("Sex", "Age", "PassengerID").toPandas()
    assert placed.sort_values("position")["PassengerID"].tolist() == wanted["PassengerID"].tolist()
    assert sorted(placed["position"]) == list(range(1, len(wanted) + 1))
    fares = wanted.dropna(subset=["Fare"]).groupby("Pclass")["Fare"]
    assert dict(zip(medians["Pclass"], medians["quantile"])) == {
        k: sorted(v)[(len(v) - 1) // 2] for k, v in fares}


def test_split_does_not_depend_on_partitions(spark, small_dir):
    rows = read_input(spark, small_dir, "passenger_manifest").select("PassengerID", "Name")
    one, many = (split_rows(rows.repartition(n), ["PassengerID"]).groupBy("PassengerID", "side")
                 .agg(F.count("*").alias("n")) for n in (1, 9))
    assert one.exceptAll(many).count() == many.exceptAll(one).count() == 0


def test_replaced_tables_start_new_models_and_streams(spark, small_dir, scratch):
    manifest = read_input(spark, small_dir, "passenger_manifest")
    data = f"{scratch}/data"
    before = set()
    for half in (0, 1):
        rows = manifest.where(F.col("PassengerID") % 2 == half)
        rows.write.mode("overwrite").parquet(f"{data}/passenger_manifest.parquet")
        counts = jobs.stream_survival_counts(spark, data)
        assert counts.agg(F.sum("passengers")).first()[0] == rows.count()
        delivered = read_input(spark, data, "passenger_manifest")
        folder = survival._model_folder(spark, data, delivered)
        assert folder == survival._model_folder(spark, data, delivered)
        assert folder != survival._model_folder(spark, data, delivered, tree_counts=(10,))
        before.add(folder)
    assert len(before) == 2
