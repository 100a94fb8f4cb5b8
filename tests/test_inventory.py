"""Reusable operators on rows built in the tests: fills, imputation, counts, ordering,
scoring and publishing."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tabforge.operators import cleaning, columns, features, impute, models, ordering, profile
from tabforge.sources import query_views, read_csv


def test_fill_by_rules_with_and_without_placeholder(spark):
    df = spark.createDataFrame([("0", 1, None), ("1", 3, 999.0), ("x", 2, None),
                                ("0", 2, 12.0)], "s string, c int, a double")
    rules = {("0", 1): 40.0, ("1", 3): 21.0, ("0", 2): 30.0}
    ruled = cleaning.fill_by_rules(df, "a", ["s", "c"], rules, sentinel=999.0).collect()
    assert [r.a for r in ruled] == [40.0, 21.0, 999.0, 12.0]
    plain = cleaning.fill_by_rules(df, "a", ["s", "c"], rules).collect()
    assert [r.a for r in plain] == [40.0, 999.0, None, 12.0]


def test_rows_with_null_and_drop_missing_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan")), (3, 1.0)], "k int, a double")
    assert [r.k for r in cleaning.rows_with_null(df, "a").collect()] == [1, 2]
    assert [r.k for r in cleaning.drop_missing(df, ["a"]).collect()] == [3]


def test_impute_group_median_learns_only_from_training_rows(spark):
    train = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0),
                                   (None, 7.0), ("b", None)], "g string, v double")
    score = spark.createDataFrame([(1, "a", None), (2, None, float("nan")), (3, "b", None),
                                   (4, "c", None), (5, "a", 9.0)], "id int, g string, v double")
    out = {r.id: r.v for r in impute.impute_group_median(train, score, "v", ["g"]).collect()}
    assert out == {1: 2.0, 2: 7.0, 3: None, 4: None, 5: 9.0}
    # Rows to score never change what is learned.
    more = score.unionByName(spark.createDataFrame([(6, "a", 100.0)], score.schema))
    again = {r.id: r.v for r in impute.impute_group_median(train, more, "v", ["g"]).collect()}
    assert {k: again[k] for k in out} == out


def test_approximate_group_median(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(1, 102)], "g string, v double")
    assert impute.group_median(df, "v", ["g"], exact=False).first().median == 51.0


def test_counts_and_sums(spark):
    df = spark.createDataFrame([("x", True, 0.0), ("x", False, 2.0), ("y", None, None)],
                               "g string, b boolean, v double")
    assert {r.g: r.rows for r in profile.count_rows(df, ["g"]).collect()} == {"x": 2, "y": 1}
    assert profile.count_rows(df).first().rows == 3
    assert {r.column_name: r.non_null for r in profile.count_non_null(df, ["b", "v"])
            .collect()} == {"b": 2, "v": 2}
    assert {r.column_name: r.total for r in profile.sum_columns(df, ["b", "v"]).collect()} == {
        "b": 1.0, "v": 2.0}
    assert {r.column_name: r.nonzero for r in profile.count_nonzero(df, ["b", "v"])
            .collect()} == {"b": 1, "v": 1}


def test_sort_and_limit_put_nulls_first(spark):
    df = spark.createDataFrame([(3, "b"), (1, None), (2, "a"), (4, "a")], "k int, s string")
    assert [r.k for r in ordering.sort_rows(df, ["s", "k"]).collect()] == [1, 2, 4, 3]
    assert [r.k for r in ordering.limit_rows(df, 2, ["k"]).collect()] == [1, 2]


def test_key_split_keeps_copies_together(spark):
    df = spark.createDataFrame([(i % 50, i) for i in range(400)], "key long, n long")
    sides = ordering.split_by_key(df, "key", 0.7, seed=3)
    per_key = sides.groupBy("key").agg(F.countDistinct("side").alias("sides"))
    assert per_key.where("sides > 1").count() == 0


def test_select_and_rename_and_constant(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "id long, s string, v double")
    out = columns.select_columns(df, ["id", "v"], rename={"id": "Id"})
    assert out.columns == ["Id", "v"]
    assert columns.drop_columns(df, ["s", "missing"]).columns == ["id", "v"]
    assert columns.add_constant(df, "baseline", 0).first().baseline == 0
    doubled = columns.cast_all_double(df, exclude=("id",)).first()
    assert doubled.s is None and doubled.v == 2.0
    products = columns.multiply_columns(df, ["v"], "v").first()
    assert products.v_x == 4.0


def test_query_views_and_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a,b", 2.5), (2, None, None)], "id long, s string, v double")
    out = query_views(spark, "SELECT id, s, v FROM frame WHERE id > 0", frame=df)
    table = models.prediction_table(out, "id", "score", prediction="v",
                                    path=f"{scratch}/published")
    assert table.columns == ["id", "score"]
    back = read_csv(spark, f"{scratch}/published", "id long, score double")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        [(1, 2.5), (2, None)], key=repr)


def test_fit_and_score_and_threshold(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1.0) for x in range(20)], "x double, y double")
    stages = [VectorAssembler(inputCols=["x"], outputCol="features"),
              LinearRegression(labelCol="y", featuresCol="features")]
    scored = models.fit_and_score(stages, df, df)
    assert models.evaluate_rmse(scored, "y") == pytest.approx(0.0, abs=1e-6)
    cut = models.threshold_scores(scored.withColumn("p", F.col("prediction") / 40), "p")
    assert [r.p for r in cut.orderBy("x").collect()][:3] == [0, 0, 0]


def test_select_chi_square_keeps_the_dependent_slots(spark):
    rows = []
    for i in range(200):
        y = float(i % 2)
        rows.append((Vectors.dense([y, float(i % 3 == 0), 1.0, y if i % 10 else 1 - y]), y))
    df = spark.createDataFrame(rows, ["features", "label"])
    reduced, slots = features.select_chi_square(df, "features", "label", k=2)
    assert slots == [0, 3]
    assert reduced.first().selected.size == 2
