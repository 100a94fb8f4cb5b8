"""Edge cases of the column, cleaning, feature and scoring operators on rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabforge.functions import decimal_from_text, int_from_text, threshold
from tabforge.operators import cleaning, columns, features, profile
from tabforge.plans import survival_prep as prep


def test_int_from_text_truncates_and_rejects_non_numbers(spark):
    df = spark.createDataFrame([("NA",), ("1.7",), (" 12 ",), ("-3.9",), ("",), (None,),
                                ("1e3",), ("Infinity",), ("+5",)], "t string")
    got = [r[0] for r in df.select(int_from_text("t")).collect()]
    assert got == [None, 1, 12, -3, None, None, None, None, 5]


def test_decimal_from_text_keeps_fraction(spark):
    df = spark.createDataFrame([("2.50",), ("abc",)], "t string")
    assert [r[0] for r in df.select(decimal_from_text("t")).collect()] == [2.5, None]


def test_cast_columns_goes_through_double_for_integers(spark):
    df = spark.createDataFrame([("NA", 1.7), ("1.7", 2.2)], "a string, b double")
    out = columns.cast_columns(df, {"a": "int", "b": "int"}).collect()
    assert [(r.a, r.b) for r in out] == [(None, 1), (1, 2)]


def test_recode_leaves_unmapped_text_and_null(spark):
    df = spark.createDataFrame([("female",), ("male",), ("unknown",), (" male",), (None,)],
                               "Sex string")
    out = columns.recode_values(df, "Sex", {"female": "1", "male": "0"})
    assert [r.Sex for r in out.collect()] == ["1", "0", "unknown", " male", None]


def _passengers(spark, rows):
    schema = ("PassengerID bigint, Survived int, Pclass int, Name string, Sex string, "
              "Age double, SibSp int, Parch int, Ticket string, Fare double, Cabin string, "
              "Embarked string")
    return spark.createDataFrame(rows, schema)


def test_rule_fill_keeps_placeholder_for_unknown_sex_and_overwrites_real_999(spark):
    nan = float("nan")
    rows = [
        (1, 1, 1, "a", "male", None, None, None, "t", None, None, None),
        (2, 0, 3, "b", "unknown", None, 1, 0, "t", 7.0, None, None),
        (3, 0, 2, "c", "female", 999.0, 0, 0, "t", nan, None, None),
        (4, 1, 2, "d", "female", nan, 0, 2, "t", 5.0, None, None),
        (5, 1, 1, "e", None, 30.0, 0, 0, "t", 1.0, None, None),
    ]
    out = prep.prepare_training(_passengers(spark, rows)).collect()
    assert [r.Age for r in out] == [40.0, 999.0, 28.0, 28.0, 30.0]
    assert [r.Sex for r in out] == ["0", "unknown", "1", "1", None]
    assert [r.Fare for r in out] == [32.0, 7.0, 32.0, 5.0, 1.0]
    assert [r.IsAlone for r in out] == [1, 0, 1, 0, 1]
    assert out[0].asDict().keys() == {"Survived", "Pclass", "Sex", "Age", "Fare", "IsAlone"}


def test_learned_fill_keeps_real_999_and_leaves_empty_groups_null(spark):
    rows = [
        (1, 1, 1, "a", "male", 1.0, 0, 0, "t", 1.0, None, None),
        (2, 1, 1, "a", "male", 2.0, 0, 0, "t", 1.0, None, None),
        (3, 1, 1, "a", "male", 3.0, 0, 0, "t", 1.0, None, None),
        (4, 1, 1, "a", "male", 4.0, 0, 0, "t", 1.0, None, None),
        (5, 1, 1, "a", "male", None, 0, 0, "t", 1.0, None, None),
        (6, 1, 2, "a", "female", 999.0, 0, 0, "t", 1.0, None, None),
        (7, 1, 3, "a", "female", None, 0, 0, "t", 1.0, None, None),
        (8, 1, 3, "a", "female", float("nan"), 0, 0, "t", 1.0, None, None),
    ]
    df = _passengers(spark, rows)
    medians = prep.learn_age_medians(df)
    out = prep.prepare_training_learned(df, medians).collect()
    assert [r.Age for r in out] == [1.0, 2.0, 3.0, 4.0, 2.0, 999.0, None, None]


def test_fill_constants_takes_column_type_and_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(None, float("nan")), (3, 1.5)], "a int, b double")
    out = cleaning.fill_constants(df, {"a": 2.9, "b": 32.0}).collect()
    assert [(r.a, r.b) for r in out] == [(2, 32.0), (3, 1.5)]


def test_drop_missing_is_pushed_to_the_scan(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/passenger_manifest.parquet")
    plan = cleaning.drop_missing(df, ["Age"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Age)]" in plan


def test_derive_flag_treats_null_condition_as_false(spark):
    df = spark.createDataFrame([(0, 0), (None, 0), (1, 0)], "s int, p int")
    out = columns.derive_flag(df, "alone", (F.col("s") == 0) & (F.col("p") == 0)).collect()
    assert [r.alone for r in out] == [1, 0, 0]


def test_threshold_is_strict_after_float_cast(spark):
    df = spark.createDataFrame([(0.5,), (0.50000001,), (0.51,), (None,)], "s double")
    assert [r[0] for r in df.select(threshold("s")).collect()] == [0, 0, 1, 0]


def test_boolean_cast_and_lowercase(spark):
    df = spark.createDataFrame([("Member Uplift", 0.0, 2.0, None)],
                               "Benchmark string, a double, b double, c double")
    b = columns.cast_all_boolean(df, exclude=("Benchmark",)).first()
    assert (b.a, b.b, b.c) == (False, True, None)
    low = columns.lowercase_columns(df).first()
    assert (low.Benchmark, low.a, low.b, low.c) == ("member uplift", "0.0", "2.0", None)


def test_profile_counts_nulls_in_nothing(spark):
    df = spark.createDataFrame([(1.0, None), (0.0, None), (None, None)], "a double, b double")
    rows = {r.column_name: r for r in profile.column_profile(df, ["a", "b"]).collect()}
    assert (rows["a"].non_null, rows["a"].total, rows["a"].nonzero) == (2, 1.0, 1)
    assert (rows["b"].non_null, rows["b"].total, rows["b"].nonzero) == (0, 0.0, 0)


def test_describe_is_typed_and_null_below_two_values(spark):
    df = spark.createDataFrame([(1, 5.0), (3, None)], "a int, b double")
    rows = {r.column_name: r for r in profile.describe_columns(df).collect()}
    assert rows["a"]["count"] == 2 and rows["a"]["mean"] == 2.0
    assert math.isclose(rows["a"]["stddev"], math.sqrt(2.0))
    assert rows["b"]["count"] == 1 and rows["b"]["stddev"] is None


def test_count_positive_features_of_vector(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0, 0.0, -2.0, 3.0]),),
                                (Vectors.sparse(4, [1], [5.0]),)], ["v"])
    out = columns.count_positive_features(df, "v").collect()
    assert [r.positives for r in out] == [2, 1]


def test_category_indexer_orders_by_count_then_text_and_keeps_unseen(spark):
    train = spark.createDataFrame([("2",), ("10",), ("3",), ("3",)], "c string")
    model = features.index_categories(train, ["c"])
    assert model.labelsArray[0] == ["3", "10", "2"]
    score = spark.createDataFrame([("77",), (None,), ("2",)], "c string")
    indexed = model.transform(score)
    assert [r.c_idx for r in indexed.collect()] == [3.0, 3.0, 2.0]
    encoded = features.one_hot_encode(model.transform(train), ["c_idx"],
                                      handle_invalid="error").transform(indexed)
    vectors = [r.c_idx_vec for r in encoded.collect()]
    assert all(v.size == 3 for v in vectors)
    assert [v.numNonzeros() for v in vectors] == [0, 0, 1]


def test_raw_one_hot_zeroes_values_above_training_maximum(spark):
    train = spark.createDataFrame([(1,), (3,)], "q int")
    model = features.one_hot_encode(train, ["q"], handle_invalid="keep")
    score = spark.createDataFrame([(3,), (0,), (9,)], "q int")
    vectors = [r.q_vec for r in model.transform(score).collect()]
    assert [v.size for v in vectors] == [4, 4, 4]
    assert [list(v.indices) for v in vectors] == [[3], [0], []]


def test_vector_indexer_puts_zero_first(spark):
    df = spark.createDataFrame([(Vectors.dense([-1.0]),), (Vectors.dense([0.0]),),
                                (Vectors.dense([2.0]),)], ["f"])
    model = features.index_vector(df, "f", "i", max_categories=4)
    assert model.categoryMaps[0] == {0.0: 0, -1.0: 1, 2.0: 2}


def test_constant_column_scales_to_zero_and_scores_zero(spark):
    df = spark.createDataFrame([(Vectors.dense([5.0, 1.0]), 0.0),
                                (Vectors.dense([5.0, 0.0]), 1.0),
                                (Vectors.dense([5.0, 1.0]), 1.0)], ["f", "y"])
    scaled = features.scale_features(df, "f", "s").transform(df).collect()
    assert all(r.s[0] == 0.0 for r in scaled)
    scores = features.chi_square_scores(df, "f", "y")
    assert scores[0][1:] == (0.0, 0, 1.0)


def test_rank_chi_square_ties_tiny_p_values_by_slot():
    scores = [(0, 10.0, 1, 1e-15), (1, 50.0, 1, 1e-20), (2, 1.0, 1, 0.3), (3, 0.0, 0, 1.0)]
    ranked = features.rank_chi_square(scores)
    assert [(s, p, r) for s, _, _, p, r in ranked] == [(0, 0.0, 1), (1, 0.0, 2), (2, 0.3, 3),
                                                       (3, 1.0, 4)]


@pytest.mark.parametrize("mapping", [{"female": "1", "male": "0"}])
def test_sex_as_double_only_maps_codes(spark, mapping):
    df = spark.createDataFrame([("1",), ("0",), (" 1",), ("F",), (None,)], "Sex string")
    out = df.select(prep.sex_as_double(prep.SurvivalPrepSpec(sex_codes=mapping))).collect()
    assert [r[0] for r in out] == [1.0, 0.0, None, None, None]


def test_missing_report_counts_placeholder_text(spark):
    # Made-up text values: placeholders, white space and look-alikes.
    values = [("NA",), ("",), (" \t",), ("na",), ("\x85",), ("x",), (None,), (" NA ",)]
    df = spark.createDataFrame(values, "t string")
    row = profile.missing_report(df, "t").first()
    assert (row.rows, row.nulls, row.nans, row.missing_text) == (8, 1, 0, 3)
