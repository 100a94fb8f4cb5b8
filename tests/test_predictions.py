"""Explained prices, price ranges, flag probabilities and the comparison of survival models."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabforge.operators.ordering import split_by_key
from tabforge.plans import flags, model_comparison, price, survival
from tabforge.plans.survival import labeled_features
from tabforge.sources import read_input


@pytest.fixture(scope="module")
def priced_dir(spark, mid_dir):
    """Sales to learn from, and others, without their prices, as listings."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sides = split_by_key(read_input(spark, mid_dir, "house_sales"), "Id")
    sides.where("side = 'train'").drop("side").write.parquet(f"{folder}/house_sales.parquet")
    others = sides.where("side = 'holdout'").drop("side")
    others.write.parquet(f"{folder}/sold.parquet")
    others.drop("SalePrice").write.parquet(f"{folder}/house_listings.parquet")
    return folder


def test_price_ranges_hold_nine_in_ten_prices(spark, priced_dir):
    ranges = price.listing_price_ranges(spark, priced_dir).toPandas().set_index("Id")
    sold = spark.read.parquet(f"{priced_dir}/sold.parquet").toPandas().set_index("Id")
    assert sorted(ranges.index) == sorted(sold.index) and np.isfinite(ranges.to_numpy()).all()
    assert ((ranges.low <= ranges.SalePrice) & (ranges.SalePrice <= ranges.high)).all()
    true = sold.SalePrice[ranges.index]
    held = (ranges.low <= true) & (true <= ranges.high)
    cheap = ranges.SalePrice <= ranges.SalePrice.median()
    for share in (held.mean(), held[cheap].mean(), held[~cheap].mean()):
        assert 0.85 <= share <= 0.95
    assert (ranges.high - ranges.low).mean() < 4 * ((ranges.SalePrice - true) ** 2).mean() ** 0.5


def test_explained_amounts_sum_up_to_the_price(spark, priced_dir):
    rows = price.explain_listing_prices(spark, priced_dir).toPandas().set_index("Id").sort_index()
    amounts = rows[price.EXPLAINED]
    assert np.allclose(rows.average_price + amounts.sum(axis=1), rows.SalePrice, atol=0.01)
    listings = price.scoring_rows(read_input(spark, priced_dir, "house_listings")
                                  ).toPandas().set_index("Id").sort_index()
    for name in price.EXPLAINED:
        spread = amounts[name].groupby(listings[name]).agg(lambda of: of.max() - of.min())
        assert spread.max() < 0.01
    for name in price.AREA_COLUMNS:
        slope, start = np.polyfit(listings[name], amounts[name], 1)
        assert np.allclose(amounts[name], slope * listings[name] + start, atol=0.01)
    sales = price.training_rows(read_input(spark, priced_dir, "house_sales"))
    scored = price.saved_price_model(spark, priced_dir).transform(sales)
    assert rows.average_price.unique() == pytest.approx([scored.agg(F.avg("prediction")).first()[0]])


def test_ranges_without_sales_at_a_price_level(spark):
    """Equal predictions leave levels empty; a price outside them gets the range of all sales."""
    unseen = spark.createDataFrame([(100.0 + error, 100.0) for error in range(-50, 51)],
                                   "SalePrice double, prediction double")
    priced = spark.createDataFrame([(1, 5.0), (2, 100.0), (3, 900.0)], "Id long, prediction double")
    rows = price.with_price_range(priced, unseen).orderBy("Id").collect()
    assert [(r.low - r.prediction, r.high - r.prediction) for r in rows] == [(-45, 45)] * 3


def _likeliest(x, y):
    """Fitted probabilities of an unpenalized logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.pinv((x.T * (p * (1 - p))) @ x) @ (x.T @ (y - p))
    return weights


def _chi_square(flag, target):
    table = pd.crosstab(flag, target).to_numpy()
    expected = np.outer(table.sum(1), table.sum(0)) / table.sum()
    return 0.0 if 1 in table.shape else ((table - expected) ** 2 / expected).sum()


def test_flag_probabilities_equal_the_likeliest_fit(spark, mid_dir, scratch):
    table = read_input(spark, mid_dir, "flag_matrix").toPandas().set_index("ID").sort_index()
    rows = flags.predict_flag_target(spark, mid_dir, output=scratch).toPandas().set_index(
        "ID").sort_index()
    assert (rows.index == table.index).all() and (rows.Target == table.Target).all()
    assert rows.fold.value_counts(normalize=True).between(0.3, 0.37).all()
    report = spark.read.parquet(f"{scratch}/models").toPandas().set_index("fold")["flags"]
    names = [c for c in table.columns if c != "Target"]
    for fold in range(3):
        train = table[rows.fold != fold].dropna()
        scores = [round(_chi_square(train[c], train.Target), 9) for c in names]
        chosen = [names[i] for i in sorted(range(len(names)), key=lambda i: (-scores[i], i))[:5]]
        assert list(report[fold]) == chosen
        weights = _likeliest(train[chosen].to_numpy(), train.Target.to_numpy())
        held_out = table[rows.fold == fold][chosen].fillna(0).to_numpy()
        expected = 1 / (1 + np.exp(-(weights[0] + held_out @ weights[1:])))
        assert np.abs(rows.probability[rows.fold == fold] - expected).max() < 0.001


def test_survival_models_predict_the_same_unseen_passengers(spark, mid_dir):
    labeled = labeled_features(read_input(spark, mid_dir, "passenger_manifest"))
    found = model_comparison.cross_predict(
        labeled, model_comparison.survival_models(depth=2, trees=20, seed=1)).toPandas()
    survivors, rows = labeled.where("Survived = 1").count(), labeled.count()
    assert set(found.model) == set(model_comparison.survival_models(2, 20, 1))
    assert set(found.rows) == {rows} and set(found.survivors) == {survivors}
    assert (found.accuracy >= max(survivors, rows - survivors) / rows + 0.05).all()


def test_scores_looked_up_equal_those_of_the_trees_run_on_each_passenger(spark, small_dir):
    """Also for a class that the model has not seen, and without a score for missing features."""
    model = survival.train_survival_model(read_input(spark, small_dir, "passenger_manifest"),
                                          depths=(3,), tree_counts=(5,)).pipeline
    rows = spark.createDataFrame(
        [(float(c), float(s), a, f, float(i)) for c in (1, 2, 3, 7) for s in (0, 1)
         for a in (-1.0, 0.5, 30.0, 999.0) for f in (0.0, 14.5, 9000.0) for i in (0, 1)]
        + [(None, 1.0, 30.0, 9.0, 0.0), (1.0, None, 30.0, 9.0, 0.0),
           (1.0, 1.0, float("nan"), 9.0, 0.0), (1.0, 1.0, 30.0, None, 0.0)],
        "Pclass double, Sex double, Age double, Fare double, IsAlone double")
    looked_up = {tuple(map(str, r[:5])): r.score for r in survival.with_scores(model, rows).collect()}
    run = {tuple(map(str, r[:5])): r.score for r in model.transform(rows).collect()}
    assert len(looked_up) == len(run) == rows.count()
    for key, score in looked_up.items():
        assert score == (None if {"None", "nan"} & set(key) else run[key])
    assert survival.score_table(spark, model).count() < 33 * 33 * 4 * 2 * 2


def test_nonzero_slots_of_dense_and_sparse_vectors(spark):
    rows = spark.createDataFrame([(Vectors.dense(0.0, 2.0, 3.0),), (Vectors.sparse(9, [1, 4], [0.0, 5.0]),),
                                  (Vectors.sparse(9, [], []),)], ["v"])
    assert [tuple(r) for r in rows.select(*price.nonzero_slots("v")).collect()] == [
        ([1, 2], [2.0, 3.0]), ([4], [5.0]), ([], [])]
