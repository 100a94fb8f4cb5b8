"""Model operators against closed forms and brute-force refits on rows built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabforge.operators import models


def _soft(c: float, t: float) -> float:
    return math.copysign(max(abs(c) - t, 0.0), c)


def _one_feature_rows(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        x = rnd.uniform(0, 10)
        rows.append((x, 3.0 + 2.5 * x + rnd.gauss(0, 2.0)))
    df = spark.createDataFrame(rows, "x double, y double").coalesce(1)
    return VectorAssembler(inputCols=["x"], outputCol="features").transform(df), rows


@pytest.mark.parametrize("reg,alpha,intercept", [(0.1, 0.5, True), (0.5, 1.0, True),
                                                 (0.3, 0.0, True), (0.2, 0.5, False)])
def test_elastic_net_one_feature_closed_form(spark, reg, alpha, intercept):
    df, rows = _one_feature_rows(spark)
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    sx, sy = x.std(ddof=1), y.std(ddof=1)
    if intercept:
        c, v = np.mean((x - x.mean()) * (y - y.mean())), x.var()
    else:
        c, v = np.mean(x * y), np.mean(x * x)
    slope = _soft(c, reg * alpha * sx) / (v + reg * (1 - alpha) * sx * sx / sy)
    model = models.fit_elastic_net(df, "y", reg, alpha, intercept, tol=1e-12, max_iter=1000)
    assert model.coefficients[0] == pytest.approx(slope, rel=1e-3)
    if intercept:
        assert model.intercept == pytest.approx(y.mean() - slope * x.mean(), rel=1e-3)


def test_boosted_trees_on_one_binary_feature_predict_group_means(spark):
    rows = [(float(g), float(y)) for g, y in
            [(0, 0)] * 30 + [(0, 1)] * 10 + [(1, 1)] * 24 + [(1, 0)] * 16]
    df = VectorAssembler(inputCols=["g"], outputCol="features").transform(
        spark.createDataFrame(rows, "g double, y double"))
    model = models.fit_boosted_trees(df, "y", max_depth=2, max_iter=5)
    preds = {r.g: r.prediction for r in model.transform(df).select("g", "prediction")
             .distinct().collect()}
    assert preds[0.0] == pytest.approx(0.25)
    assert preds[1.0] == pytest.approx(0.6)


def _noisy_rows(spark, n=600, seed=5):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        a, b = rnd.random(), rnd.choice([0.0, 1.0, 2.0])
        rows.append((a, b, float(a + 0.3 * b + rnd.gauss(0, 0.3) > 0.8)))
    df = spark.createDataFrame(rows, "a double, b double, y double").coalesce(1)
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)


def test_tree_count_errors_from_one_fit_equal_separate_fits(spark):
    df = _noisy_rows(spark).select("features", "y")
    result = models.tune_boosted_trees(df, "y", depths=(2,), tree_counts=(3, 6),
                                       folds=3, parallelism=2)
    folded = models.with_folds(df, 3, 7).cache()
    for k in (3, 6):
        errs = []
        for f in range(3):
            m = models.fit_boosted_trees(folded.where(F.col("_fold") != f), "y", 2, k)
            errs.append(models.evaluate_rmse(m.transform(folded.where(F.col("_fold") == f)),
                                             "y"))
        got = next(r["mean_rmse"] for r in result.metrics if r["num_trees"] == k)
        assert got == pytest.approx(sum(errs) / 3, rel=1e-9)
    best = min(result.metrics, key=lambda r: r["mean_rmse"])
    assert result.best == best
    assert result.model.getNumTrees == best["num_trees"]


def test_cross_validate_refits_features_per_fold_and_picks_lowest_error(spark):
    df, _ = _one_feature_rows(spark, n=300, seed=11)
    df = df.drop("features")
    estimator = models.elastic_net("y", 0.0, 0.0, True)
    grid = [{estimator.regParam: 5.0}, {estimator.regParam: 0.0}]

    def fit_features(rows):
        from pyspark.ml import Pipeline
        return Pipeline(stages=[VectorAssembler(inputCols=["x"],
                                                outputCol="features")]).fit(rows)

    result = models.cross_validate(df, fit_features, estimator, grid, "y", folds=3,
                                   parallelism=2)
    assert result.best["index"] == 1
    folded = models.with_folds(df, 3, 7).collect()
    errs = []
    for f in range(3):
        tr = [(r.x, r.y) for r in folded if r._fold != f]
        te = [(r.x, r.y) for r in folded if r._fold == f]
        slope, icpt = np.polyfit([t[0] for t in tr], [t[1] for t in tr], 1)
        errs.append(math.sqrt(np.mean([(y - slope * x - icpt) ** 2 for x, y in te])))
    assert result.metrics[1]["mean_rmse"] == pytest.approx(sum(errs) / 3, rel=1e-6)


def test_settings_named_through_another_estimator_take_effect(spark):
    df, _ = _one_feature_rows(spark, n=200, seed=4)
    from tabforge.plans import price
    estimator = models.elastic_net("y", 0.1, 0.0, True)
    for settings in price.price_grid()[::25]:
        wanted = {p.name: v for p, v in settings.items()}
        fitted = models.with_settings(estimator, settings).fit(df)
        assert {name: fitted.getOrDefault(name) for name in wanted} == wanted


def test_linear_models_scored_in_one_pass_match_the_evaluator(spark):
    df, _ = _one_feature_rows(spark, n=500, seed=21)
    fitted = [models.fit_elastic_net(df, "y", reg, 0.5, icpt)
              for reg in (0.0, 1.0, 5.0) for icpt in (True, False)]
    got = models.linear_models_rmse(df.repartition(3), fitted, "y")
    want = [models.evaluate_rmse(m.transform(df), "y") for m in fitted]
    assert got == pytest.approx(want, rel=1e-9)


def test_saved_model_reports(spark, small_dir, scratch):
    from tabforge.plans import price, survival
    from tabforge.sources import read_input
    trained = survival.train_survival_model(read_input(spark, small_dir,
                                                       "passenger_manifest"),
                                            depths=(2,), tree_counts=(5,))
    trained.pipeline.write().save(f"{scratch}/survival")
    importance = survival.survival_feature_importance(spark, small_dir,
                                                      f"{scratch}/survival").collect()
    assert [r.feature for r in importance] == ["Pclass", "Sex", "Age", "Fare", "IsAlone"]
    assert sum(r.importance for r in importance) == pytest.approx(1.0)

    sales = price.training_rows(read_input(spark, small_dir, "house_sales"))
    stages = price.fit_features(sales)
    fitted = models.fit_elastic_net(stages.transform(sales), "SalePrice", 0.1, 0.5)
    from pyspark.ml import PipelineModel
    PipelineModel(stages=list(stages.stages) + [fitted]).write().save(f"{scratch}/price")
    coefs = price.price_coefficients_by_feature(spark, small_dir, f"{scratch}/price").collect()
    assert coefs[0].feature == "intercept"
    assert len(coefs) == fitted.numFeatures + 1
    assert any("Neighborhood" in r.feature for r in coefs)
    assert [r.coefficient for r in coefs[1:]] == pytest.approx(list(fitted.coefficients))

    drift = survival.survival_prediction_drift(spark, small_dir, f"{scratch}/survival")
    rows = drift.collect()
    manifest = read_input(spark, small_dir, "passenger_manifest")
    pending = read_input(spark, small_dir, "passenger_pending")
    assert sum(r.labeled or 0 for r in rows) == manifest.count()
    assert sum(r.pending or 0 for r in rows) == pending.count()
    assert all(0 <= r.predicted_survival_rate <= 1 for r in rows if r.pending)

    residuals = price.price_residuals_by_neighborhood(spark, small_dir, f"{scratch}/price")
    res = residuals.collect()
    assert sum(r.sales for r in res) == price.training_rows(
        read_input(spark, small_dir, "house_sales")).count()
    assert all(r.rmse + 1e-6 >= abs(r.mean_residual) for r in res)


def test_tuning_reports_mark_exactly_one_winner(spark):
    from tabforge.plans import price, survival
    trees = models.TuningResult(
        metrics=[{"max_depth": d, "num_trees": k, "mean_rmse": r}
                 for d, k, r in [(2, 10, 0.5), (2, 300, 0.4), (5, 10, 0.3), (5, 300, 0.45)]],
        best={"max_depth": 5, "num_trees": 10, "mean_rmse": 0.3}, model=None)
    rows = survival.tuning_table(spark, trees).collect()
    assert [(r.max_depth, r.num_trees) for r in rows if r.is_best] == [(5, 10)]
    grid = price.price_grid()
    linear = models.TuningResult(
        metrics=[{"index": i, "mean_rmse": float(i % 7), "params": p}
                 for i, p in enumerate(grid)],
        best={"index": 7}, model=None)
    table = price.tuning_table(spark, linear)
    assert table.count() == 132
    assert table.where("is_best").count() == 1
    assert table.select("reg_param", "l1_ratio", "fit_intercept").distinct().count() == 132


def test_settings_compared_on_moments_agree_with_fits_on_all_rows(spark, small_dir):
    from tabforge.plans import price
    from tabforge.sources import read_input
    sales = price.training_rows(read_input(spark, small_dir, "house_sales"))
    rows = price.fit_features(sales).transform(sales).select("features", "SalePrice").cache()
    few = models.rows_with_moments(spark, models.measure_moments(rows, "SalePrice"), "SalePrice")
    assert few.count() <= 2 * (len(rows.first().features) + 1)
    for reg, l1_ratio, intercept in ((0.1, 0.0, True), (0.01, 0.5, False), (0.04, 1.0, True)):
        fit = models.elastic_net("SalePrice", reg, l1_ratio, intercept)
        whole = fit.fit(rows)
        [error] = models.linear_models_rmse(rows, [fit.setWeightCol("weight").fit(few)],
                                            "SalePrice")
        assert error == pytest.approx(models.evaluate_rmse(whole.transform(rows), "SalePrice"),
                                      rel=1e-3)


def test_rows_with_equal_features_are_merged_before_boosting(spark):
    df = _noisy_rows(spark).drop("features")
    rows = VectorAssembler(inputCols=["b"], outputCol="features").transform(df).withColumn(
        "weight", F.col("b") + 1)
    merged = models.merge_equal_features(rows, "y")
    assert merged.count() == 3
    assert merged.agg(F.sum("weight")).first()[0] == rows.agg(F.sum("weight")).first()[0]
    whole, few = (models.fit_boosted_trees(train, "y", 2, 5, weight="weight")
                  for train in (rows, merged))
    for row in merged.collect():
        assert few.predict(row.features) == pytest.approx(whole.predict(row.features), rel=1e-12)


def test_merged_rows_are_read_from_storage_not_merged_again(spark):
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        spark.range(60).select((F.col("id") % 3).cast("double").alias("x"),
                               (F.col("id") % 2).cast("double").alias("y"),
                               F.lit(1.0).alias("weight")))
    plan = models.merge_equal_features(rows, "y")._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
