"""Training, tuning and scoring on stock MLlib estimators.

Tree and least-squares solvers are MLlib's; this module chooses settings by
cross-validation, refits the winner and turns scores into published predictions. Fits run
on executors; only fitted models and per-setting errors come back to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from multiprocessing.pool import ThreadPool
from operator import add

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from tabforge.functions import threshold
from tabforge.operators.column_sums import ColumnSums, sum_columns
from tabforge.session import checkpoint_base

FOLD_COL = "_fold"
WEIGHT_COL = "weight"
# Split candidates of a tree's feature, and so the values that it can tell apart.
MAX_BINS = 32
# Up to this many features Spark solves least squares from the rows' moments.
MAX_MOMENT_FEATURES = 4096


def boosted_trees(label: str, features: str = "features", max_depth: int = 5,
                  max_iter: int = 20, seed: int = 42, prediction: str = "prediction",
                  weight: str | None = None) -> GBTRegressor:
    """Gradient-boosted regression trees: squared loss, step 0.1, 32 bins.

    With ``weight``, each row stands for that many copies of itself.

    Long ensembles checkpoint their state every 10 trees to the session's checkpoint folder,
    which cuts the lineage the boosting loop builds up. Node ids are recomputed per level
    rather than cached: with shallow trees the cache costs more than it saves.
    """
    trees = GBTRegressor(labelCol=label, featuresCol=features, predictionCol=prediction,
                         maxDepth=max_depth, maxIter=max_iter, stepSize=0.1,
                         lossType="squared", maxBins=MAX_BINS, seed=seed, checkpointInterval=10,
                         cacheNodeIds=False)
    return trees.setWeightCol(weight) if weight else trees


def fit_boosted_trees(train: DataFrame, label: str, max_depth: int, max_iter: int,
                      seed: int = 42, features: str = "features", weight: str | None = None):
    """Fit boosted regression trees (a regression on the 0/1 label, not a classifier)."""
    return boosted_trees(label, features, max_depth, max_iter, seed, weight=weight).fit(train)


def elastic_net(label: str, reg: float, l1_ratio: float, intercept: bool,
                features: str = "features", max_iter: int = 200, tol: float = 1e-6,
                prediction: str = "prediction") -> LinearRegression:
    """Least squares with L1 and L2 penalties on standardized coefficients.

    With at most 4096 features Spark solves from the aggregated normal equations: one pass
    over the rows per fit, then a local quasi-Newton solve.
    """
    return LinearRegression(labelCol=label, featuresCol=features, predictionCol=prediction,
                            regParam=reg, elasticNetParam=l1_ratio, fitIntercept=intercept,
                            maxIter=max_iter, tol=tol, standardization=True)


def fit_elastic_net(train: DataFrame, label: str, reg: float, l1_ratio: float,
                    intercept: bool = True, features: str = "features", max_iter: int = 200,
                    tol: float = 1e-6):
    return elastic_net(label, reg, l1_ratio, intercept, features, max_iter, tol).fit(train)


def fit_logistic(train: DataFrame, columns: Sequence[str], label: str, weight: str | None = None):
    """Fit a logistic regression of a 0/1 label on plain columns, with intercept and no penalty."""
    regression = LogisticRegression(labelCol=label, featuresCol="features", regParam=0.0,
                                    maxIter=500, tol=1e-10)
    rows = VectorAssembler(inputCols=list(columns), outputCol="features").transform(train)
    return (regression.setWeightCol(weight) if weight else regression).fit(rows)


def logistic_probability(model, columns: Sequence[str]) -> Column:
    """The probability of label 1 that a fitted logistic regression gives, from plain columns."""
    margin = F.lit(float(model.intercept))
    for column, coefficient in zip(columns, model.coefficients.toArray()):
        margin = margin + F.col(column) * F.lit(float(coefficient))
    return 1 / (1 + F.exp(-margin))


def evaluate_rmse(df: DataFrame, label: str, prediction: str = "prediction") -> float:
    """Root mean squared error of ``prediction`` against ``label``."""
    return RegressionEvaluator(labelCol=label, predictionCol=prediction,
                               metricName="rmse").evaluate(df)


def rmse_column(label: str, prediction: str = "prediction"):
    """Aggregate expression for RMSE, usable inside a larger ``agg``."""
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))


def with_folds(df: DataFrame, folds: int = 3, seed: int = 7, col: str = FOLD_COL
               ) -> DataFrame:
    """Assign each row to one of ``folds`` folds at random (seeded, no shuffle)."""
    return df.withColumn(col, F.floor(F.rand(seed) * F.lit(folds)).cast("int"))


def run_parallel(spark: SparkSession, fn: Callable, tasks: Sequence, parallelism: int) -> list:
    """``fn`` of every task, several at a time.

    Each task gets its own copy of the session's local properties: Spark keeps the id of the
    running query there, which one task must not clear while another reads it.
    """
    if parallelism <= 1 or len(tasks) <= 1:
        return [fn(t) for t in tasks]
    calls = [inheritable_thread_target(spark)(partial(fn, task)) for task in tasks]
    with ThreadPool(min(parallelism, len(tasks))) as pool:
        return pool.map(lambda call: call(), calls)


def fold_distinct_rows(df: DataFrame, columns: Sequence[str], folds: int = 3, seed: int = 7
                       ) -> DataFrame:
    """Deal rows to folds, then keep each fold's different rows with their number as ``weight``.

    With binned columns there are only so many different rows, however many ``df`` has, and a fit
    on them, weighted, is the fit on all.
    """
    return with_folds(df, folds, seed).groupBy(FOLD_COL, *columns).agg(
        F.count(F.lit(1)).cast("double").alias(WEIGHT_COL))


def merge_equal_features(df: DataFrame, label: str, features: str = "features",
                         weight: str = WEIGHT_COL) -> DataFrame:
    """One row per different vector, with the mean label of its rows and their total ``weight``.

    Trees for squared loss see rows with equal features only through these two numbers, so a fit
    on the result is the fit on ``df``. It lies in one partition, as suits the many short passes of
    boosting; the rows are merged before, by as many tasks as Spark likes. They are stored, so that
    a pass that finds them no longer cached doesn't merge them again, once per tree before it.
    """
    checkpoint_base(df.sparkSession)
    total = F.sum(weight)
    return df.groupBy(features).agg((F.sum(F.col(label) * F.col(weight)) / total).alias(label),
                                    total.alias(weight)).repartition(1).checkpoint()


@dataclass
class Moments:
    """Number of rows, and means, population deviations and correlations of their features
    followed by the label."""

    count: int
    means: np.ndarray
    deviations: np.ndarray
    correlations: np.ndarray


def measure_moments(df: DataFrame, label: str, features: str = "features") -> Moments:
    """Moments of a vector column and a label, summed up by Spark.

    Only features-by-features numbers reach the driver. A column whose variance is at most
    1e-12 counts as constant.
    """
    joint = VectorAssembler(inputCols=[features, label], outputCol="joint").transform(
        df.select(features, label)).select("joint")
    found = joint.select(Summarizer.metrics("count", "mean", "variance")
                         .summary(F.col("joint")).alias("found")).first().found
    variance = found["variance"].toArray()
    correlations = np.eye(len(variance))
    if found["count"] > 1:
        correlations = np.nan_to_num(Correlation.corr(joint, "joint").first()[0].toArray())
    variance = np.where(variance > 1e-12, variance, 0) * (1 - 1 / found["count"])
    return Moments(found["count"], found["mean"].toArray(), np.sqrt(variance), correlations)


def moments_of_sums(spark: SparkSession, sums: ColumnSums, stages: PipelineModel, label: str,
                    features: str = "features") -> Moments:
    """``measure_moments`` of the rows behind ``sums`` as ``stages`` encode them, without reading
    them again."""
    means, covariances = sums.encoded(spark, stages, label, features)
    variance = covariances.diagonal()
    deviations = np.sqrt(np.where(variance > 1e-12, variance, 0))
    scale = np.where(deviations > 0, 1 / np.where(deviations > 0, deviations, 1), 0)
    correlations = covariances * np.outer(scale, scale)
    np.fill_diagonal(correlations, 1)
    return Moments(sums.rows, means, deviations, correlations)


def rows_with_moments(spark: SparkSession, moments: Moments, label: str,
                      features: str = "features") -> DataFrame:
    """A few weighted rows with the given means and covariances, at most two per column.

    Least squares sees its rows only through these numbers, so fitting these rows with their
    ``weight`` stands for fitting all rows. Constant features are written as 0: they get no
    coefficient either way.
    """
    strengths, directions = np.linalg.eigh(moments.correlations)
    used = strengths > 1e-12 * strengths.max()
    steps = (directions[:, used] * np.sqrt(strengths[used] * used.sum())).T * moments.deviations
    center = moments.means.copy()
    center[:-1][moments.deviations[:-1] == 0] = 0
    rows = np.concatenate([center + steps, center - steps])
    weight = moments.count / len(rows)
    return spark.createDataFrame(
        [(Vectors.dense(row[:-1]), float(row[-1]), weight) for row in rows],
        T.StructType([T.StructField(features, VectorUDT()), T.StructField(label, T.DoubleType()),
                      T.StructField("weight", T.DoubleType())])).coalesce(1)


def linear_models_rmse(df: DataFrame, fitted: Sequence, label: str,
                       features: str = "features") -> list[float]:
    """RMSE of every fitted linear model on ``df``, from the moments of its rows.

    The rows are read the same number of times however many models there are. Without rows
    every error is NaN.
    """
    if df.isEmpty():
        return [math.nan] * len(fitted)
    return rmse_by_moments(measure_moments(df, label, features), fitted)


def rmse_by_moments(moments: Moments, fitted: Sequence) -> list[float]:
    """RMSE of every fitted linear model on the rows with these moments."""
    residual = np.array([[*-m.coefficients.toArray(), 1.0] for m in fitted])
    mean = residual @ moments.means - np.array([m.intercept for m in fitted])
    scaled = residual * moments.deviations
    variance = ((scaled @ moments.correlations) * scaled).sum(axis=1)
    return np.sqrt(mean ** 2 + np.maximum(variance, 0)).tolist()


@dataclass
class TuningResult:
    """Outcome of cross-validated tuning: per-setting mean error, the winner, the refit."""

    metrics: list[dict]
    best: dict
    model: Model


def tune_boosted_trees(train: DataFrame, label: str, depths: Sequence[int],
                       tree_counts: Sequence[int], folds: int = 3, seed: int = 42,
                       fold_seed: int = 7, features: str = "features",
                       parallelism: int = 6, speculative_refit: bool = False,
                       weight: str | None = None) -> TuningResult:
    """Choose depth and number of trees by mean fold RMSE, then refit on all rows.

    Boosting is sequential, so the first k trees of a longer ensemble are exactly the
    ensemble of k trees. Each (fold, depth) pair is fitted once with the largest tree
    count and scored after every tree, which gives the error of every tree count from one
    fit. All settings use the same folds, those of ``train`` if it has any (as from
    ``fold_distinct_rows``, whose rows also have a ``weight``).

    A refit of the largest ensemble takes as long as a fold fit and cannot start before the
    winner is known. With ``speculative_refit`` the largest ensemble of every depth is also
    fitted on all rows alongside the fold fits, and kept if it wins; a smaller winner is
    refitted afterwards.
    """
    folded = train if FOLD_COL in train.columns else with_folds(train, folds, fold_seed)
    folded = folded.persist(StorageLevel.MEMORY_AND_DISK)
    largest = max(tree_counts)

    def merged(rows):
        return merge_equal_features(rows, label, features, weight) if weight else rows

    def run(task):
        kind, fold, depth = task
        if kind == "refit":
            return task, fit_boosted_trees(merged(folded), label, depth, largest, seed, features,
                                           weight)
        fit_rows = merged(folded.where(F.col(FOLD_COL) != fold))
        held_out = folded.where(F.col(FOLD_COL) == fold)
        model = fit_boosted_trees(fit_rows, label, depth, largest, seed, features, weight)
        mse = model.evaluateEachIteration(held_out, "squared")
        return task, {(depth, k): math.sqrt(mse[k - 1]) for k in tree_counts}

    tasks = [("fold", f, d) for f in range(folds) for d in depths]
    if speculative_refit:
        tasks += [("refit", None, d) for d in depths]
    results = run_parallel(train.sparkSession, run, tasks, parallelism)
    per_fold = [r for t, r in results if t[0] == "fold"]
    refits = {t[2]: r for t, r in results if t[0] == "refit"}
    metrics = []
    for d in depths:
        for k in tree_counts:
            errs = [r[(d, k)] for r in per_fold if (d, k) in r]
            metrics.append({"max_depth": d, "num_trees": k, "mean_rmse": sum(errs) / len(errs)})
    best = min(metrics, key=lambda m: (m["mean_rmse"], m["max_depth"], m["num_trees"]))
    if best["num_trees"] == largest and best["max_depth"] in refits:
        model = refits[best["max_depth"]]
    else:
        model = fit_boosted_trees(merged(folded), label, best["max_depth"], best["num_trees"],
                                  seed, features, weight)
    folded.unpersist()
    return TuningResult(metrics, best, model)


def with_settings(estimator: Estimator, settings: dict) -> Estimator:
    """A copy of ``estimator`` with other settings.

    Settings are matched by name: Spark ignores, without a word, those that were named through
    another estimator object.
    """
    return estimator.copy({estimator.getParam(p.name): v for p, v in settings.items()})


def cross_validate(train: DataFrame, fit_features: Callable[[DataFrame], PipelineModel],
                   estimator: Estimator, param_maps: Sequence[dict], label: str,
                   folds: int = 3, fold_seed: int = 7, parallelism: int = 4,
                   features: str = "features", columns: tuple | None = None,
                   fit_sums: Callable[[SparkSession, ColumnSums], PipelineModel] | None = None
                   ) -> TuningResult:
    """Mean fold RMSE of every setting, with the feature stages refitted inside each fold.

    ``fit_features`` fits the feature stages on the rows it is given. Only the estimator's
    settings vary across the grid, so the feature stages are fitted once per fold and
    their output is shared by every setting, which gives the same result as refitting them
    per setting. The winner (lowest mean RMSE, first in grid order on ties) is refitted,
    feature stages included, on all rows.

    Settings of a least-squares regression are compared on the moments of each fold's rows, so
    the number of passes over the rows does not depend on the number of settings.

    If the feature stages treat every column for itself, ``columns`` may name their category
    columns and number columns, and ``fit_sums`` fit the same stages on ``ColumnSums``. Two passes
    over the rows then do for all folds and the refit.
    """
    if columns:
        categories, numbers = columns
        sums = sum_columns(with_folds(train, folds, fold_seed), categories, [*numbers, label],
                           FOLD_COL, folds)
        if sums and all(s.rows for s in sums):
            return _cross_validate_sums(train.sparkSession, sums, fit_sums, estimator, param_maps,
                                        label, parallelism, features)
    folded = with_folds(train, folds, fold_seed).persist(StorageLevel.MEMORY_AND_DISK)
    sums = [0.0] * len(param_maps)
    for fold in range(folds):
        fit_rows = folded.where(F.col(FOLD_COL) != fold)
        held_out = folded.where(F.col(FOLD_COL) == fold)
        stages = fit_features(fit_rows)
        fit_vec = stages.transform(fit_rows).select(features, label).persist(
            StorageLevel.MEMORY_AND_DISK)
        held_vec = stages.transform(held_out).select(features, label).persist(
            StorageLevel.MEMORY_AND_DISK)

        by_moments = (isinstance(estimator, LinearRegression)
                      and estimator.getLoss() == "squaredError"
                      and fit_vec.first()[features].size <= MAX_MOMENT_FEATURES)
        if by_moments:
            few = rows_with_moments(train.sparkSession, measure_moments(fit_vec, label, features),
                                    label, features).persist()
            fitted = run_parallel(
                train.sparkSession,
                lambda params: with_settings(estimator, params).setWeightCol("weight").fit(few),
                param_maps, parallelism)
            errs = linear_models_rmse(held_vec, fitted, label, features)
            few.unpersist()
        else:
            fitted = run_parallel(
                train.sparkSession, lambda params: with_settings(estimator, params).fit(fit_vec),
                param_maps, parallelism)
            errs = [evaluate_rmse(m.transform(held_vec), label) for m in fitted]
        sums = [s + e for s, e in zip(sums, errs)]
        fit_vec.unpersist()
        held_vec.unpersist()
    folded.unpersist()
    metrics = [{"index": i, "mean_rmse": s / folds, "params": param_maps[i]}
               for i, s in enumerate(sums)]
    best = min(metrics, key=lambda m: (m["mean_rmse"], m["index"]))
    stages = fit_features(train)
    final = with_settings(estimator, best["params"]).fit(stages.transform(train))
    model = PipelineModel(stages=list(stages.stages) + [final])
    return TuningResult(metrics, best, model)


def _cross_validate_sums(spark: SparkSession, folds: Sequence[ColumnSums], fit_sums: Callable,
                         estimator: LinearRegression, param_maps: Sequence[dict], label: str,
                         parallelism: int, features: str) -> TuningResult:
    """``cross_validate`` of a least-squares regression on the sums of each fold's rows."""
    def encode(sums):
        stages = fit_sums(spark, sums)
        moments = moments_of_sums(spark, sums, stages, label, features)
        return stages, rows_with_moments(spark, moments, label, features).persist()

    def fit(params, few):
        return with_settings(estimator, params).setWeightCol(WEIGHT_COL).fit(few)

    errors = []
    for fold, held_out in enumerate(folds):
        stages, few = encode(reduce(add, [s for f, s in enumerate(folds) if f != fold]))
        fitted = run_parallel(spark, partial(fit, few=few), param_maps, parallelism)
        errors.append(rmse_by_moments(
            moments_of_sums(spark, held_out, stages, label, features), fitted))
        few.unpersist()
    metrics = [{"index": i, "mean_rmse": sum(errs) / len(folds), "params": param_maps[i]}
               for i, errs in enumerate(zip(*errors))]
    best = min(metrics, key=lambda m: (m["mean_rmse"], m["index"]))
    stages, few = encode(reduce(add, folds))
    model = PipelineModel(stages=[*stages.stages, fit(best["params"], few)])
    few.unpersist()
    return TuningResult(metrics, best, model)


def threshold_scores(df: DataFrame, col: str = "prediction", cutoff: float = 0.5,
                     output: str | None = None) -> DataFrame:
    """1 when the score, as float, is strictly above ``cutoff``, else 0 (null gives 0)."""
    return df.withColumn(output or col, threshold(col, cutoff))


def fit_and_score(stages, train: DataFrame, df: DataFrame) -> DataFrame:
    """Fit ordered pipeline stages on ``train`` and append predictions to ``df``."""
    from pyspark.ml import Pipeline
    return Pipeline(stages=list(stages)).fit(train).transform(df)


def prediction_table(df: DataFrame, key: str, output: str, prediction: str = "prediction",
                     path: str | None = None) -> DataFrame:
    """Publish key and prediction; with ``path`` (a new folder), also as a delimited file
    with a header."""
    table = df.select(F.col(key), F.col(prediction).alias(output))
    if path:
        table.write.mode("errorifexists").option("header", "true").csv(path)
    return table
