"""Six kinds of survival model, compared on passengers that none of them has seen."""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       NaiveBayes, RandomForestClassifier)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import threshold
from tabforge.operators.features import assembler, bin_columns, index_vector
from tabforge.operators.models import (FOLD_COL, MAX_BINS, WEIGHT_COL, boosted_trees,
                                       merge_equal_features, run_parallel, with_folds)
from tabforge.plans.survival import (BINNED, FEATURES, LABEL, labeled_features,
                                     survival_cv_grid_metrics)
from tabforge.session import checkpoint_base, job_dir
from tabforge.sources import read_input
from tabforge.sources.versions import new_version

FOLDS = 3


def survival_models(depth: int, trees: int, seed: int) -> dict:
    """Unfitted models by name; the boosted trees have the given setting."""
    common = {"labelCol": LABEL, "weightCol": WEIGHT_COL}
    return {
        "logistic_regression": LogisticRegression(**common),
        "linear_svm": LinearSVC(regParam=0.001, **common),
        "naive_bayes": NaiveBayes(modelType="gaussian", **common),
        "decision_tree": DecisionTreeClassifier(maxDepth=5, seed=seed, **common),
        "random_forest": RandomForestClassifier(maxDepth=6, numTrees=50, seed=seed, **common),
        "boosted_trees": boosted_trees(LABEL, max_depth=depth, max_iter=trees, weight=WEIGHT_COL),
    }


def _fold_rows(folded: DataFrame, fold: int) -> DataFrame:
    """Different feature vectors of every fold with their number of rows as weight.

    Ages and fares are binned, and categories found, on the rows outside ``fold`` alone.
    """
    bins = bin_columns(folded.where(F.col(FOLD_COL) != fold), BINNED, MAX_BINS)
    columns = [f"{c}_bin" if c in BINNED else c for c in FEATURES]
    few = bins.transform(folded).groupBy(FOLD_COL, LABEL, *columns).agg(
        F.count(F.lit(1)).cast("double").alias(WEIGHT_COL))
    rows = assembler(columns, "raw_features").transform(few.repartition(1)).persist()
    indexer = index_vector(rows.where(F.col(FOLD_COL) != fold), "raw_features", "features",
                           handle_invalid="keep")
    return indexer.transform(rows).select("features", LABEL, FOLD_COL, WEIGHT_COL).persist()


def cross_predict(labeled: DataFrame, models: dict, seed: int = 42, parallelism: int = 6
                  ) -> DataFrame:
    """Predict every row by models fitted on the other folds, and count how often that is right.

    Rows are dealt to three folds at random, the same for every model. All fits work on the few
    different rows that binning leaves, so only the dealing and binning grow with ``labeled``.
    """
    spark = labeled.sparkSession
    checkpoint_base(spark)
    # Stored once, so that a row stays in its fold however often it is read.
    folded = with_folds(labeled.select(LABEL, *FEATURES), FOLDS, seed).checkpoint()
    rows = [_fold_rows(folded, fold) for fold in range(FOLDS)]

    def count(task):
        name, fold = task
        train = rows[fold].where(F.col(FOLD_COL) != fold)
        if isinstance(models[name], GBTRegressor):
            train = merge_equal_features(train, LABEL)
        model = models[name].fit(train)
        scored = model.transform(rows[fold].where(F.col(FOLD_COL) == fold))
        survived, predicted = F.col(LABEL) == 1, threshold("prediction") == 1
        return (name, *scored.agg(*[
            F.coalesce(F.sum(F.when(counted, F.col(WEIGHT_COL))), F.lit(0)).cast("long")
            for counted in (F.lit(True), survived, predicted, survived == predicted)]).first())

    # The slowest first, so that the others run beside it.
    tasks = [(name, fold) for name in reversed(models) for fold in range(FOLDS)]
    counts = spark.createDataFrame(
        run_parallel(spark, count, tasks, parallelism),
        "model string, rows long, survivors long, predicted_survivors long, correct long")
    for fold_rows in rows:
        fold_rows.unpersist()
    return counts.groupBy("model").agg(*[
        F.sum(c).alias(c) for c in counts.columns[1:]]).withColumn(
        "accuracy", F.try_divide("correct", "rows"))


def compare_survival_models(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Accuracy of six kinds of model on labeled passengers held out from their fit, to learn
    whether boosted trees are the right choice for the survival predictions.

    The boosted trees have the setting that ``predict_survival`` chose and its cutoff. The seed of
    the folds is recorded below the job's folder.
    """
    best = survival_cv_grid_metrics(spark, data_dir).where("is_best").first()
    spark.createDataFrame([(int(seed),)], "seed long").write.parquet(
        new_version(f"{job_dir(spark, 'compare_survival_models', data_dir)}/folds"))
    labeled = labeled_features(read_input(spark, data_dir, "passenger_manifest"))
    return cross_predict(labeled, survival_models(best.max_depth, best.num_trees, int(seed)),
                         int(seed))
