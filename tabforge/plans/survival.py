"""Survival model: feature layout, tuned boosted regression trees and 0/1 predictions.

The model is a gradient-boosted regression on the 0/1 label (scores, not probabilities),
cut at 0.5. Features are Pclass, Sex, Age, Fare and IsAlone as doubles; slots with at most
four distinct training values are treated as categories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions import threshold
from tabforge.operators.features import (assembler, bin_columns, index_vector,
                                         vector_category_maps)
from tabforge.operators.models import (FOLD_COL, MAX_BINS, WEIGHT_COL, TuningResult,
                                       fold_distinct_rows, tune_boosted_trees)
from tabforge.operators.ordering import split_rows
from tabforge.plans import survival_prep as prep
from tabforge.session import checkpoint_base, job_dir
from tabforge.sources import delivered_files, ensure_database, read_input, replace_table
from tabforge.sources.versions import latest_version, new_version

DATABASE = "tabforge"
LABEL = "Survived"
FEATURES = list(prep.DEFAULT_SPEC.features)
BINNED = ["Age", "Fare"]
# Settings compared by the tuning: tree depth by number of trees.
SUBMISSION_GRID = {"depths": (2, 5), "tree_counts": (10, 300)}
HOLDOUT_GRID = {"depths": (2, 5), "tree_counts": (10, 100)}
# Cutoffs compared with the fixed 0.5.
CUTOFFS = (0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7)


def labeled_features(manifest: DataFrame) -> DataFrame:
    """Prepared labeled rows as doubles, rows with a missing feature left out."""
    prepared = prep.as_double(prep.prepare_training(manifest), keep_key=None)
    return prepared.where(prep.complete_features())


def scoring_features(pending: DataFrame) -> DataFrame:
    """Prepared rows to score as doubles (all rows kept) with a completeness flag."""
    prepared = prep.as_double(prep.prepare_scoring(pending))
    return prepared.withColumn("_complete", prep.complete_features())


def fit_layout(labeled: DataFrame):
    """Assembler and fitted vector indexer (categorical slots learned on labeled rows).

    Scoring rows may hold missing or unseen values; they pass through as an extra
    category and their scores are overridden.
    """
    assemble = assembler(FEATURES, "raw_features", handle_invalid="keep")
    indexer = index_vector(assemble.transform(labeled), "raw_features", "features",
                           max_categories=4, handle_invalid="keep")
    return assemble, indexer


def tune_survival_trees(labeled: DataFrame, depths, tree_counts, folds: int = 3, seed: int = 42,
                        parallelism: int = 6) -> tuple[list, TuningResult]:
    """Feature stages fitted on ``labeled``, and boosted trees tuned on what they give.

    Ages and fares are binned first, as the trees would do for each fit. Then few different rows
    are left, so that boosting takes about as long for any number of passengers.
    """
    bins = bin_columns(labeled, BINNED, MAX_BINS)
    columns = [f"{c}_bin" if c in BINNED else c for c in FEATURES]
    few = fold_distinct_rows(bins.transform(labeled), [*columns, LABEL], folds)
    assemble = assembler(columns, "raw_features", handle_invalid="keep")
    # All fits read these few rows again and again; one task each is quickest. They are counted
    # by many tasks before: one that did it all would need the memory of all. They are stored, so
    # that the passengers aren't read again if an executor is lost with its cached rows.
    checkpoint_base(labeled.sparkSession)
    rows = assemble.transform(few.repartition(1).checkpoint()).persist()
    indexer = index_vector(rows, "raw_features", "features", max_categories=4,
                           handle_invalid="keep")
    vectors = indexer.transform(rows).select("features", LABEL, FOLD_COL, WEIGHT_COL)
    tuning = tune_boosted_trees(vectors, LABEL, depths, tree_counts, folds, seed,
                                parallelism=parallelism, weight=WEIGHT_COL)
    rows.unpersist()
    return [bins, assemble, indexer, tuning.model.setPredictionCol("score")], tuning


@dataclass
class SurvivalModel:
    """Fitted layout and tuned trees, savable as one pipeline."""

    pipeline: PipelineModel
    tuning: TuningResult


def train_survival_model(manifest: DataFrame, depths=SUBMISSION_GRID["depths"],
                         tree_counts=SUBMISSION_GRID["tree_counts"], folds: int = 3,
                         seed: int = 42, parallelism: int = 6) -> SurvivalModel:
    """Tune boosted trees on all labeled rows by mean fold RMSE and refit the winner."""
    stages, tuning = tune_survival_trees(labeled_features(manifest), depths, tree_counts, folds,
                                         seed, parallelism)
    return SurvivalModel(PipelineModel(stages=stages), tuning)


def score_table(spark: SparkSession, pipeline: PipelineModel) -> DataFrame | None:
    """``score`` of every different row that the trees can be given, by binned features.

    The model sees ages and fares as bins, so there are only some thousand such rows. ``Pclass`` is
    null for all classes unknown to the model, which have one score. There is no such table for a
    model that takes the class as a quantity.
    """
    bins, assemble, indexer, _ = pipeline.stages
    if FEATURES.index("Pclass") not in indexer.categoryMaps:
        return None
    classes = [float(c) for c in indexer.categoryMaps[FEATURES.index("Pclass")]]
    values = {"Pclass": [*classes, max(classes) + 1], "Sex": [0.0, 1.0], "IsAlone": [0.0, 1.0]}
    for name, splits in zip(bins.getOutputCols(), bins.getSplitsArray()):
        values[name] = [float(i) for i in range(len(splits) - 1)]
    rows = spark.range(1)
    for name in assemble.getInputCols():
        rows = rows.withColumn(name, F.explode(F.array(*map(F.lit, values[name]))))
    scored = PipelineModel(stages=pipeline.stages[1:]).transform(
        rows.repartition(spark.sparkContext.defaultParallelism))
    checkpoint_base(spark)
    # Stored once, since each batch of a stream reads it again.
    return scored.select(F.when(F.col("Pclass").isin(classes), F.col("Pclass")).alias("Pclass"),
                         *assemble.getInputCols()[1:], "score").checkpoint()


def with_scores(pipeline: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the model's ``score`` to rows with numeric features; null if a feature is missing.

    The trees are run once per different row of binned features, not once per passenger.
    """
    table = score_table(rows.sparkSession, pipeline)
    if table is None:
        return pipeline.transform(rows).select(*rows.columns, F.when(
            prep.complete_features(), F.col("score")).alias("score"))
    bins, assemble = pipeline.stages[:2]
    keys = assemble.getInputCols()
    table = table.select(*[F.col(k).alias(f"_scored_{k}") for k in keys], "score")
    classes = [float(c) for c in pipeline.stages[2].categoryMaps[FEATURES.index("Pclass")]]
    known = F.when(F.col("Pclass").isin(classes), F.col("Pclass"))
    # Null stands for other classes in the table; a missing class is told apart below.
    same = known.eqNullSafe(F.col("_scored_Pclass"))
    for key in keys:
        if key != "Pclass":
            same = same & (F.col(key) == F.col(f"_scored_{key}"))
    return bins.transform(rows).join(F.broadcast(table), same, "left").select(
        *rows.columns, F.when(prep.complete_features(), F.col("score")).alias("score"))


def score_pending(pipeline: PipelineModel, pending: DataFrame) -> DataFrame:
    """PassengerID and 0/1 prediction for every row to score (0 if a feature is missing)."""
    scored = with_scores(pipeline, scoring_features(pending))
    prediction = F.when(F.col("_complete"), threshold("score")).otherwise(F.lit(0))
    return scored.select("PassengerID", prediction.alias("prediction"))


PREDICTION_SCHEMA = T.StructType([T.StructField("PassengerID", T.LongType()),
                                  T.StructField("prediction", T.IntegerType())])


TUNING_SCHEMA = "max_depth int, num_trees int, mean_rmse double, is_best boolean"


def tuning_table(spark: SparkSession, tuning: TuningResult) -> DataFrame:
    """One row per compared setting with its mean fold RMSE and whether it won."""
    best = tuning.best
    rows = [(m["max_depth"], m["num_trees"], float(m["mean_rmse"]),
             m["max_depth"] == best["max_depth"] and m["num_trees"] == best["num_trees"])
            for m in tuning.metrics]
    return spark.createDataFrame(rows, TUNING_SCHEMA)


def save_survival_model(spark: SparkSession, model: SurvivalModel, folder: str) -> None:
    """Save the fitted pipeline, then its tuning report, as a new version below ``folder``;
    earlier versions stay."""
    version = new_version(f"{folder}/saved")
    model.pipeline.write().save(f"{version}/model")
    tuning_table(spark, model.tuning).write.parquet(f"{version}/tuning")


def _model_folder(spark: SparkSession, data_dir: str, manifest: DataFrame,
                  depths=SUBMISSION_GRID["depths"],
                  tree_counts=SUBMISSION_GRID["tree_counts"]) -> str:
    """Folder of the models tuned over these settings on the files behind ``manifest``."""
    return job_dir(spark, "predict_survival", data_dir,
                   state=(delivered_files(manifest), tuple(depths), tuple(tree_counts)))


def _saved(spark: SparkSession, data_dir: str) -> str:
    """Newest saved ``model`` and ``tuning`` for the labeled passengers as they are now; tuned
    and saved first if missing."""
    manifest = read_input(spark, data_dir, "passenger_manifest")
    folder = _model_folder(spark, data_dir, manifest)
    # The report is written last, so a version that has one is complete.
    version = latest_version(spark, f"{folder}/saved", "tuning/part-*")
    if version is None:
        save_survival_model(spark, train_survival_model(manifest), folder)
        version = latest_version(spark, f"{folder}/saved", "tuning/part-*")
    return version


def saved_survival_model(spark: SparkSession, data_dir: str, path: str | None = None
                         ) -> PipelineModel:
    """The survival model saved by ``predict_survival`` for these inputs (or at ``path``);
    tuned, fitted and saved there first if it is missing."""
    return PipelineModel.load(path or f"{_saved(spark, data_dir)}/model")


def predict_survival(spark: SparkSession, data_dir: str, output: str | None = None,
                     depths=SUBMISSION_GRID["depths"],
                     tree_counts=SUBMISSION_GRID["tree_counts"], database: str = DATABASE,
                     labeled: str | None = None, pending: str | None = None) -> DataFrame:
    """Tune on all labeled passengers, save the model with its tuning report, and publish
    PassengerID, prediction.

    ``labeled`` and ``pending`` name other inputs than the delivered tables: a path or a stored
    table. The predictions are stored as ``survival_predictions`` of ``database`` and published
    as a delimited file with a header, which is returned.
    """
    manifest = read_input(spark, data_dir, "passenger_manifest", labeled)
    output = output or _model_folder(spark, data_dir, manifest, depths, tree_counts)
    model = train_survival_model(manifest, depths, tree_counts)
    save_survival_model(spark, model, output)
    ensure_database(spark, database, f"{output}/_db/{database}.db")
    published = replace_table(
        score_pending(model.pipeline, read_input(spark, data_dir, "passenger_pending", pending)),
        database, "survival_predictions", f"{output}/table")
    target = new_version(f"{output}/predictions")
    published.write.option("header", "true").csv(target)
    return spark.read.option("header", "true").schema(PREDICTION_SCHEMA).csv(target)


def survival_feature_importance(spark: SparkSession, data_dir: str,
                                model_path: str | None = None) -> DataFrame:
    """Importance of each survival feature in the tuned boosted trees (sums to 1), to
    explain what drives the published predictions."""
    trees = saved_survival_model(spark, data_dir, model_path).stages[-1]
    weights = trees.featureImportances.toArray()
    rows = [(i, name, float(weights[i])) for i, name in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "slot int, feature string, importance double")


def survival_prediction_drift(spark: SparkSession, data_dir: str,
                              model_path: str | None = None) -> DataFrame:
    """Per class and recoded Sex: labeled passengers and their survival rate next to the
    passengers to score and the share the saved model predicts to survive, to catch
    scoring drift. A group present on one side only has nulls for the other."""
    keys = ["Pclass", "Sex"]
    labeled = prep.prepare_training(read_input(spark, data_dir, "passenger_manifest"))
    known = labeled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("labeled"),
        F.avg("Survived").cast("double").alias("labeled_survival_rate"))
    prepared = prep.prepare_scoring(read_input(spark, data_dir, "passenger_pending"))
    features = prepared.select(
        F.col("Pclass").alias("_class"), F.col("Sex").alias("_sex"),
        *[(prep.sex_as_double() if c == "Sex" else F.col(c).cast("double")).alias(c)
          for c in FEATURES]).withColumn("_complete", prep.complete_features())
    scored = with_scores(saved_survival_model(spark, data_dir, model_path), features)
    predicted = scored.groupBy(F.col("_class").alias("Pclass"), F.col("_sex").alias("Sex")).agg(
        F.count(F.lit(1)).alias("pending"),
        F.avg(F.when(F.col("_complete"), threshold("score")).otherwise(F.lit(0)))
        .cast("double").alias("predicted_survival_rate"))
    # Both sides hold one row per group.
    cond = [known[k].eqNullSafe(predicted[k]) for k in keys]
    return known.join(predicted, cond, "full_outer").select(
        *[F.coalesce(known[k], predicted[k]).alias(k) for k in keys],
        "labeled", "labeled_survival_rate", "pending", "predicted_survival_rate")


def survival_cv_grid_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold RMSE of every depth and tree-count setting and which one wins: the tuning
    report saved with the survival model (tuned and saved first if missing)."""
    return spark.read.schema(TUNING_SCHEMA).parquet(f"{_saved(spark, data_dir)}/tuning")


def index_survival_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical slots of the survival features and the category of each of their values."""
    labeled = labeled_features(read_input(spark, data_dir, "passenger_manifest"))
    _, indexer = fit_layout(labeled)
    return spark.createDataFrame(vector_category_maps(indexer, FEATURES),
                                 "slot int, feature string, value double, category int")


def assemble_survival_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete prepared pending row as (PassengerID, slot, feature, value) rows."""
    rows = scoring_features(read_input(spark, data_dir, "passenger_pending")).where("_complete")
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature"),
                               F.col(c).alias("value")) for i, c in enumerate(FEATURES)])
    return rows.select("PassengerID", F.inline(slots))


def survival_holdout_experiment(spark: SparkSession, data_dir: str, seed: int = 42
                                ) -> DataFrame:
    """Hold out about 30% of labeled rows, tune on the rest and score the holdout.

    Returns every holdout row with its features, label, score, 0/1 prediction and the
    constant baseline 0. The seed is recorded below the job's folder.
    """
    spark.createDataFrame([(int(seed),)], "seed long").write.parquet(
        new_version(f"{job_dir(spark, 'survival_holdout_experiment', data_dir)}/split"))
    manifest = read_input(spark, data_dir, "passenger_manifest")
    # The split is written to the shared checkpoint folder once, so both sides are read
    # from the same rows even if executors are lost later.
    checkpoint_base(spark)
    sides = split_rows(manifest, ["PassengerID"], 0.7, int(seed)).checkpoint(eager=True)
    train = labeled_features(sides.where(F.col("side") == "train"))
    holdout = labeled_features(sides.where(F.col("side") == "holdout"))
    stages, _ = tune_survival_trees(train, **HOLDOUT_GRID, seed=int(seed))
    scored = with_scores(PipelineModel(stages=stages), holdout)
    return scored.select(F.col(LABEL).cast("double").alias(LABEL), *FEATURES,
                         F.col("score").cast("double"), threshold("score").alias("prediction"),
                         F.lit(0).alias("baseline"))


def accuracy_by_cutoff(scored: DataFrame, cutoffs=CUTOFFS) -> DataFrame:
    """One row per cutoff: scored passengers, survivors, passengers scored above the cutoff, and
    those for whom that agrees with what happened."""
    scored = scored.select(
        (F.col(LABEL) == 1).alias("survived"), F.col("score").cast("float").alias("score"),
        F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff"))
    above = F.col("score") > F.col("cutoff")
    return scored.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("holdout_rows"), F.count_if("survived").alias("survivors"),
        F.count_if(above).alias("predicted_survivors"),
        F.count_if(above == F.col("survived")).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("holdout_rows"))


def survival_threshold_sweep(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Accuracy of the holdout experiment's scores at each cutoff, to check the fixed 0.5."""
    return accuracy_by_cutoff(survival_holdout_experiment(spark, data_dir, seed))
