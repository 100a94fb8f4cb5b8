"""House price model: encoded and scaled features, tuned elastic-net regression.

Feature stages are fitted on training rows only: the three areas are divided by their
sample deviations; Neighborhood, YearBuilt, MoSold, YrSold and CentralAir are indexed by
frequency and one-hot encoded (unseen values all zeros); OverallQual and OverallCond are
one-hot encoded by value (values above the training maximum all zeros); Condition1 enters
as its frequency index.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.operators.column_sums import ColumnSums
from tabforge.operators.features import (assembler, bin_columns, category_indexer, one_hot,
                                         scaler)
from tabforge.operators.models import (FOLD_COL, cross_validate, elastic_net, fit_elastic_net,
                                       rmse_column, with_folds)
from tabforge.operators.ordering import split_rows
from tabforge.plans.houses import AREA_COLUMNS, BASEMENT_FILL, with_basement_area
from tabforge.session import checkpoint_base, job_dir
from tabforge.sources import delivered_files, ensure_database, read_input, replace_table
from tabforge.sources.versions import latest_version, new_version

DATABASE = "tabforge"
LABEL = "SalePrice"
INDEXED = ["Neighborhood", "YearBuilt", "MoSold", "YrSold", "CentralAir", "Condition1"]
ONE_HOT_INDEXED = ["Neighborhood", "YearBuilt", "MoSold", "YrSold"]
RAW_ONE_HOT = ["OverallQual", "OverallCond"]
# Penalty by intercept by L1 share: 6 x 2 x 11 = 132 settings.
REG_PARAMS = (0.1, 0.08, 0.06, 0.04, 0.02, 0.01)
INTERCEPTS = (False, True)
L1_RATIOS = tuple(round(i / 10, 1) for i in range(11))
EXPLAINED = [*AREA_COLUMNS, "Neighborhood", "YearBuilt", "MoSold", "YrSold", "OverallQual",
             "OverallCond", "CentralAir", "Condition1"]
RANGE_SCHEMA = f"Id long, {LABEL} double, low double, high double"


def training_rows(sales: DataFrame) -> DataFrame:
    """Sales with the basement area as a number; rows whose area text is not a number
    cannot be placed on the feature scale and are left out."""
    return with_basement_area(sales).where(F.col("TotalBsmtSF").isNotNull())


def scoring_rows(listings: DataFrame) -> DataFrame:
    """Listings with the basement area as a number, 1046 where the text is not one."""
    return with_basement_area(listings, BASEMENT_FILL)


def feature_pipeline() -> Pipeline:
    """Unfitted feature stages; the final vector is ``features``."""
    indexed = [f"{c}_idx" for c in ONE_HOT_INDEXED] + ["CentralAir_idx"]
    # Indexed columns already carry an extra bucket for unseen values; it is the dropped
    # last slot, so unseen values encode as zeros. Raw scores above the training maximum
    # are invalid values, kept as the dropped last slot too.
    vectors = ([f"{c}_vec" for c in indexed[:-1]] + [f"{c}_vec" for c in RAW_ONE_HOT]
               + ["CentralAir_idx_vec"])
    return Pipeline(stages=[
        assembler(AREA_COLUMNS, "areas"),
        scaler("areas", "areas_scaled"),
        category_indexer(INDEXED, "_idx", "keep"),
        one_hot(indexed, "_vec", "error"),
        one_hot(RAW_ONE_HOT, "_vec", "keep"),
        assembler(vectors + ["Condition1_idx", "areas_scaled"], "features"),
    ])


def fit_features(train: DataFrame) -> PipelineModel:
    """Fit the feature stages on the given training rows."""
    return feature_pipeline().fit(train)


def fit_counted_features(spark: SparkSession, sums: ColumnSums) -> PipelineModel:
    """The stages that ``fit_features`` fits on the rows behind ``sums``."""
    areas, scale, index, *encoders = feature_pipeline().getStages()
    # Two numbers a square root of 2 apart have a sample deviation of 1.
    spread = spark.createDataFrame(
        [[0.0] * len(AREA_COLUMNS), [math.sqrt(2) * sums.deviation(c) for c in AREA_COLUMNS]],
        AREA_COLUMNS)
    scaled = Pipeline(stages=[areas, scale]).fit(spread)
    indexed = []
    for column, output in zip(index.getInputCols(), index.getOutputCols()):
        ranked = sorted((-rows, str(value)) for value, rows in sums.counts(column).items()
                        if value is not None)
        indexed.append(StringIndexerModel.from_labels(
            [value for _, value in ranked], column, output, index.getHandleInvalid()))
    return Pipeline(stages=[*scaled.stages, *indexed, *encoders]).fit(sums.examples(spark))


def price_grid() -> list[dict]:
    """The 132 elastic-net settings, penalty-major, as estimator parameter maps."""
    lr = elastic_net(LABEL, 0.1, 0.0, True)
    return [{lr.regParam: r, lr.fitIntercept: i, lr.elasticNetParam: a}
            for r, i, a in itertools.product(REG_PARAMS, INTERCEPTS, L1_RATIOS)]


def tune_price_model(sales: DataFrame, folds: int = 3, parallelism: int = 8):
    """Cross-validate the 132 settings with features refitted per fold; refit the best."""
    train = training_rows(sales)
    estimator = elastic_net(LABEL, 0.1, 0.0, True, max_iter=200)
    return cross_validate(train, fit_features, estimator, price_grid(), LABEL, folds,
                          parallelism=parallelism, columns=(INDEXED + RAW_ONE_HOT, AREA_COLUMNS),
                          fit_sums=fit_counted_features)


PRICE_SCHEMA = T.StructType([T.StructField("Id", T.LongType()),
                             T.StructField(LABEL, T.DoubleType())])


def score_listings(model: PipelineModel, listings: DataFrame) -> DataFrame:
    return model.transform(scoring_rows(listings)).select(
        "Id", F.col("prediction").cast("double").alias(LABEL))


TUNING_SCHEMA = ("reg_param double, l1_ratio double, fit_intercept boolean, "
                 "mean_rmse double, is_best boolean")


def tuning_table(spark: SparkSession, tuning) -> DataFrame:
    """One row per elastic-net setting with its mean fold RMSE and whether it won."""
    best = tuning.best["index"]
    rows = []
    for m in tuning.metrics:
        params = {p.name: v for p, v in m["params"].items()}
        rows.append((float(params["regParam"]), float(params["elasticNetParam"]),
                     bool(params["fitIntercept"]), float(m["mean_rmse"]), m["index"] == best))
    return spark.createDataFrame(rows, TUNING_SCHEMA)


def save_price_model(spark: SparkSession, tuning, folder: str) -> None:
    """Save the fitted pipeline, then its tuning report, as a new version below ``folder``;
    earlier versions stay."""
    version = new_version(f"{folder}/saved")
    tuning.model.write().save(f"{version}/model")
    tuning_table(spark, tuning).write.parquet(f"{version}/tuning")


def _model_folder(spark: SparkSession, data_dir: str, sales: DataFrame) -> str:
    """Folder of the models tuned on the files behind ``sales``."""
    return job_dir(spark, "predict_house_price", data_dir, state=delivered_files(sales))


def _saved(spark: SparkSession, data_dir: str) -> str:
    """Newest saved ``model`` and ``tuning`` for the sales as they are now; tuned and saved
    first if missing."""
    sales = read_input(spark, data_dir, "house_sales")
    folder = _model_folder(spark, data_dir, sales)
    # The report is written last, so a version that has one is complete.
    version = latest_version(spark, f"{folder}/saved", "tuning/part-*")
    if version is None:
        save_price_model(spark, tune_price_model(sales), folder)
        version = latest_version(spark, f"{folder}/saved", "tuning/part-*")
    return version


def saved_price_model(spark: SparkSession, data_dir: str, path: str | None = None
                      ) -> PipelineModel:
    """The price model saved by ``predict_house_price`` for these inputs (or at ``path``);
    tuned, fitted and saved there first if it is missing."""
    return PipelineModel.load(path or f"{_saved(spark, data_dir)}/model")


def predict_house_price(spark: SparkSession, data_dir: str, output: str | None = None,
                        database: str = DATABASE, sales: str | None = None,
                        listings: str | None = None) -> DataFrame:
    """Tune on the sales, save the model with its tuning report, and publish Id, SalePrice for
    every listing.

    ``sales`` and ``listings`` name other inputs than the delivered tables: a path or a stored
    table. The predictions are stored as ``price_predictions`` of ``database`` and published as
    a delimited file with a header, which is returned.
    """
    sold = read_input(spark, data_dir, "house_sales", sales)
    output = output or _model_folder(spark, data_dir, sold)
    tuning = tune_price_model(sold)
    save_price_model(spark, tuning, output)
    ensure_database(spark, database, f"{output}/_db/{database}.db")
    published = replace_table(
        score_listings(tuning.model, read_input(spark, data_dir, "house_listings", listings)),
        database, "price_predictions", f"{output}/table")
    target = new_version(f"{output}/predictions")
    published.write.option("header", "true").csv(target)
    return spark.read.option("header", "true").schema(PRICE_SCHEMA).csv(target)


def price_holdout_experiment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Hold out about 30% of the sales, tune the price model on the rest and price the holdout, to
    learn how far off published prices will be.

    Returns every held-out sale with its price, the predicted one and, as ``baseline``, the mean
    price of the other sales. The seed and both errors are recorded below the job's folder.
    """
    checkpoint_base(spark)
    # Stored once, so that both sides are read from the same rows.
    sides = split_rows(read_input(spark, data_dir, "house_sales"), ["Id"], 0.7, int(seed)).checkpoint()
    train, holdout = (sides.where(F.col("side") == side).drop("side") for side in ("train", "holdout"))
    tuning = tune_price_model(train)
    baseline = train.agg(F.avg(LABEL)).first()[0]
    priced = tuning.model.transform(scoring_rows(holdout)).select(
        "Id", LABEL, F.col("prediction").cast("double").alias("prediction"),
        F.lit(baseline).cast("double").alias("baseline"))
    priced.agg(F.lit(int(seed)).cast("long").alias("seed"), F.count(F.lit(1)).alias("holdout_rows"),
               rmse_column(LABEL).alias("rmse"), rmse_column(LABEL, "baseline").alias("baseline_rmse")
               ).write.parquet(new_version(
                   f"{job_dir(spark, 'price_holdout_experiment', data_dir)}/report"))
    return priced


def price_cv_grid_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold RMSE of each of the 132 settings, with the winner marked: the tuning
    report saved with the price model (tuned and saved first if missing)."""
    return spark.read.schema(TUNING_SCHEMA).parquet(f"{_saved(spark, data_dir)}/tuning")


def price_coefficients_by_feature(spark: SparkSession, data_dir: str,
                                  model_path: str | None = None) -> DataFrame:
    """Coefficient of every slot of the tuned price model with the slot's name (source
    column and category, or scaled area), plus the intercept, to review what the elastic
    net keeps and drops."""
    model = saved_price_model(spark, data_dir, model_path)
    regression = model.stages[-1]
    sales = training_rows(read_input(spark, data_dir, "house_sales"))
    features = PipelineModel(stages=model.stages[:-1]).transform(sales.limit(0))
    attrs = features.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    names = {a["idx"]: a.get("name", "") for group in attrs.values() for a in group}
    coefficients = regression.coefficients.toArray()
    rows = [(-1, "intercept", float(regression.intercept))] + [
        (i, names.get(i, f"slot_{i}"), float(w)) for i, w in enumerate(coefficients)]
    return spark.createDataFrame(rows, "slot int, feature string, coefficient double")


def nonzero_slots(vector: str) -> tuple[Column, Column]:
    """Numbers and values of a vector column's slots that aren't 0, in slot order.

    Sparse vectors are read as they are: of some hundred slots only about a dozen are set.
    """
    stored = F.unwrap_udt(vector)
    values = stored["values"]
    slots = F.coalesce(stored["indices"], F.sequence(F.lit(0), F.size(values) - 1))
    return (F.filter(slots, lambda _, place: values[place] != 0),
            F.filter(values, lambda value: value != 0))


def feature_amounts(model: PipelineModel, sales: DataFrame) -> dict:
    """By feature, the expression of what it adds to a price, for rows that ``model`` has
    transformed."""
    layout, regression = model.stages[-2:]
    # One transformed row tells how many slots each part of the vector takes.
    parts = PipelineModel(stages=model.stages[:-2]).transform(sales).select(
        layout.getInputCols()).first()
    slots, values = nonzero_slots("features")
    coefficients = F.lit(regression.coefficients.toArray().tolist())
    products = F.zip_with(slots, values, lambda slot, value: F.struct(
        slot.alias("slot"), (value * coefficients[slot]).alias("amount")))
    amounts, start = {}, 0
    for part in layout.getInputCols():
        names = AREA_COLUMNS if part == "areas_scaled" else [part.split("_")[0]]
        width = getattr(parts[part], "size", 1) // len(names)
        for name in names:
            amounts[name] = F.aggregate(products, F.lit(0.0), lambda total, product: total + F.when(
                product["slot"].between(start, start + width - 1), product["amount"]).otherwise(0.0))
            start += width
    return amounts


def explain_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's predicted price, broken down into what each feature adds to the average.

    ``average_price`` is the mean prediction over the sales the model was fitted on. A feature's
    column holds what the listing's value adds to the prediction, less the mean of that over the
    same sales, so the average and the eleven amounts sum up to the price.
    """
    model = saved_price_model(spark, data_dir)
    sales = training_rows(read_input(spark, data_dir, "house_sales"))
    amounts = feature_amounts(model, sales)
    mean = model.transform(sales).agg(F.avg("prediction").alias("average_price"), *[
        F.avg(amount).alias(name) for name, amount in amounts.items()]).first()
    listings = scoring_rows(read_input(spark, data_dir, "house_listings"))
    return model.transform(listings).select(
        "Id", F.col("prediction").alias(LABEL), F.lit(mean.average_price).alias("average_price"),
        *[(amounts[name] - F.lit(mean[name])).alias(name) for name in EXPLAINED])


def unseen_prices(sales: DataFrame, setting: dict, folds: int = 3) -> DataFrame:
    """SalePrice of each sale and its ``prediction`` by a model fitted on the other folds.

    ``setting`` holds the elastic net's ``reg``, ``l1_ratio`` and ``intercept``.
    """
    checkpoint_base(sales.sparkSession)
    # Stored once, so that a sale stays in its fold however often it is read.
    folded = with_folds(training_rows(sales), folds).checkpoint()
    priced = []
    for fold in range(folds):
        train = folded.where(F.col(FOLD_COL) != fold)
        stages = fit_features(train)
        model = elastic_net(LABEL, **setting).fit(stages.transform(train))
        held_out = stages.transform(folded.where(F.col(FOLD_COL) == fold))
        priced.append(model.transform(held_out).select(LABEL, "prediction"))
    return reduce(DataFrame.union, priced)


def with_price_range(priced: DataFrame, unseen: DataFrame, coverage: float = 0.9,
                     levels: int = 10) -> DataFrame:
    """Add ``low`` and ``high`` around each ``prediction``, which hold the true price with
    probability ``coverage``.

    The range leaves out the same share of the errors of ``unseen`` at both ends. Dear houses have
    larger errors, so each of ``levels`` price levels has its own range; a level without sales
    has that of all sales.
    """
    unseen = unseen.persist()
    level = bin_columns(unseen, ["prediction"], levels, "_level")
    ends = F.percentile_approx(F.col(LABEL) - F.col("prediction"),
                               [(1 - coverage) / 2, (1 + coverage) / 2], 10000).alias("ends")
    # At most one row per level, and one for missing predictions.
    ranges = {row.prediction_level: row.ends for row in
              level.transform(unseen).groupBy("prediction_level").agg(ends).collect()}
    every = unseen.agg(ends).first().ends
    unseen.unpersist()
    found = F.coalesce(F.try_element_at(
        F.create_map(*[F.lit(v) for pair in ranges.items() for v in pair]),
        F.col("prediction_level")), F.lit(every))
    ranged = level.transform(priced).withColumn("ends", found)
    return ranged.withColumn("low", F.col("prediction") + F.least(F.col("ends")[0], F.lit(0.0))
                             ).withColumn("high", F.col("prediction") + F.greatest(
                                 F.col("ends")[1], F.lit(0.0))).drop("prediction_level", "ends")


def listing_price_ranges(spark: SparkSession, data_dir: str, output: str | None = None
                         ) -> DataFrame:
    """Publish every listing's predicted price with a range that holds the true price nine times
    out of ten.

    Prices come from the model that ``predict_house_price`` saved. How far it may be off is learned
    from sales priced by models with the same setting that have not seen them. The result is
    written as a delimited file with a header below ``output``, and returned.
    """
    output = output or job_dir(spark, "listing_price_ranges", data_dir)
    best = price_cv_grid_metrics(spark, data_dir).where("is_best").first()
    unseen = unseen_prices(read_input(spark, data_dir, "house_sales"), {
        "reg": best.reg_param, "l1_ratio": best.l1_ratio, "intercept": best.fit_intercept})
    listings = scoring_rows(read_input(spark, data_dir, "house_listings"))
    priced = saved_price_model(spark, data_dir).transform(listings).select("Id", "prediction")
    target = new_version(f"{output}/ranges")
    with_price_range(priced, unseen).select(
        "Id", F.col("prediction").alias(LABEL), "low", "high").write.option("header", "true").csv(target)
    return spark.read.option("header", "true").schema(RANGE_SCHEMA).csv(target)


def price_residuals_by_neighborhood(spark: SparkSession, data_dir: str,
                                    model_path: str | None = None) -> DataFrame:
    """Errors of the saved price model on the sales per neighborhood and sale year: sales,
    mean residual (actual minus predicted) and RMSE, to find where the model is weakest."""
    model = saved_price_model(spark, data_dir, model_path)
    scored = model.transform(training_rows(read_input(spark, data_dir, "house_sales")))
    residual = F.col(LABEL) - F.col("prediction")
    return scored.groupBy("Neighborhood", "YrSold").agg(
        F.count(F.lit(1)).alias("sales"),
        F.avg(residual).cast("double").alias("mean_residual"),
        F.sqrt(F.avg(residual * residual)).cast("double").alias("rmse"))


def fit_price_elastic_net(spark: SparkSession, data_dir: str, reg: float = 0.1,
                          l1_ratio: float = 0.5) -> DataFrame:
    """Intercept and raw-unit coefficients of one elastic-net fit of SalePrice on the three
    areas (sales whose basement text is not a number are left out)."""
    rows = assembler(AREA_COLUMNS, "features").transform(
        training_rows(read_input(spark, data_dir, "house_sales")))
    model = fit_elastic_net(rows, LABEL, reg, l1_ratio, True, max_iter=1000, tol=1e-12)
    terms = [("intercept", float(model.intercept))] + [
        (c, float(w)) for c, w in zip(AREA_COLUMNS, model.coefficients.toArray())]
    return spark.createDataFrame(terms, "term string, coefficient double")


def house_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's and listing's price-model feature vector, fitted on all sales, as the
    vector width with the indices and values of its non-zero slots."""
    sales = training_rows(read_input(spark, data_dir, "house_sales"))
    model = fit_features(sales)
    listings = scoring_rows(read_input(spark, data_dir, "house_listings"))

    def flat(df: DataFrame, side: str) -> DataFrame:
        stored = F.unwrap_udt("features")
        slots, values = nonzero_slots("features")
        return model.transform(df).select(
            F.lit(side).alias("side"), "Id",
            F.coalesce(stored["size"], F.size(stored["values"])).alias("width"),
            slots.alias("indices"), values.alias("values"))
    return flat(sales, "sales").unionByName(flat(listings, "listings"))
