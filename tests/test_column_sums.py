"""Price tuning on sums of the sales against the same stages and fits on the rows themselves."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.operators import models
from tabforge.operators.column_sums import sum_columns
from tabforge.plans import price


@pytest.fixture(scope="module")
def sales(spark):
    """Sales made up for the test, some without a neighborhood."""
    rnd = random.Random(4)
    rows = [(i, rnd.choice(["Old Town", "Edge", "Hill", None]), rnd.choice([1950, 1987, 2003]),
             rnd.randint(1, 12), rnd.choice([2007, 2008]), rnd.choice("YN"),
             rnd.choice(["Norm", "Feedr"]), rnd.randint(3, 8), rnd.randint(4, 6),
             rnd.randint(600, 3000), str(rnd.randint(0, 1500)), rnd.randint(2000, 20000))
            for i in range(900)]
    df = spark.createDataFrame(
        rows, "Id long, Neighborhood string, YearBuilt int, MoSold int, YrSold int, "
              "CentralAir string, Condition1 string, OverallQual int, OverallCond int, "
              "GrLivArea int, TotalBsmtSF string, LotArea int")
    worth = 40 * F.col("GrLivArea") + 9000 * F.col("OverallQual") + F.col("Id") % 7 * 5000
    return df.withColumn("SalePrice", worth.cast("double")).repartition(3).cache()


def _sums(sales, groups=1):
    return sum_columns(models.with_folds(price.training_rows(sales), groups),
                       price.INDEXED + price.RAW_ONE_HOT, [*price.AREA_COLUMNS, price.LABEL],
                       models.FOLD_COL, groups)


def test_stages_and_moments_of_the_sums_are_those_of_the_rows(spark, sales):
    train = price.training_rows(sales)
    expected = price.fit_features(train)
    sums = _sums(sales)[0]
    stages = price.fit_counted_features(spark, sums)
    both = zip(*[[row.features.toArray() for row in s.transform(train).orderBy("Id").collect()]
                 for s in (expected, stages)])
    assert all(np.allclose(a, b, rtol=1e-12) for a, b in both)
    found = models.moments_of_sums(spark, sums, stages, price.LABEL)
    wanted = models.measure_moments(expected.transform(train), price.LABEL)
    assert found.count == wanted.count == 900
    for part in ("means", "deviations", "correlations"):
        assert np.allclose(getattr(found, part), getattr(wanted, part), rtol=1e-9, atol=1e-9)


def test_tuning_reads_the_sales_twice_and_agrees_with_fits_on_all_rows(spark, sales):
    estimator = price.elastic_net(price.LABEL, 0.1, 0.0, True, max_iter=200)
    grid = price.price_grid()[::30]
    train = price.training_rows(sales)
    slow = models.cross_validate(train, price.fit_features, estimator, grid, price.LABEL)
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        read.add(1)
        return value

    watched = train.withColumn(price.LABEL, counted.asNondeterministic()(price.LABEL))
    fast = models.cross_validate(
        watched, price.fit_features, estimator, grid, price.LABEL,
        columns=(price.INDEXED + price.RAW_ONE_HOT, price.AREA_COLUMNS),
        fit_sums=price.fit_counted_features)
    assert read.value <= 2 * 900
    assert fast.best["index"] == slow.best["index"]
    for a, b in zip(fast.metrics, slow.metrics):
        assert a["mean_rmse"] == pytest.approx(b["mean_rmse"], rel=1e-9)
    prices = [[r.prediction for r in t.model.transform(train).orderBy("Id").collect()]
              for t in (fast, slow)]
    assert np.allclose(*prices, rtol=1e-6)


def test_sums_are_left_out_if_a_number_is_missing(sales):
    assert _sums(sales.withColumn("LotArea", F.when(F.col("Id") != 5, F.col("LotArea")))) is None
    assert _sums(sales.limit(0)) is None
