"""Jobs whose results are approximate, random or learned, checked against the bounds and
laws they promise on the delivered tables."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabforge.plans import houses, passengers, price, survival
from tabforge.sources import read_input
from tabforge.sources.versions import latest_version


def saved_model(spark, folder):
    return PipelineModel.load(
        f"{latest_version(spark, f'{folder}/saved', 'tuning/part-*')}/model")


def _within_rank(values, got, q, slack):
    """True when some sorted position holding ``got`` lies within ``slack`` of ceil(q*n)."""
    vals = sorted(values)
    target = max(math.ceil(q * len(vals)), 1)
    positions = [i + 1 for i, v in enumerate(vals) if v == got]
    return any(abs(p - target) <= slack for p in positions)


def _present(table_dir, column, keys, table="passenger_manifest", recode=False):
    sex = ("CASE WHEN Sex = 'female' THEN '1' WHEN Sex = 'male' THEN '0' ELSE Sex END"
           if recode else "Sex")
    key_sql = ", ".join(k if k != "Sex" else f"{sex} AS Sex" for k in keys)
    rows = duckdb.sql(f"SELECT {key_sql}, {column} FROM '{table_dir}/{table}.parquet' "
                      f"WHERE {column} IS NOT NULL AND NOT isnan({column})").fetchall()
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[:-1]), []).append(r[-1])
    return groups


def test_approx_age_medians_within_rank_bound(spark, odd_dir):
    out = passengers.group_median_age_approx(spark, odd_dir).collect()
    groups = _present(odd_dir, "Age", ["Pclass", "Sex"], recode=True)
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.Pclass, r.Sex)]
        assert _within_rank(vals, r.median_age, 0.5, math.ceil(len(vals) / 10000))
    order = [(r.Sex is not None, r.Sex or "", r.Pclass) for r in out]
    assert order == sorted(order)


def test_approx_fare_quartiles_within_rank_bound(spark, odd_dir):
    out = passengers.fare_quantiles_by_class_approx(spark, odd_dir).collect()
    groups = _present(odd_dir, "Fare", ["Pclass"])
    for r in out:
        vals = groups[(r.Pclass,)]
        assert r.fares == len(vals)
        for q, got in ((0.25, r.fare_q25), (0.5, r.fare_q50), (0.75, r.fare_q75)):
            assert _within_rank(vals, got, q, math.ceil(len(vals) / 1000))


def test_approx_cardinality_within_five_percent(spark, odd_dir):
    for r in houses.category_cardinality_approx(spark, odd_dir).collect():
        exact = duckdb.sql(f"SELECT count(DISTINCT CAST({r.column_name} AS VARCHAR)) "
                           f"FROM '{odd_dir}/{r.table_name}.parquet'").fetchall()[0][0]
        allowed = 1 if exact < 20 else round(0.05 * exact)
        assert abs(r.approx_distinct - exact) <= allowed


def test_split_is_whole_balanced_and_repeatable(spark, odd_dir):
    first = passengers.split_labeled_passengers(spark, odd_dir, seed=42).cache()
    n = first.count()
    holdout = first.where(F.col("side") == "holdout").count()
    assert abs(holdout - 0.3 * n) <= 4 * math.sqrt(0.21 * n)
    again = passengers.split_labeled_passengers(spark, odd_dir, seed=42)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    prepared = first.drop("side")
    from tabforge.plans.survival_prep import prepare_training
    raw = prepare_training(read_input(spark, odd_dir, "passenger_manifest"))
    assert prepared.exceptAll(raw).count() == 0 and raw.exceptAll(prepared).count() == 0


def test_survival_predictions_beat_the_majority_class(spark, mid_dir, scratch):
    published = survival.predict_survival(spark, mid_dir, scratch, depths=(2, 5),
                                          tree_counts=(10,))
    pending = read_input(spark, mid_dir, "passenger_pending")
    assert published.count() == pending.count()
    assert published.select("PassengerID").distinct().count() == pending.count()
    model = saved_model(spark, scratch)
    manifest = read_input(spark, mid_dir, "passenger_manifest")
    labeled = survival.score_pending(model, manifest).join(
        manifest.select("PassengerID", "Survived").dropDuplicates(["PassengerID"]),
        "PassengerID")
    accuracy = labeled.where(F.col("prediction") == F.col("Survived")).count() / labeled.count()
    majority = labeled.groupBy("Survived").count().agg(F.max("count")).first()[0]
    assert accuracy >= majority / labeled.count() + 0.05


def test_holdout_experiment_laws(spark, mid_dir):
    out = survival.survival_holdout_experiment(spark, mid_dir).cache()
    n = survival.labeled_features(read_input(spark, mid_dir, "passenger_manifest")).count()
    size = out.count()
    assert abs(size - 0.3 * n) <= 4 * math.sqrt(0.21 * n)
    acc = out.where(F.col("prediction") == F.col("Survived")).count() / size
    base = out.where(F.col("baseline") == F.col("Survived")).count() / size
    majority = out.groupBy("Survived").count().agg(F.max("count")).first()[0] / size
    assert acc >= max(base, majority) + 0.05
    sweep = survival.accuracy_by_cutoff(out).orderBy("cutoff").collect()
    assert [r.cutoff for r in sweep] == list(survival.CUTOFFS)
    assert {r.holdout_rows for r in sweep} == {size} and len({r.survivors for r in sweep}) == 1
    assert sweep[4].accuracy == pytest.approx(acc)
    above = [r.predicted_survivors for r in sweep]
    assert above == sorted(above, reverse=True)


def test_price_model_beats_the_spread_and_is_finite(spark, mid_dir, scratch):
    published = price.predict_house_price(spark, mid_dir, scratch)
    listings = read_input(spark, mid_dir, "house_listings")
    assert published.count() == listings.count()
    assert published.where(F.isnan("SalePrice") | F.col("SalePrice").isNull()).count() == 0
    model = saved_model(spark, scratch)
    sales = read_input(spark, mid_dir, "house_sales")
    scored = model.transform(price.training_rows(sales))
    rmse = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("SalePrice")) ** 2))).first()[0]
    spread = sales.agg(F.stddev_pop("SalePrice")).first()[0]
    assert rmse < 0.6 * spread


def test_price_holdout_beats_the_mean_of_the_other_sales(spark, mid_dir):
    sales = read_input(spark, mid_dir, "house_sales").toPandas().set_index("Id")["SalePrice"]
    rows = price.price_holdout_experiment(spark, mid_dir).toPandas().set_index("Id")
    assert abs(len(rows) - 0.3 * len(sales)) <= 4 * (0.21 * len(sales)) ** 0.5
    assert rows.index.is_unique and (rows["SalePrice"] == sales[rows.index]).all()
    assert rows["baseline"].unique() == pytest.approx([sales.drop(rows.index).mean()])
    error = ((rows["prediction"] - rows["SalePrice"]) ** 2).mean() ** 0.5
    assert error < 0.6 * rows["SalePrice"].std(ddof=0)


def test_price_elastic_net_matches_the_exact_minimizer(spark, small_dir):
    import numpy as np
    got = {r.term: r.coefficient for r in price.fit_price_elastic_net(spark, small_dir)
           .collect()}
    rows = price.training_rows(read_input(spark, small_dir, "house_sales")).select(
        "GrLivArea", "TotalBsmtSF", "LotArea", "SalePrice").collect()
    x = np.array([[r[0], r[1], r[2]] for r in rows], dtype=float)
    y = np.array([r[3] for r in rows], dtype=float)
    w, b = _coordinate_descent(x, y, 0.1, 0.5)
    assert got["intercept"] == pytest.approx(b, rel=1e-4)
    for j, c in enumerate(["GrLivArea", "TotalBsmtSF", "LotArea"]):
        assert got[c] == pytest.approx(w[j], rel=1e-4, abs=1e-9)


def _coordinate_descent(x, y, lam, a, sweeps=20000):
    """Exact minimizer of (1/2n)|y - b - xw|^2 + lam*(a*sum s_j|w_j|
    + (1-a)/2*sum s_j^2 w_j^2 / s_y) by cyclic coordinate descent on centered data."""
    import numpy as np
    s = x.std(axis=0, ddof=1)
    sy = y.std(ddof=1)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    n = len(y)
    w = np.zeros(x.shape[1])
    r = yc.copy()
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(x.shape[1]):
            if s[j] == 0:
                continue
            r += xc[:, j] * w[j]
            rho = xc[:, j] @ r / n
            t = lam * a * s[j]
            new = np.sign(rho) * max(abs(rho) - t, 0) / (
                xc[:, j] @ xc[:, j] / n + lam * (1 - a) * s[j] ** 2 / sy)
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
            r -= xc[:, j] * w[j]
        if biggest < 1e-13:
            break
    return w, y.mean() - x.mean(axis=0) @ w
