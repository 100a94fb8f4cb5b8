"""Exact quantiles and global positions against brute force, with a hot group spread over
many range partitions, and the plan properties they rely on."""

from __future__ import annotations

import math
import random

import pytest

from tabforge.operators.ordering import assign_positions
from tabforge.operators.quantiles import exact_lower_quantile


def _skewed_rows(n=3000, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One group holds about a third of all rows.
        key = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        value = rnd.choice([float("nan"), None]) if i % 97 == 0 else float(rnd.randint(0, 400))
        rows.append((i, key, value))
    return rows


def _lower_median(values, q=0.5):
    vals = sorted(values)
    k = max(math.ceil(q * len(vals)), 1)
    return vals[k - 1]


@pytest.mark.parametrize("q", [0.5, 0.25, 0.9, 1.0])
def test_exact_lower_quantile_matches_brute_force(spark, q):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "id long, k string, v double").repartition(6)
    got = {r.k: (r.n, r.quantile) for r in
           exact_lower_quantile(df, ["k"], "v", q).collect()}
    groups = {}
    for _, k, v in rows:
        if v is not None and not math.isnan(v):
            groups.setdefault(k, []).append(v)
    want = {k: (len(vs), _lower_median(vs, q)) for k, vs in groups.items()}
    assert got == want


def test_exact_lower_quantile_of_one_to_four_is_two(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (4, 1, 3, 2)], "k string, v double")
    assert exact_lower_quantile(df, ["k"], "v").first().quantile == 2.0


def test_exact_quantile_of_wide_ranges_and_infinite_values(spark):
    values = [-math.inf, -1e300, -1.0, 0.1, 0.1 + 1e-16, 0.2, 1e-300, 3.0, 1e300, math.inf, math.inf]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for q in (0.05, 0.4, 0.5, 0.9, 1.0):
        assert exact_lower_quantile(df, [], "v", q).first().quantile == _lower_median(values, q)


def test_exact_quantile_sorts_no_values(spark):
    df = spark.createDataFrame(_skewed_rows(600), "id long, k string, v double")
    out = exact_lower_quantile(df, ["k"], "v")
    out.collect()
    final = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "rangepartitioning" not in final and "Sort" not in final
    assert final.count("Scan ExistingRDD") == 1


def test_positions_match_brute_force_order(spark):
    rows = _skewed_rows(2000, seed=4)
    df = spark.createDataFrame(rows, "id long, k string, v double").repartition(5)
    out = assign_positions(df, ["k", "v", "id"]).collect()

    def key(r):
        k, v = r[1], r[2]
        vkey = (0, 0.0) if v is None else ((2, 0.0) if math.isnan(v) else (1, v))
        return (k is not None, k or "", vkey, r[0])

    expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
    assert {r.id: r.position for r in out} == expected


def test_positions_read_partitions_stored_once_and_keep_no_single_partition_sort(spark):
    df = spark.createDataFrame(_skewed_rows(500), "id long, k string, v double")
    out = assign_positions(df, ["k", "v", "id"])
    out.collect()
    final = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "rangepartitioning" not in final
    assert final.count("Scan ExistingRDD") == 2
    # Only the per-partition size table (one row per partition) is gathered in one place.
    assert final.count("SinglePartition") == 1


def test_weighted_quantile_equals_quantile_of_expanded_rows(spark):
    rows = _skewed_rows(1500, seed=9)
    df = spark.createDataFrame(rows, "id long, k string, v double")
    weighted = df.groupBy("k", "v").count().withColumnRenamed("count", "w")
    got = {(r.k, r.n, r.quantile) for r in
           exact_lower_quantile(weighted, ["k"], "v", 0.5, weight="w").collect()}
    want = {(r.k, r.n, r.quantile) for r in exact_lower_quantile(df, ["k"], "v", 0.5).collect()}
    assert got == want
