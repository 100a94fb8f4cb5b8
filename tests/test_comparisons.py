"""Nearest rows, totals over a group's other rows, joint counts of flags, and questions over
named tables, on rows built in the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tabforge.operators import cooccurrence, joins, models, ordering
from tabforge.plans import passengers
from tabforge.sources import query_views, read_input, replace_table


def brute_force_nearest(rows, table, k):
    found = []
    for i, group, value in rows:
        near = sorted((abs(v - value), t, p) for g, v, t, p in table
                      if None not in (g, v, group, value) and g == group)
        found += [(i, rank, *best) for rank, best in enumerate(near[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_rows_equal_brute_force_with_ties_and_a_hot_group(spark, k):
    rng = random.Random(k)

    def group():
        return rng.choice(["hot"] * 8 + ["a", "b", None])

    table = [(group(), float(rng.randrange(60)), t, f"p{t}") for t in range(1500)]
    table += [("few", 5.0, 9000, None), ("hot", None, 9001, "x")]
    rows = [(i, group(), rng.randrange(-20, 160) / 2) for i in range(400)]
    rows += [(400, "few", 1.0), (401, "none", 1.0), (402, "hot", None), (402, "hot", 3.0)]
    asked = spark.createDataFrame([r for r in rows if r[2] is not None or r[0] == 402],
                                  "id int, g string, v double").repartition(5)
    known = spark.createDataFrame(table, "g string, v double, t long, p string").repartition(7)
    found = joins.join_nearest(asked, known, ["g"], "v", k, "t", ["p"])
    assert found.columns == ["id", "g", "v", "rank", "gap", "t", "p"]
    got = sorted((r.id, r.rank, r.gap, r.t, r.p) for r in found.collect())
    assert got == brute_force_nearest([r for r in rows if r[2] is not None], table, k)


def test_nearest_rows_of_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a", 1)], "id int, g string, v int")
    table = spark.createDataFrame([("a", 2, 7)], "g string, v int, t int")
    assert joins.join_nearest(rows, table.limit(0), ["g"], "v", 3, "t").count() == 0
    assert joins.join_nearest(rows.limit(0), table, ["g"], "v", 3, "t").count() == 0


def test_count_before_spans_range_partitions(spark):
    df = spark.range(1000).select((F.col("id") * 37 % 1000).alias("id")).repartition(6)
    out = ordering.count_before(df, ["id"], F.col("id") % 3 == 0, "before")
    assert all(r.before == (r.id + 2) // 3 for r in out.collect())


def test_totals_leave_the_row_itself_out(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("x", 5), ("y", 9), (None, 3), (None, 4)],
                               "g string, v int")
    out = joins.with_others(df, ["g"], {"others": F.lit(1), "rest": F.col("v")})
    assert sorted((r.v, r.others, r.rest) for r in out.collect()) == [
        (1, 2, 7), (2, 2, 6), (3, 1, 4), (4, 1, 3), (5, 2, 3), (9, 0, 0)]


def test_totals_of_rows_alone_in_their_group_and_of_missing_parts(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), (None, 2), ("c", None), ("c", 4), ("d", None),
                                ("d", None), ("e", 6), ("e", 6)], "g string, v int")
    out = joins.with_others(df, ["g"], {"others": F.lit(1), "rest": F.col("v")})
    assert sorted(map(str, out.collect())) == sorted(f"Row(g={g!r}, v={v}, others={n}, rest={rest})" for
                                                     g, v, n, rest in [
        ("a", 1, 0, 0), ("b", None, 0, None), (None, 2, 0, 0), ("c", None, 1, None), ("c", 4, 1, 0),
        ("d", None, 1, None), ("d", None, 1, None), ("e", 6, 1, 6), ("e", 6, 1, 6)])


def test_only_groups_of_several_rows_are_joined_back(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 9)], "g string, v int")
    out = joins.with_others(df, ["g"], {"rest": F.col("v")})
    right_side = out._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[1]
    assert re.search(r"Filter \(_rows#\w+ > 1\)\s+\+- Aggregate", right_side)


def test_own_survival_never_enters_a_passengers_row(spark, small_dir, scratch):
    """Flip one labeled passenger's survival: only companions' rows may change."""
    manifest = read_input(spark, small_dir, "passenger_manifest")
    chosen = manifest.groupBy("Ticket").agg(F.countDistinct("PassengerID").alias("n"),
                                            F.min("PassengerID").alias("id")).where("n > 1").first()
    flipped = manifest.withColumn("Survived", F.when(
        F.col("PassengerID") == chosen.id, 1 - F.col("Survived")).otherwise(F.col("Survived")))
    flipped.write.parquet(f"{scratch}/passenger_manifest.parquet")
    read_input(spark, small_dir, "passenger_pending").write.parquet(
        f"{scratch}/passenger_pending.parquet")
    before = passengers.ticket_group_features(spark, small_dir)
    changed = before.exceptAll(passengers.ticket_group_features(spark, scratch)).collect()
    assert changed and chosen.id not in {r.PassengerID for r in changed}


def test_pair_counts_and_gains_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(*[rng.choice([0.0, 1.0, 1.0, None]) for _ in range(4)], 1.0, rng.randrange(2))
            for _ in range(300)]
    names = ["p", "q", "r", "s", "one"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names) + ", y int").repartition(4)
    pairs = cooccurrence.pair_correlation(cooccurrence.count_pairs(df, names))
    found = {(r.feature_a, r.feature_b): r for r in pairs.collect()}
    assert set(found) == set(combinations(names, 2))
    for a, b in combinations(range(5), 2):
        both = [(r[a], r[b]) for r in rows if r[a] is not None and r[b] is not None]
        got = found[(names[a], names[b])]
        assert (got.rows, got.both_set) == (len(both), sum(x * y for x, y in both))
        assert (got.correlation is None) == (b == 4)
    gains = cooccurrence.set_gains(cooccurrence.count_sets(df, names, "y"), names).collect()
    assert len(gains) == 10 + 10

    def rate(places):
        held = [r[5] for r in rows if all(r[p] for p in places)]
        return len(held), sum(held) / len(held) if held else None
    for r in gains:
        places = [names.index(n) for n in (r.flag_a, r.flag_b, r.flag_c) if n]
        members, share = rate(places)
        best = max(rate(part)[1] for size in range(1, len(places))
                   for part in combinations(places, size))
        assert (r.members, r.target_rate) == (members, pytest.approx(share))
        assert r.gain == pytest.approx(share - best, abs=1e-12)


def test_questions_over_named_tables_leave_no_views(spark, small_dir, scratch):
    before = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    spark.range(3).createOrReplaceTempView("people")
    people = spark.createDataFrame([(2, "b"), (1, "a")], "k int, v string")
    ordered = query_views(spark, "WITH x AS (SELECT * FROM people) SELECT k FROM x ORDER BY k; ",
                          people=people)
    assert [r.k for r in ordered.collect()] == [1, 2]
    assert spark.table("people").count() == 3
    spark.catalog.dropTempView("people")
    assert {t.name for t in spark.catalog.listTables() if t.isTemporary} == before

    spark.sql(f"CREATE DATABASE IF NOT EXISTS asked LOCATION '{scratch}/asked'")
    replace_table(people, "asked", "stored", f"{scratch}/stored")
    people.write.option("header", "true").csv(f"{scratch}/more.csv")
    answer = passengers.query_named_views(
        spark, small_dir, f"kept=asked.stored, told={scratch}/more.csv,all=passenger_pending",
        "SELECT count(*) AS n, max(told.k) AS k FROM kept JOIN told USING (v) CROSS JOIN all")
    assert tuple(answer.first()) == (2 * read_input(spark, small_dir, "passenger_pending").count(), 2)


def test_parallel_tasks_have_their_own_local_properties(spark):
    context = spark.sparkContext

    def run(task):
        context.setLocalProperty("task", str(task))
        seen = {context.getLocalProperty("task") for _ in range(200)}
        return seen == {str(task)}
    assert all(models.run_parallel(spark, run, list(range(16)), 8))
    assert context.getLocalProperty("task") is None
