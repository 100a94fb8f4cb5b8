"""Search, decontamination and whitening against brute force, on odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.llm import decontamination, lexical_search, whitening
from tabforge.llm.tables import read_table

# Made-up texts with few different words, so that items and documents share many.
NAMES = "alpha Beta gamma DELTA epsilon zeta ñandú eta theta7 iota kappa lambda mu".split()
LONG = " ".join(NAMES[i * i % 13] for i in range(30_000))
SCHEMA = "doc_id long, text string, item_id string, score double"


def invented_rows(n: int) -> list[tuple]:
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(NAMES, rng.integers(1, 40))) + rng.choice([".", "!\n", ""]),
             "x", 1.0) for i in range(n)]
    return rows + rows[:5] + [(n, None, None, None), (n + 1, "", "x", None), (n + 2, "-- ?", "y", 0.0),
                              (n + 3, LONG, "x", 2.0), (None, "alpha beta gamma", "z", 3.0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented_rows(600), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def items(spark):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(rng.choice(NAMES, 14))) for i in range(12)]
    return spark.createDataFrame(rows + [
        (12, "Mu, mu"), (13, None), (14, " .. "), (15, "unknown words only"), (None, "eta Zeta")],
        "item_id long, text string")


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force_search(docs: list, items: list, best: int) -> set:
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in items:
        asked = Counter(terms(text))
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                  for t in asked}
        scores = []
        for i, c in counts:
            norm = 25 + 75 * c.total() * n_docs // total
            score = sum(k * weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                        for t, k in asked.items())
            scores.append((-score, i is None, i or 0))
        found |= {(item, rank, None if no_id else i, -score) for rank, (score, no_id, i)
                  in enumerate(sorted(scores)[:best], 1) if score}
    return found


@pytest.mark.parametrize("leaf", [64, 2])
def test_search_equals_scoring_every_document(docs, items, leaf, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", leaf)
    found = lexical_search.search_documents(docs, items).collect()
    want = brute_force_search([(r.doc_id, r.text) for r in docs.collect()],
                              [tuple(r) for r in items.collect()], 10)
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_search_trees_of_few_documents_equal_one_tree():
    """A small leaf, in a tree built here without Spark, so that branches are really skipped."""
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 9, 3000)
    placed = np.concatenate([np.sort(rng.choice(40, s, replace=False)) for s in sizes])
    counts, norms = rng.integers(1, 5, len(placed)), rng.integers(25, 300, 3000)
    ids = rng.permutation(3000)
    tree = lexical_search.grow_tree(ids, np.zeros(3000, np.int64), norms, sizes, placed, counts, 40)
    wanted, weights = np.array([0, 3, 17, 39]), np.array([5, 900, 3000, 8000])
    best = lexical_search.search_tree(tree, wanted, weights, np.zeros((0, 3), np.int64), 10)
    weight = np.zeros(40, np.int64)
    weight[wanted] = weights
    worth = weight[placed] * (10**9 * counts // (1000 * counts + 8 * np.repeat(norms, sizes)))
    scores = np.add.reduceat(worth, np.concatenate([[0], np.cumsum(sizes)[:-1]]))
    want = sorted(zip((-scores).tolist(), ids.tolist()))[:10]
    assert [(a, c) for a, _, c in best.tolist()] == want
    assert len(tree.ranges) > 20


def test_search_of_the_delivered_benchmark_equals_brute_force(spark, odd_dir):
    docs, items = read_table(spark, odd_dir, "documents"), read_table(spark, odd_dir, "benchmark")
    found = {tuple(r) for r in lexical_search.matching_documents(spark, odd_dir).collect()}
    assert found == brute_force_search([(r.doc_id, r.text) for r in docs.collect()],
                                       [tuple(r) for r in items.collect()], 10)


def brute_force_passages(text: str | None, items: list, size: int) -> tuple:
    words, hit, found = terms(text), set(), set()
    for item, item_text in items:
        asked = terms(item_text)
        for start in range(max(len(asked) - size, 0) + 1 if asked else 0):
            window = asked[start:start + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


def test_benchmark_passages_equal_brute_force(docs, items, monkeypatch):
    few = [(r.doc_id, r.text) for r in docs.filter("length(text) < 1000 or text is null").collect()]
    asked = [tuple(r) for r in items.collect()]
    want = Counter(repr((i, *brute_force_passages(text, asked, 2))) for i, text in few)
    for block_bytes in (decontamination.ITEM_BYTES, 300):
        monkeypatch.setattr(decontamination, "ITEM_BYTES", block_bytes)
        found = decontamination.find_benchmark_passages(docs, items, window_words=2)
        rows = found.filter("n_words < 1000").collect()
        assert Counter(repr((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in rows) == want


def test_passage_places_are_those_of_the_original_text(spark):
    items = spark.createDataFrame([(7, "One two, THREE"), (8, "ñ five")], "item_id int, text string")
    text = "é ZERO -- One\n two... three!four (Ñ) ñ FIVE"
    docs = spark.createDataFrame([(1, text), (2, "one two four")], "doc_id int, text string")
    first, second = decontamination.find_benchmark_passages(docs, items).orderBy("doc_id").collect()
    assert [text[s.start:s.end] for s in first.spans] == ["One\n two... three", "ñ FIVE"]
    assert (first["items"], second.n_hit, second.spans) == (["7", "8"], 0, [])
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()] == [2]


def test_delivered_documents_hold_what_brute_force_finds(spark, small_dir):
    docs, items = read_table(spark, small_dir, "documents"), read_table(spark, small_dir, "benchmark")
    asked = [tuple(r) for r in items.collect()]
    windows = {}
    for item, text in asked:
        words = terms(text)
        for start in range(max(len(words) - 10, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[start:start + 10]), set()).add(item)
    assert all(len(w) == 10 for w in windows)
    found = {r.doc_id: r for r in decontamination.contaminated_documents(spark, small_dir).collect()}
    for doc, text, *_ in docs.collect():
        words, hit, names = terms(text), set(), set()
        for at in range(len(words) - 9):
            if held := windows.get(tuple(words[at:at + 10])):
                hit |= set(range(at, at + 10))
                names |= held
        assert (found[doc].n_words, found[doc].n_hit, found[doc].n_items) == (
            len(words), len(hit), len(names))
    assert any(r.contaminated for r in found.values())


def test_empty_tables_find_nothing(spark, docs, items):
    no_docs, no_items = docs.limit(0), items.limit(0)
    assert lexical_search.search_documents(no_docs, items).count() == 0
    assert lexical_search.search_documents(docs, no_items).count() == 0
    assert decontamination.find_benchmark_passages(no_docs, items).count() == 0
    assert decontamination.find_benchmark_passages(docs, no_items).agg(F.sum("n_hit")).first()[0] == 0
    assert decontamination.drop_contaminated(docs, no_items).count() == docs.count()


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, v.tolist(), "l") for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), "l")]
    odd = [(900, None, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], "l"),
           (902, [float("nan")] * 6, "l"), (903, [float("inf")] + [0.0] * 5, "l"), (904, [], "l")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n string")
    found = whitening.whiten_vectors(table.repartition(4), n_components=4).orderBy("vec_id").collect()
    x = np.floor(1024 * np.array([v for _, v, _ in sorted(rows)])).astype(int) + 100_000
    assert len(found) == len(x)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:4]
    want = (x - x.mean(0)) @ directions[:, order] / np.sqrt(values[order])
    got = np.array([r.whitened for r in found])
    signs = np.sign((want * got).sum(0))
    np.testing.assert_allclose(got, want * signs, atol=1e-8)
    np.testing.assert_allclose(found[0].explained, values[order] / values.sum(), rtol=1e-9)
    n, sums = len(x), x.sum(0)
    assert [int(r.deviation) for r in found] == [int(((n * row - sums) ** 2).sum()) for row in x]
    assert found[0].identity_error < 1e-9 and found[0].n == n


def test_sums_beyond_64_bits_stay_exact():
    x = np.array([[3_000_000_001, -5], [-2_999_999_999, 7]])
    n, rest = 9_000_000_000, [4_000_000_000, -3]
    want = [sum((n * int(v) - r) ** 2 for v, r in zip(row, rest)) for row in x]
    assert [int(d) for d in whitening._deviations(x, rest, n)] == want


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)],
                                 "vec_id long, embedding array<float>")
    assert whitening.whiten_vectors(same).count() == 0
    assert whitening.whiten_vectors(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)],
                                 "vec_id long, embedding array<float>")
    assert {len(r.whitened) for r in whitening.whiten_vectors(line).collect()} == {1}
