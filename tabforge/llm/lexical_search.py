"""Ranked lexical search: the documents that match each item's words best.

A document is reduced to the terms that items ask for. Ordered from the most frequent term to
the rarest, these vectors share paths of a prefix tree. A branch knows the largest count of each
term and the smallest length norm below it, hence a score that no document below can exceed. The
search goes down the branches depth first, best bound first, and skips those that cannot reach
the items' best documents so far.

Every task searches the trees of its own documents and passes on the best few for each item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabforge.llm.item_blocks import item_blocks
from tabforge.llm.tables import read_table, stored, text_of
from tabforge.llm.words import IS_MARK, read_texts

BEST = 10
ITEM_BYTES = 1 << 17
TREE_TERMS = 1 << 20
TREE_CELLS = 1 << 23
LEAF_DOCUMENTS = 64
SPREAD = 64
LENGTH_PERCENT = 75


def _item_terms(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of all different terms, and each text's terms as places among them."""
    found = [(part.word_hashes(lower=True), part.word_bounds)
             for part in read_texts(pa.array(texts, pa.string()), divides=IS_MARK)]
    hashes = np.concatenate([np.zeros(0, np.uint64), *(hashes for hashes, _ in found)])
    known, places = np.unique(hashes, return_inverse=True)
    sizes = np.concatenate([np.diff(bounds) for _, bounds in found])
    return known, np.split(places, np.cumsum(sizes)[:-1])


def _restrict(known: np.ndarray):
    """Arrow function reducing texts to their number of terms and the counts of known ones."""
    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in read_texts(batch.column("text"), divides=IS_MARK):
                hashes = texts.word_hashes(lower=True)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = np.flatnonzero(known[place] == hashes)
                row = np.searchsorted(texts.word_bounds, hit, "right") - 1
                keys, counts = np.unique(row * len(known) + place[hit], return_counts=True)
                rows = texts.last - texts.first
                bounds = pa.array(np.searchsorted(keys, np.arange(rows + 1) * len(known)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, rows),
                     pa.array(np.diff(texts.word_bounds)),
                     pa.ListArray.from_arrays(bounds, pa.array(keys % len(known), pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int64()))],
                    ["doc_id", "n_terms", "terms", "counts"])
    return restrict


def _saturate(counts: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term's occurrences are worth: grows with them, less so in longer documents."""
    return (1_000_000_000 * counts) // (1000 * counts + 8 * norm)


@dataclass
class DocumentTree:
    """A prefix tree over documents, whose branches are ranges of the documents in order.

    ``most`` holds every branch's largest count of each term, ``least_norm`` its smallest norm.
    Children have higher numbers than their parent; the root is 0.
    """

    ids: np.ndarray
    no_id: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    worth: np.ndarray
    ranges: list[tuple[int, int]]
    children: list[list[int]]
    most: np.ndarray
    least_norm: np.ndarray


def _branches(bounds: np.ndarray, terms: np.ndarray) -> tuple[list, list]:
    """Split the ordered documents by their first term, then the next, down to small leaves."""
    ranges, children, todo = [(0, len(bounds) - 1)], [[]], [(0, 0)]
    while todo:
        branch, depth = todo.pop()
        start, end = ranges[branch]
        sizes = np.diff(bounds[start:end + 1])
        cuts = np.zeros(0, np.int64)
        while end - start > LEAF_DOCUMENTS and not len(cuts) and depth < sizes.max():
            inside = sizes > depth
            at = np.where(inside, terms[np.where(inside, bounds[start:end] + depth, 0)], -1)
            cuts = np.flatnonzero(np.diff(at)) + 1
            depth += 1
        if not len(cuts):
            continue
        edges, first = [start, *(start + cuts).tolist(), end], start
        for edge, following in zip(edges[1:], [*edges[2:], None]):
            # Small neighbours share a leaf.
            if following is None or following - first > LEAF_DOCUMENTS:
                children[branch].append(len(ranges))
                todo.append((len(ranges), depth))
                ranges.append((first, edge))
                children.append([])
                first = edge
    return ranges, children


def grow_tree(ids: np.ndarray, no_id: np.ndarray, norms: np.ndarray, sizes: np.ndarray,
              terms: np.ndarray, counts: np.ndarray, n_terms: int) -> DocumentTree:
    """The tree of some documents; ``terms`` are ranks by frequency, ``sizes`` each one's number."""
    document = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort([terms, document])
    terms, counts = terms[order], counts[order]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    spelled, at = terms.astype(">u4").tobytes(), (4 * bounds).tolist()
    order = np.array(sorted(range(len(sizes)), key=lambda i: spelled[at[i]:at[i + 1]]), np.int64)
    sizes, norms = sizes[order], norms[order]
    moved = np.concatenate([[0], np.cumsum(sizes)])
    places = np.repeat(bounds[order] - moved[:-1], sizes) + np.arange(moved[-1])
    terms, counts = terms[places], counts[places]
    ranges, children = _branches(moved, terms)
    most = np.zeros((len(ranges), n_terms), np.int64)
    least_norm = np.zeros(len(ranges), np.int64)
    for branch in reversed(range(len(ranges))):
        if below := children[branch]:
            most[branch], least_norm[branch] = most[below].max(0), least_norm[below].min()
        else:
            start, end = ranges[branch]
            inside = slice(moved[start], moved[end])
            np.maximum.at(most[branch], terms[inside], counts[inside])
            least_norm[branch] = norms[start:end].min()
    return DocumentTree(ids[order], no_id[order], moved, terms,
                        _saturate(counts, np.repeat(norms, sizes)), ranges, children, most,
                        least_norm)


def search_tree(tree: DocumentTree, terms: np.ndarray, weights: np.ndarray, best: np.ndarray,
                n_best: int) -> np.ndarray:
    """The item's ``n_best`` documents among ``best`` and the tree's, as rows of
    ``(-score, has no id, id)`` in order. ``weights`` belong to the item's different ``terms``."""
    bound = _saturate(tree.most[:, terms], tree.least_norm[:, None]) @ weights
    weight_of = np.zeros(tree.most.shape[1], np.int64)
    weight_of[terms] = weights
    todo = [0]
    while todo:
        branch = todo.pop()
        if bound[branch] <= 0 or len(best) == n_best and bound[branch] < -best[-1, 0]:
            continue
        if below := tree.children[branch]:
            todo += sorted(below, key=bound.__getitem__)
            continue
        start, end = tree.ranges[branch]
        inside = slice(tree.bounds[start], tree.bounds[end])
        scores = np.add.reduceat(weight_of[tree.terms[inside]] * tree.worth[inside],
                                 tree.bounds[start:end] - tree.bounds[start])
        near = np.flatnonzero(scores >= (-best[-1, 0] if len(best) == n_best else 1))
        if len(near):
            found = np.stack([-scores[near], tree.no_id[start + near], tree.ids[start + near]], 1)
            best = np.concatenate([best, found])
            best = best[np.lexsort(best.T[::-1])[:n_best]]
    return best


def _search(items: list[tuple[np.ndarray, np.ndarray]], ranks: np.ndarray, documents: int,
            total_terms: int, n_best: int):
    """Arrow function giving the best documents of a task for each item."""
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentTree]:
        # Bounds both the postings of a tree and the table of counts of its branches.
        held, size, most = [], 0, LEAF_DOCUMENTS * TREE_CELLS // (3 * len(ranks))
        for batch in batches:
            for start in range(0, len(batch), 1024):
                held.append(batch.slice(start, 1024))
                size += len(held[-1].column("terms").flatten())
                if size >= TREE_TERMS or 1024 * len(held) >= most:
                    yield tree(held)
                    held, size = [], 0
        if size:
            yield tree(held)

    def tree(held: list[pa.RecordBatch]) -> DocumentTree:
        rows = pa.Table.from_batches(held).combine_chunks()
        terms, counts, ids = (rows[name].combine_chunks() for name in ("terms", "counts", "doc_id"))
        norms = 100 - LENGTH_PERCENT + (
            LENGTH_PERCENT * rows["n_terms"].to_numpy() * documents) // total_terms
        return grow_tree(ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(False).astype(np.int64),
                         norms, terms.value_lengths().to_numpy().astype(np.int64),
                         ranks[terms.flatten().to_numpy()], counts.flatten().to_numpy(), len(ranks))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 3), np.int64)] * len(items)
        for one in trees(batches):
            for i, (terms, weights) in enumerate(items):
                if len(terms):
                    best[i] = search_tree(one, terms, weights, best[i], n_best)
        found = np.concatenate(best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(items)), [len(b) for b in best]), pa.int32()),
             pa.array(found[:, 2], mask=found[:, 1] == 1), pa.array(-found[:, 0])],
            ["item", "doc_id", "score"])
    return search


def _first_ranks(found: DataFrame, n_best: int, *groups) -> DataFrame:
    order = W.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n_best)


def search_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text", item_column: str = "item_id",
                     item_text_column: str = "text", n_best: int = BEST) -> DataFrame:
    """The ``n_best`` documents of highest score for each item.

    One row per item and found document: ``item_id``, ``rank`` (from 1, unique), ``doc_id`` and
    ``score`` (above 0). A term is a run of digits, letters and characters beyond ASCII, A-Z as
    lower case. Its weight is its rarity, ``floor(1000 * ln((2N + 2) / (2df + 1)))`` over the N
    documents that have terms; its occurrences count ever less, and less in long documents.

    Document ids are integers. Equal scores go by ascending id, null last; rows that repeat an id
    are ranked one by one, and so are the rows of ``items``. Texts that are null or have no terms
    neither find nor are found. An empty table of either kind gives an empty result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       text_of(text_column).alias("text"))
    id_type = items.schema[item_column].dataType.simpleString()
    result = docs.sparkSession.createDataFrame(
        [], f"item_id {id_type}, rank int, doc_id long, score long")
    for block in item_blocks(items, item_column, item_text_column, ITEM_BYTES):
        known, places = _item_terms([item.text for item in block]) if block else ([], [])
        if not len(known):
            continue
        vectors = stored(rows.mapInArrow(
            _restrict(known), "doc_id long, n_terms long, terms array<int>, counts array<long>")
            .filter("n_terms > 0"), "term-vectors")
        documents, total_terms = vectors.agg(F.count("*"), F.sum("n_terms")).first()
        if not documents:
            continue
        holding = np.zeros(len(known), np.int64)
        for term, number in vectors.select(F.explode("terms").alias("term")).groupBy(
                "term").count().collect():
            holding[term] = number
        ranks = np.empty(len(known), np.int64)
        ranks[np.argsort(-holding, kind="stable")] = np.arange(len(known))
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
        asked = []
        for terms in places:
            terms, times = np.unique(terms, return_counts=True)
            asked.append((ranks[terms], times * weights[terms]))
        found = vectors.filter("size(terms) > 0").mapInArrow(
            _search(asked, ranks, documents, total_terms, n_best),
            "item int, doc_id long, score long")
        found = _first_ranks(found, n_best, "item", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)))
        found = _first_ranks(found, n_best, "item")
        named = docs.sparkSession.createDataFrame(
            [(i, item.item_id) for i, item in enumerate(block)], f"item int, item_id {id_type}")
        result = result.union(found.join(F.broadcast(named), "item").select(
            "item_id", "rank", "doc_id", "score"))
    return result


def matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item of a folder of tables best."""
    return search_documents(read_table(spark, data_dir, "documents"),
                            read_table(spark, data_dir, "benchmark"))
