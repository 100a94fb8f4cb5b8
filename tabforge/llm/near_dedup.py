"""Near-duplicate detection with tensored MinHash bands, verified on full texts.

A document is the set of its distinct word shingles. Instead of fresh minhashes for every hash
table, two small collections of bands are drawn, and each table's key joins one band of the
first with one of the second: ``2 * bands`` bands serve ``bands ** 2`` tables. Documents that
share a key are candidates; a link needs their full sets to be similar enough.

Documents with equal sets are one node. Inside a bucket every node first meets the two ends of the
bucket's order, which joins large groups of near copies at a cost in proportion to their size. What
such a bucket still holds of other components is then compared with all of it, in blocks spread
over tasks: by sketches of one bit per minhash, and on full sets where the sketches come close.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.tables import keep_documents, read_table, stored, text_of
from tabforge.llm.words import mix, read_texts

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS = 8
BAND_HASHES = 2
SEED = 11
SKETCH_BITS = 4096
COARSE_BITS = 1024
BLOCK_NODES = 1024


def _sign_documents(shingle_words: int, bands: int, band_hashes: int):
    """Arrow function adding set size, set digest and the two collections of bands."""
    rng = np.random.default_rng(SEED)
    factors = rng.integers(0, 1 << 63, (2 * bands, band_hashes), np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 1 << 63, (2 * bands, band_hashes), np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in read_texts(batch.column("text")):
                hashes, bounds = texts.shingles(shingle_words, texts.word_hashes(lower=True))
                rows = texts.last - texts.first
                filled = np.flatnonzero(np.diff(bounds))
                found = np.zeros((len(filled), 2 * bands), np.uint64)
                if len(filled):
                    starts = bounds[filled]
                    for band in range(2 * bands):
                        for factor, shift in zip(factors[band], shifts[band]):
                            least = np.minimum.reduceat(hashes * factor + shift, starts)
                            found[:, band] = mix(found[:, band]) + least
                sizes, digests, signed = np.zeros(rows, np.int64), [None] * rows, [None] * rows
                for row, bands_of_row in zip(filled, found.view(np.int64)):
                    distinct = np.unique(hashes[bounds[row]:bounds[row + 1]])
                    sizes[row] = len(distinct)
                    digests[row] = hashlib.blake2b(distinct.tobytes(), digest_size=16).digest()
                    signed[row] = bands_of_row
                part = batch.slice(texts.first, rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_sha256"), pa.array(sizes),
                     pa.array(digests, pa.binary()), pa.array(signed, pa.list_(pa.int64()))],
                    ["doc_id", "text_sha256", "n_shingles", "set_digest", "bands"])
    return sign


def _table_keys(nodes: DataFrame, bands: int) -> DataFrame:
    """``(node, table, key)``: the bucket of every node in each table."""
    first, second = F.expr(f"table div {bands}").cast("int"), F.col("table") % bands + bands
    tables = F.explode(F.sequence(F.lit(0), F.lit(bands * bands - 1))).alias("table")
    return nodes.select("node", "bands", tables).select(
        "node", "table", F.xxhash64("table", F.get("bands", first), F.get("bands", second)).alias("key"))


def _bucket_members(nodes: DataFrame, bands: int) -> DataFrame:
    """``(key, table, node)`` of every bucket that nodes share, with its ends and its size."""
    keys = _table_keys(nodes, bands)
    buckets = stored(keys.groupBy("key").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size"))
        .filter("size > 1"), "buckets")
    return stored(keys.join(buckets, "key"), "bucket-members")


def _pairs_with_ends(members: DataFrame) -> DataFrame:
    """Pairs of nodes that share a bucket, each node with the ends of its buckets."""
    met = members.select(
        "node", F.explode(F.array("low", "high")).alias("other")).filter("node != other")
    return met.select(F.least("node", "other").alias("a"),
                      F.greatest("node", "other").alias("b")).distinct()


def _divided_buckets(crowded: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with their component.

    ``main`` is the bucket's largest component. The others must be compared with every member,
    in ``rows`` by ``columns`` blocks.
    """
    placed = stored(crowded.join(roots, "node", "left").select(
        "key", "table", "node", F.coalesce("root", "node").alias("root")), "placed-nodes")
    divided = placed.groupBy("key", "root").count().groupBy("key").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"), F.max("count").alias("largest"),
        F.sum("count").alias("size")).filter("size > largest").select(
        "key", "main", F.ceil((F.col("size") - F.col("largest")) / BLOCK_NODES).alias("rows"),
        F.ceil(F.col("size") / BLOCK_NODES).alias("columns"))
    return stored(placed.join(divided, "key"), "divided-buckets")


def _sketch(shingle_words: int):
    """Arrow function adding one bit of each of many minhashes, packed into whole numbers."""
    rng = np.random.default_rng(SEED + 1)
    factors = rng.integers(0, 1 << 31, SKETCH_BITS, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, SKETCH_BITS, np.uint32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in read_texts(batch.column("text")):
                hashes, bounds = texts.shingles(shingle_words, texts.word_hashes(lower=True))
                short, rows = (hashes >> np.uint64(32)).astype(np.uint32), len(bounds) - 1
                bits = np.empty((rows, SKETCH_BITS), bool)
                for i, (factor, shift) in enumerate(zip(factors, shifts)):
                    least = np.minimum.reduceat(short * factor + shift, bounds[:-1])
                    bits[:, i] = mix(least.astype(np.uint64)) & np.uint64(1)
                packed = np.packbits(bits, axis=1).view(np.int64)
                places = pa.array(np.arange(rows + 1) * packed.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(texts.first, rows),
                     pa.ListArray.from_arrays(places, pa.array(packed.ravel()))],
                    ["node", "sketch"])
    return sketch


def _compare_blocks(min_percent: int, nearest_only: bool, bands: int):
    """Arrow function giving the pairs of different components whose sketches are close.

    Sketches of sets that are similar enough are, but for one in some 100,000 pairs, within the
    distance allowed. A pair that shares buckets of several tables is given by the first of them.
    With ``nearest_only`` one pair is given for any two components of a block.
    """
    differing = (1 - min_percent / 100) / 2
    coarse_allowed, allowed = (
        bits * differing + 4.5 * (bits * differing * (1 - differing)) ** 0.5
        for bits in (COARSE_BITS, SKETCH_BITS))
    coarse = slice(COARSE_BITS // 64)

    def members(column: pa.Array, row: int) -> tuple[np.ndarray, ...]:
        nodes = column.slice(row, 1).flatten()
        node, root, sketch, signed = nodes.flatten()
        return (node.to_numpy(), root.to_numpy(), sketch.flatten().to_numpy().view(
            np.uint64).reshape(len(node), -1), signed.flatten().to_numpy().reshape(len(node), -1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 5), np.int64)]
            for row in range(len(batch)):
                table, main = (batch.column(name)[row].as_py() for name in ("table", "main"))
                node, root, sketch, signed = members(batch.column("asking"), row)
                others, other_roots, other_sketches, other_signed = members(
                    batch.column("asked"), row)
                # Two that both ask would meet twice.
                once = other_roots == main
                for start in range(0, len(node), 64):
                    some = slice(start, start + 64)
                    # The first bits tell most pairs apart.
                    apart = np.bitwise_count(
                        sketch[some, None, coarse] ^ other_sketches[None, :, coarse]).sum(2, np.int64)
                    at, to = np.nonzero((apart <= coarse_allowed)
                                        & (root[some, None] != other_roots[None])
                                        & (once[None] | (node[some, None] < others[None])))
                    shared = signed[some][at] == other_signed[to]
                    first = (shared[:, :bands].argmax(1) * bands + shared[:, bands:].argmax(1)) == table
                    at, to = at[first], to[first]
                    apart = np.bitwise_count(sketch[some][at] ^ other_sketches[to]).sum(1, np.int64)
                    close = apart <= allowed
                    at, to = at[close], to[close]
                    found.append(np.stack([node[some][at], others[to], root[some][at],
                                           other_roots[to], apart[close]], 1))
                if nearest_only and len(found) > 1:
                    pairs = np.concatenate(found)
                    pairs = pairs[np.lexsort(pairs[:, [4, 3, 2]].T)]
                    new = np.any(np.diff(pairs[:, 2:4], axis=0, prepend=-1) != 0, axis=1)
                    found = [pairs[new]]
            pairs = np.sort(np.concatenate(found)[:, :2], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                             ["a", "b"])
    return compare


def _pairs_in_full(divided: DataFrame, sketches: DataFrame, min_percent: int,
                   nearest_only: bool, bands: int) -> DataFrame:
    """Close pairs between the components of each bucket, compared in blocks of bounded size."""
    rows = divided.join(sketches, "node").withColumn("one", F.struct("node", "root", "sketch", "bands"))
    part = F.xxhash64("node")
    asking = rows.filter("root != main").select(
        "key", "table", "main", F.pmod(part, "rows").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("j"),
        F.col("one").alias("asks"), F.lit(None).alias("answers"))
    asked = rows.select("key", "table", "main", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"),
                        F.pmod(part, "columns").alias("j"), F.lit(None), F.col("one"))
    blocks = asking.union(asked).groupBy("key", "table", "main", "i", "j").agg(
        F.collect_list("asks").alias("asking"), F.collect_list("answers").alias("asked"))
    return blocks.filter("size(asking) > 0 and size(asked) > 0").select(
        "table", "main", "asking", "asked").mapInArrow(
        _compare_blocks(min_percent, nearest_only, bands), "a long, b long").distinct()


def _verify(shingle_words: int, min_percent: int):
    """Arrow function keeping the pairs whose full shingle sets are similar enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A text that occurs in many pairs of a batch is read once.
            nodes = np.concatenate([batch.column("a").to_numpy(), batch.column("b").to_numpy()])
            _, first, place = np.unique(nodes, return_index=True, return_inverse=True)
            different = pa.chunked_array([batch.column("text_a"), batch.column("text_b")]).take(
                pa.array(first)).combine_chunks()
            sets = []
            for texts in read_texts(different):
                hashes, bounds = texts.shingles(shingle_words, texts.word_hashes(lower=True))
                sets += [np.unique(hashes[start:end]) for start, end in zip(bounds[:-1], bounds[1:])]
            linked = []
            for one, other in place.reshape(2, -1).T:
                one, other = sets[one], sets[other]
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * both >= min_percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return verify


def connect(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links: the smallest node it can reach.

    Each step replaces a node's links by links to the smallest node around it, first for its
    larger neighbours, then for its smaller ones, until only stars are left. A step reads and
    writes the links twice; no component is gathered anywhere.
    """
    def point_to_least(edges: DataFrame) -> DataFrame:
        around = edges.union(edges.select("b", "a"))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        return around.join(least, "a")

    def are_stars(edges: DataFrame) -> bool:
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
        return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter(
            "up > 1 or up = 1 and down = 1").isEmpty()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while not are_stars(edges):
        larger = stored(point_to_least(edges).filter("b > a").select(
            F.col("b").alias("a"), F.col("root").alias("b")).distinct(), "links")
        smaller = point_to_least(larger).filter("b < a")
        edges = stored(smaller.select("b", "root").union(smaller.select("a", "root")).toDF("a", "b")
                       .filter("a != b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def label_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                      bands: int = BANDS, band_hashes: int = BAND_HASHES) -> DataFrame:
    """Components of documents linked by near-equal texts.

    One row per document: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id it can reach over links, itself included), ``kept`` (one per component),
    ``text_sha256`` and ``copies``. Two documents are linked when their sets have at least
    ``min_percent`` percent of their union in common; A-Z count as lower case. A text with
    fewer words than a shingle is one shingle; null, empty and blank texts have none and link
    with nothing. A null id ranks after every other. Rows that repeat both id and text give one
    row, with their number in ``copies``.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    keyed = rows.withColumn("text_sha256", F.sha2("text", 256))
    signed = stored(keyed.mapInArrow(
        _sign_documents(shingle_words, bands, band_hashes),
        f"doc_id {id_type}, text_sha256 string, n_shingles long, set_digest binary, "
        "bands array<long>"), "signatures")
    documents = signed.groupBy("doc_id", "text_sha256", "n_shingles", "set_digest").agg(
        F.count("*").alias("copies"))
    nodes = stored(signed.filter("n_shingles > 0").groupBy("set_digest").agg(
        F.first(F.struct("doc_id", "text_sha256", "bands")).alias("one"))
        .select(F.monotonically_increasing_id().alias("node"), "set_digest", "one.*"), "nodes")

    roots = _find_roots(nodes, keyed, shingle_words, min_percent, bands)

    placed = stored(documents.filter("n_shingles > 0").join(
        nodes.select("set_digest", "node"), "set_digest").drop("set_digest"), "placed")
    placed = stored(placed.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")), "placed")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_sha256")
    components = stored(placed.groupBy("root").agg(F.min(order).alias("least")), "components")
    found = placed.join(components, "root").select(
        "doc_id", "n_shingles", F.col("least.doc_id").alias("component_id"),
        (order == F.col("least")).alias("kept"), "text_sha256", "copies")
    return found.union(documents.filter("n_shingles = 0").select(
        "doc_id", "n_shingles", "doc_id", F.lit(True), "text_sha256", "copies"))


def _find_roots(nodes: DataFrame, keyed: DataFrame, shingle_words: int, min_percent: int,
                bands: int) -> DataFrame:
    """``(node, root)`` of every node that is linked to another."""
    members = _bucket_members(nodes, bands)
    pairs = stored(_pairs_with_ends(members), "pairs")
    # Whoever shares a bucket is in one of these pairs, so no later step needs other texts.
    texts = stored(_texts_of(pairs.select("a").union(pairs.select("b")).distinct().toDF("node"),
                             nodes, keyed), "candidate-texts")
    links = stored(_linked(pairs, texts, shingle_words, min_percent), "links")
    roots = stored(connect(links), "roots")
    # In buckets of up to three nodes everyone has met.
    crowded = members.filter("size > 3").select("key", "table", "node")
    sketches = None
    for nearest_only in (True, False):
        divided = _divided_buckets(crowded, roots)
        if divided.isEmpty():
            break
        if sketches is None:
            sketches = stored(texts.join(divided.select("node").distinct(), "node").mapInArrow(
                _sketch(shingle_words), "node long, sketch array<long>").join(
                nodes.select("node", "bands"), "node"), "sketches")
        pairs = stored(_pairs_in_full(divided, sketches, min_percent, nearest_only, bands), "pairs")
        more = stored(_linked(pairs, texts, shingle_words, min_percent), "links")
        if not more.isEmpty():
            links = links.union(more)
            roots = stored(connect(links), "roots")
    return roots


def _texts_of(wanted: DataFrame, nodes: DataFrame, keyed: DataFrame) -> DataFrame:
    """``(node, text)`` of the ``wanted`` nodes."""
    wanted = nodes.join(wanted, "node", "left_semi").select(
        "node", F.col("doc_id").alias("of"), F.col("text_sha256").alias("hash"))
    return keyed.join(wanted, F.col("doc_id").eqNullSafe(F.col("of"))
                      & (F.col("text_sha256") == F.col("hash"))).select(
        "node", "text").dropDuplicates(["node"])


def _linked(pairs: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The candidate pairs that hold on full texts."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(
        _verify(shingle_words, min_percent), "a long, b long")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     **options) -> DataFrame:
    """``docs`` with one document of each component of near copies, the one of least id."""
    labels = label_near_copies(docs, id_column, text_column, **options)
    return keep_documents(docs, labels.filter("kept"), id_column, text_column)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents of a folder of tables by near-equal text, on four-word shingles."""
    return label_near_copies(read_table(spark, data_dir, "documents"), shingle_words=4)
