"""Exact deduplication by naming blocks of text with integers.

Every text is cut into blocks of a fixed number of bytes. Equal blocks get the same integer
name and different blocks different ones, by sorting the distinct blocks. Then each pair of
adjacent names is named in the same way, which halves a document's names, until one name is
left. Two documents with the same last name, given after the same number of halvings, are
equal byte for byte; no fingerprint decides that.

Only DataFrame functions are used. The text is shuffled once, after each task has merged its
own equal blocks; from then on names stand for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.tables import keep_documents, read_table, stored, text_of

BLOCK_BYTES = 4096
NO_NAME = -1


def _blocks(docs: DataFrame, id_column: str, text_column: str, block_bytes: int) -> DataFrame:
    data = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"))
    data = data.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"),
                       F.encode("text", "UTF-8").alias("data"))
    last = f"cast(greatest(octet_length(data) - 1, 0) div {block_bytes} as int)"
    return data.select(
        "doc_id", "digest", F.expr(f"{last} + 1").alias("parts"),
        F.posexplode(F.expr(f"transform(sequence(0, {last}), "
                            f"i -> substring(data, i * {block_bytes} + 1, {block_bytes}))"))
        .alias("part", "block"))


def _name_blocks(blocks: DataFrame, key: Column) -> DataFrame:
    """One integer per distinct block, as ``(key, variant, name)``.

    ``key`` only spreads the blocks over tasks: blocks that share a key are told apart by
    their bytes, and each is a variant of it. ``twin`` holds the bytes where a key has more
    than one variant.
    """
    distinct = blocks.groupBy(key.alias("key")).agg(F.collect_set("block").alias("blocks"))
    variants = distinct.select("key", (F.size("blocks") > 1).alias("shared"),
                               F.posexplode(F.array_sort("blocks")).alias("variant", "block"))
    return stored(variants.sortWithinPartitions("key", "variant").select(
        "key", "variant", F.monotonically_increasing_id().alias("name"),
        F.when(F.col("shared"), F.col("block")).alias("twin")), "block-names")


def name_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   block_bytes: int = BLOCK_BYTES, block_key=F.xxhash64) -> DataFrame:
    """The identity of every document: ``(doc_id, text_sha256, level, name, copies)``.

    Texts are equal exactly when ``level`` and ``name`` are. Null counts as the empty text.
    Rows that repeat both id and text give one row, with their number in ``copies``.
    """
    blocks = _blocks(docs, id_column, text_column, block_bytes)
    key = block_key(F.col("block"))
    names = _name_blocks(blocks, key)
    twins = stored(names.filter(F.col("twin").isNotNull())
                   .select(F.col("key").alias("twin_key"), "twin", "variant"), "block-twins")
    keyed = blocks.withColumn("key", key)
    keyed = keyed.join(twins, (F.col("key") == F.col("twin_key"))
                       & (F.col("block") == F.col("twin")), "left")
    keyed = keyed.select("doc_id", "digest", "parts", "part", "key",
                         F.coalesce("variant", F.lit(0)).alias("variant"))
    parts = stored(keyed.join(names.select("key", "variant", "name"), ["key", "variant"])
                   .select("doc_id", "digest", "parts", "part", "name",
                           F.lit(1).cast("long").alias("copies")), "document-names")
    longest = parts.agg(F.max("parts")).first()[0] or 1
    level, done = 0, []
    while True:
        done.append(parts.filter("parts = 1").select(
            "doc_id", "digest", F.lit(level).alias("level"), "name", "copies"))
        if longest == 1:
            break
        parts = _halve(parts.filter("parts > 1"))
        longest, level = (longest + 1) // 2, level + 1
    named = done[0]
    for more in done[1:]:
        named = named.unionByName(more)
    return (named.groupBy("doc_id", "digest", "level", "name")
            .agg(F.sum("copies").alias("copies"))
            .select("doc_id", F.lower(F.hex("digest")).alias("text_sha256"), "level", "name",
                    "copies"))


def _halve(parts: DataFrame) -> DataFrame:
    """Replace each pair of adjacent names by one name for the pair."""
    even = F.col("part") % 2 == 0
    pairs = stored(parts.groupBy("doc_id", "digest", "parts",
                                 F.expr("cast(part div 2 as int)").alias("part"))
                   .agg(F.max(F.when(even, F.col("name"))).alias("left"),
                        F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(NO_NAME))
                        .alias("right"),
                        F.sum(F.when(even, F.col("copies"))).alias("copies")), "name-pairs")
    names = stored(pairs.select("left", "right").distinct()
                   .sortWithinPartitions("left", "right")
                   .withColumn("name", F.monotonically_increasing_id()), "pair-names")
    return stored(pairs.join(names, ["left", "right"]).select(
        "doc_id", "digest", F.expr("cast((parts + 1) div 2 as int)").alias("parts"), "part",
        "name", "copies"), "document-names")


def label_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 **options) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays.

    One row per document: ``doc_id``, ``keep_id`` (the largest id of its group), ``group_size``
    (rows with that text), ``kept``, ``text_sha256`` and ``copies``. Null counts as the empty
    text. A null id ranks below every other. Rows that repeat both id and text are one
    document delivered several times: they give one row and count in ``group_size`` and
    ``copies``. An empty table gives an empty result.
    """
    named = stored(name_documents(docs, id_column, text_column, **options), "identities")
    groups = stored(named.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")), "copy-groups")
    return named.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "copies")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                **options) -> DataFrame:
    """``docs`` with one row for each different text, the one with the largest id."""
    labels = label_copies(docs, id_column, text_column, **options)
    return keep_documents(docs, labels.filter("kept"), id_column, text_column)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents of a folder of tables by equal text."""
    return label_copies(read_table(spark, data_dir, "documents"))
