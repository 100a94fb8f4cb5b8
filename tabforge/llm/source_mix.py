"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the words in proportion to its weight, but no source is repeated
more than a set number of times. What a capped source cannot take is shared among the others
by weight, again and again until no source is above its cap. A source's target is then met by
whole repetitions of all its documents and one seeded sample of them for the rest.

Only DataFrame functions are used. The sample is cut at one point of a seeded order, found from
word counts per range of hashes, so no source is ever sorted or gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabforge.llm.tables import read_table, stored, text_of

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SEED = 17
HASH_RANGE_BITS = 52


def measure_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      source_column: str = "source", seed: int = SEED) -> DataFrame:
    """``(doc_id, source, size, place)`` per row: its words, and its place in a seeded order."""
    text = text_of(text_column)
    return docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column), text).alias("place"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: ``(source, source_size, weight, target)``.

    Sources in code-point order, null last, take the weights in turn. Sorted by how soon they
    reach their cap, the capped sources come first: each is compared with the level that the
    words left by those before it would give.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    sources = totals.select(
        "source", "source_size", (F.col("source_size") * max_epochs).alias("cap"),
        F.element_at(F.array(*map(F.lit, weights)), (rank - 1) % len(weights) + 1)
        .cast("double").alias("weight"))
    everything = W.orderBy(F.lit(0)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    order = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    after = order.rowsBetween(0, W.unboundedFollowing)
    sources = sources.withColumn(
        "level", (F.sum("source_size").over(everything)
                  - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        / F.sum("weight").over(after))
    level = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))
                  ).over(everything)
    return sources.select("source", "source_size", "weight", F.least(
        F.col("cap").cast("double"),
        F.coalesce(level * F.col("weight"), F.col("cap").cast("double"))).alias("target"))


def plan_sources(sizes: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How to take each source's target: one row per source.

    All its documents are taken ``epochs`` times, those placed before ``cut`` once more, and
    of the document placed at ``cut`` another ``cut_words`` of its ``cut_size`` words.
    """
    targets = stored(source_targets(sizes, weights, max_epochs), "source-targets")
    # A source without words has nothing to take.
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "extra", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    piece = F.shiftright("place", HASH_RANGE_BITS)
    ranges = sizes.groupBy("source", piece.alias("piece")).agg(F.sum("size").alias("words"))
    upto = W.partitionBy("source").orderBy("piece")
    ranges = ranges.withColumn("passed", F.sum("words").over(upto) - F.col("words"))
    wanted = targets.filter("extra > 0").select(F.col("source").alias("of"), "extra")
    cut_range = stored(
        ranges.join(wanted, F.col("source").eqNullSafe(F.col("of")))
        .filter("passed < extra and extra <= passed + words")
        .select("of", F.col("piece").alias("cut_piece"), "passed", "extra"), "cut-ranges")
    near = (sizes.join(cut_range, F.col("source").eqNullSafe(F.col("of"))
                       & (piece == F.col("cut_piece")))
            .groupBy("of", "passed", "extra", "place").agg(F.sum("size").alias("words")))
    near = near.withColumn("passed", F.col("passed") - F.col("words") + F.sum("words").over(
        W.partitionBy("of").orderBy("place")))
    cuts = near.filter("passed < extra and extra <= passed + words").select(
        "of", F.col("place").alias("cut"), (F.col("extra") - F.col("passed")).alias("cut_words"),
        F.col("words").alias("cut_size"))
    return stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
                  .drop("of", "extra"), "source-plan")


def take_words(docs: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS,
               seed: int = SEED, **columns) -> DataFrame:
    """How many words the mix takes of every document, repeats counted.

    One row per row of ``docs``: ``doc_id``, ``source``, ``size`` (its words), ``source_size``,
    ``target`` (its source's), ``taken``. A source's ``taken`` add up to its target, rounded;
    at most one document per source is taken in part. Null texts have no words; null is a
    source like any other. Rows that repeat id and text share what falls on them. The same
    seed takes the same words whatever the partitioning.
    """
    sizes = stored(measure_documents(docs, seed=seed, **columns), "document-sizes")
    plan = plan_sources(sizes, weights, max_epochs).withColumnRenamed("source", "of")
    extra = (F.when(F.col("place") < F.col("cut"), F.col("size"))
             .when(F.col("place") == F.col("cut"),
                   F.expr("size * cut_words div cut_size")).otherwise(0))
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + extra).alias("taken"))


def mix_documents(docs: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS,
                  seed: int = SEED, id_column: str = "doc_id", text_column: str = "text",
                  source_column: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as it is repeated, or not at all.

    Documents stay whole: the one at a source's cut is taken if half of it or more would be.
    Documents without words take no share of the mix and go.
    """
    names = {"id_column": id_column, "text_column": text_column, "source_column": source_column}
    sizes = stored(measure_documents(docs, seed=seed, **names), "document-sizes")
    plan = plan_sources(sizes, weights, max_epochs).withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("row"), F.col(source_column).alias("source"),
                       F.xxhash64(F.lit(seed), F.col(id_column), text_of(text_column))
                       .alias("place"), text_of(text_column).rlike(WORD).alias("has_words"))
    more = ((F.col("place") < F.col("cut"))
            | ((F.col("place") == F.col("cut")) & (2 * F.col("cut_words") >= F.col("cut_size"))))
    times = F.col("epochs") + F.coalesce(more, F.lit(False)).cast("int")
    return (rows.filter("has_words").join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("times", times).filter("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times"))))
            .select("row.*"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document of a folder of tables."""
    return take_words(read_table(spark, data_dir, "documents"))
