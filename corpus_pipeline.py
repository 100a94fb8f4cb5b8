"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on every document its predecessor kept, and
returns a DataFrame; all but the last return the columns of ``docs``. The folder holds the
``documents`` and their quality ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.llm.exact_dedup import drop_copies
from tabforge.llm.near_dedup import drop_near_copies
from tabforge.llm.packing import pack_documents
from tabforge.llm.quality_model import keep_good
from tabforge.llm.source_mix import mix_documents
from tabforge.llm.tables import read_table, stored


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality classifier, learned from the labels, rejects."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every text."""
    return drop_copies(docs)


def drop_near_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or sample documents so that each source meets its share of the words."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and lay their tokens out in sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality classifier", reject_poor),
    ("exact dedup", drop_repeats),
    ("near dedup", drop_near_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing each stage's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
