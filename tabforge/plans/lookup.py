"""Two-key distance lookup: enrichment of probe rows and a per-key profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.joins import lookup_value
from tabforge.sources import read_input

KEYS = ["column1", "column2"]


def enrich_probes(probes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each probe with the smallest non-null distance of lookup rows matching both keys.

    The lookup collapses to one row per key pair before the join (duplicates and a hot
    pair are absorbed by partial aggregation), so every probe keeps exactly one row.
    """
    return lookup_value(probes.select("ID", *KEYS), lookup, KEYS, "column3", "distance")


def enrich_probes_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every probe row with its looked-up distance (null when nothing matches)."""
    return enrich_probes(read_input(spark, data_dir, "distance_probes"),
                         read_input(spark, data_dir, "distance_lookup"))


def lookup_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-null distances and their range per key pair of the lookup table."""
    lookup = read_input(spark, data_dir, "distance_lookup")
    return lookup.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("column3").alias("distances"),
        F.min("column3").cast("double").alias("min_distance"),
        F.max("column3").cast("double").alias("max_distance"))
