"""House-sale reports: basement-area parsing, category maps, scaling and price summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import int_from_text, text_of
from tabforge.operators.features import (apply_scale, category_counts, frequency_ranks,
                                         sample_deviations)
from tabforge.operators.joins import join_nearest, join_small
from tabforge.operators.profile import unpivot_stats
from tabforge.operators.quantiles import exact_lower_quantile
from tabforge.sources import read_input

SALES = "house_sales"
LISTINGS = "house_listings"

# Scoring-side fill for a basement area that is not a number.
BASEMENT_FILL = 1046
# Category columns indexed by frequency for the price model.
INDEXED_CATEGORIES = ["Neighborhood", "Condition1", "CentralAir", "YearBuilt", "MoSold",
                      "YrSold"]
# Every category column, including the two integer scores encoded by value.
ALL_CATEGORIES = INDEXED_CATEGORIES + ["OverallQual", "OverallCond"]
AREA_COLUMNS = ["GrLivArea", "TotalBsmtSF", "LotArea"]


def with_basement_area(df: DataFrame, fill: int | None = None) -> DataFrame:
    """TotalBsmtSF read from text as an integer (truncated); non-numbers become ``fill``."""
    parsed = int_from_text("TotalBsmtSF")
    if fill is not None:
        parsed = F.coalesce(parsed, F.lit(fill))
    return df.withColumn("TotalBsmtSF", parsed)


def cast_house_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings' basement area as an integer, with 1046 where the text is not a number."""
    listings = read_input(spark, data_dir, LISTINGS)
    return with_basement_area(listings, BASEMENT_FILL).select("Id", "TotalBsmtSF")


def rows_with_null_basement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and listings whose basement-area text does not read as a number."""
    def missing(table: str, side: str) -> DataFrame:
        df = read_input(spark, data_dir, table)
        return (df.where(int_from_text("TotalBsmtSF").isNull())
                .select(F.lit(side).alias("side"), "Id", "TotalBsmtSF"))
    return missing(SALES, "sales").unionByName(missing(LISTINGS, "listings"))


def comparable_sales_for_listings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` sales nearest to each listing in living area, of those in the same neighborhood
    and of the same quality, to check or explain its predicted price."""
    alike = ["Neighborhood", "OverallQual"]
    listings = read_input(spark, data_dir, LISTINGS).select("Id", *alike, "GrLivArea")
    sales = read_input(spark, data_dir, SALES).select(
        *alike, "GrLivArea", F.col("Id").alias("sale_id"), "SalePrice")
    found = join_nearest(listings, sales, alike, "GrLivArea", int(k), "sale_id", ["SalePrice"])
    return found.select("Id", "rank", "sale_id", F.col("gap").alias("area_gap"), "SalePrice")


def scale_house_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings' areas divided by the sales' sample deviations (not centered)."""
    sales = with_basement_area(read_input(spark, data_dir, SALES))
    deviations = sample_deviations(sales, AREA_COLUMNS)
    listings = with_basement_area(read_input(spark, data_dir, LISTINGS), BASEMENT_FILL)
    return apply_scale(listings, deviations).select(
        "Id", *[f"{c}_scaled" for c in AREA_COLUMNS])


def index_house_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-to-index maps learned from the sales: most frequent value first, ties by
    text, indices from 0."""
    counts = category_counts(read_input(spark, data_dir, SALES), INDEXED_CATEGORIES)
    return frequency_ranks(counts).select("column_name", "value", "rows", "idx")


def one_hot_house_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set slot of each listing's indicator vector per category column.

    Unseen values and null give all-zero vectors and therefore no row. ``width`` is the
    column's number of mapped values.
    """
    maps = frequency_ranks(category_counts(read_input(spark, data_dir, SALES),
                                           INDEXED_CATEGORIES)
                           ).select("column_name", "value", "idx", "width")
    listings = read_input(spark, data_dir, LISTINGS)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), text_of(c).alias("value"))
                      for c in INDEXED_CATEGORIES])
    values = listings.select("Id", F.inline(pairs))
    # The maps hold one row per distinct category value, broadcast once their size is checked.
    return (join_small(values, maps, ["column_name", "value"], how="inner")
            .select("Id", "column_name", F.col("idx").alias("slot"), "width"))


def unseen_listing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values (as text, null included) present in listings but never in sales,
    with their listing counts."""
    def pairs(table: str) -> DataFrame:
        df = read_input(spark, data_dir, table)
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"), text_of(c).alias("value"))
                        for c in ALL_CATEGORIES])
        return df.select(F.inline(arr))

    listing_counts = pairs(LISTINGS).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("listings"))
    seen = pairs(SALES).select("column_name", "value").distinct()
    cond = [listing_counts["column_name"] == seen["column_name"],
            listing_counts["value"].eqNullSafe(seen["value"])]
    return listing_counts.join(seen, cond, "left_anti")


# Relative standard error of the distinct-count sketch (HyperLogLog++ with 4096 registers):
# a 5% error bound then lies several standard errors out.
CARDINALITY_RSD = 0.02


def category_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-null values per category column, on sales and listings.

    One scan per table; each column keeps a fixed-size sketch, so memory does not grow with
    the number of distinct values.
    """
    def table(name: str) -> DataFrame:
        df = read_input(spark, data_dir, name)
        return unpivot_stats(df, ALL_CATEGORIES, {
            "approx_distinct": lambda c: F.approx_count_distinct(text_of(c), CARDINALITY_RSD)},
            label={"table_name": F.lit(name)})
    return table(SALES).unionByName(table(LISTINGS))


def price_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting every sale by the overall mean and by its neighborhood's mean.

    One scan with a rollup gives per-neighborhood and overall statistics together. The
    neighborhood error is the pooled within-group variance (each group adds n times its
    population variance), so no row is joined back to its group mean.
    """
    sales = read_input(spark, data_dir, SALES)
    levels = sales.rollup("Neighborhood").agg(
        F.grouping_id().alias("_level"),
        F.count(F.lit(1)).alias("n"),
        F.var_pop("SalePrice").alias("var"))
    overall = F.col("_level") == 1
    return levels.agg(
        F.max(F.when(overall, F.col("n"))).cast("bigint").alias("rows"),
        F.sqrt(F.max(F.when(overall, F.col("var")))).cast("double").alias("overall_rmse"),
        F.sqrt(F.sum(F.when(~overall, F.col("n") * F.col("var")))
               / F.max(F.when(overall, F.col("n")))).cast("double").alias("neighborhood_rmse"))


def price_by_neighborhood_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales count, mean, exact lower median and range of prices per neighborhood and year.

    One scan: sales collapse to (neighborhood, year, price, copies) rows, from which both
    the plain statistics and the exact median are computed.
    """
    sales = read_input(spark, data_dir, SALES)
    keys = ["Neighborhood", "YrSold"]
    price = F.col("SalePrice")
    weighted = sales.groupBy(*keys, "SalePrice").agg(F.count(F.lit(1)).alias("_w"))
    stats = weighted.groupBy(*keys).agg(
        F.sum("_w").alias("sales"),
        (F.sum(price * F.col("_w")) / F.sum(F.when(price.isNotNull(), F.col("_w"))))
        .cast("double").alias("mean_price"),
        F.min(price).cast("double").alias("min_price"),
        F.max(price).cast("double").alias("max_price"))
    medians = exact_lower_quantile(weighted, keys, "SalePrice", 0.5, "median_price", "_n",
                                   weight="_w")
    cond = [stats[k].eqNullSafe(medians[k]) for k in keys]
    return stats.join(medians, cond, "left").select(
        *[stats[k] for k in keys], "sales", "mean_price", "median_price", "min_price",
        "max_price")
