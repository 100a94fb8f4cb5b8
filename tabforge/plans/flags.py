"""Wide 0/1 profile matrix: profiles, conversions, interactions and chi-square selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.operators.columns import (cast_all_boolean, count_positive, interactions_long,
                                        lowercase_columns)
from tabforge.operators.cooccurrence import (count_pairs, count_sets, pair_correlation,
                                             set_gains)
from tabforge.operators.features import (assemble_features, chi_square_scores,
                                         rank_chi_square, select_chi_square, select_slots)
from tabforge.operators.models import FOLD_COL, fit_logistic, logistic_probability
from tabforge.operators.profile import column_profile
from tabforge.session import job_dir
from tabforge.sources import read_input
from tabforge.sources.versions import new_version

FLAGS = "flag_matrix"
METRICS = "metric_flags"
LABEL = "Target"


def feature_columns(df: DataFrame, exclude: tuple[str, ...] = ("ID", LABEL)) -> list[str]:
    """Every column but the key and the label, in table order."""
    return [c for c in df.columns if c not in exclude]


def flag_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count, sum and non-zero count of Target and every flag, in one scan."""
    df = read_input(spark, data_dir, FLAGS)
    return column_profile(df, [LABEL] + feature_columns(df))


def metric_flags_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count, sum and non-zero count per numeric column of the metric table."""
    df = read_input(spark, data_dir, METRICS)
    return column_profile(df, feature_columns(df, ("Benchmark",)))


def lowercase_metric_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the metric table as lower-case text, numbers included."""
    return lowercase_columns(read_input(spark, data_dir, METRICS))


def flags_as_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target and every flag as boolean (0 false, other numbers true), ID unchanged."""
    return cast_all_boolean(read_input(spark, data_dir, FLAGS), exclude=("ID",))


def flag_interactions(spark: SparkSession, data_dir: str, by: str = "Column_4") -> DataFrame:
    """Each flag times the chosen flag column, one row per (ID, feature)."""
    df = read_input(spark, data_dir, FLAGS)
    return interactions_long(df, "ID", feature_columns(df), by)


def count_positive_flags_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of flags strictly above 0 on each row."""
    df = read_input(spark, data_dir, FLAGS)
    return df.select("ID", count_positive(feature_columns(df)).cast("int").alias("positives"))


def flag_target_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (feature, feature value, Target): the tables behind the chi-square test.

    Each row emits one (feature, value, Target) triple per flag and partial aggregation
    collapses them within each partition, so the shuffle carries only distinct triples.
    """
    df = read_input(spark, data_dir, FLAGS)
    triples = F.array(*[F.struct(F.lit(c).alias("feature"),
                                 F.col(c).cast("double").alias("value")) for c in
                        feature_columns(df)])
    return (df.select(LABEL, F.inline(triples))
            .groupBy("feature", "value", LABEL).agg(F.count(F.lit(1)).alias("rows"))
            .select("feature", "value", LABEL, "rows"))


def flag_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly every two flags go together, over the rows where neither is null.

    Shows redundant flags, which a selection that looks at one flag at a time keeps.
    """
    df = read_input(spark, data_dir, FLAGS)
    return pair_correlation(count_pairs(df, feature_columns(df))).drop("a_set", "b_set")


def flag_combination_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows with Target 1 among those that hold two or three flags together, and what
    that gains over the best of the flags and pairs the set is made of."""
    df = read_input(spark, data_dir, FLAGS)
    features = feature_columns(df)
    return set_gains(count_sets(df, features, LABEL), features)


def _chi_square_input(df: DataFrame) -> tuple[DataFrame, list[str]]:
    features = feature_columns(df)
    usable = df.where(F.col(LABEL).isNotNull())
    # Rows with a missing flag are left out of the test.
    return assemble_features(usable, features, handle_invalid="skip"), features


_SCORE_SCHEMA = T.StructType([
    T.StructField("slot", T.IntegerType()), T.StructField("feature", T.StringType()),
    T.StructField("statistic", T.DoubleType()), T.StructField("dof", T.IntegerType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("rank", T.IntegerType())])


def _ranking(spark: SparkSession, assembled: DataFrame, features: list[str]) -> DataFrame:
    ranked = rank_chi_square(chi_square_scores(assembled, "features", LABEL))
    rows = [(s, features[s], stat, dof, p, r) for s, stat, dof, p, r in ranked]
    return spark.createDataFrame(rows, _SCORE_SCHEMA)


def flag_chi_square_ranking(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Chi-square statistic, degrees of freedom, p-value and rank of every flag."""
    assembled, features = _chi_square_input(df)
    return _ranking(spark, assembled, features)


def flag_chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flag scored against Target by chi-square test and ranked by p-value."""
    return flag_chi_square_ranking(spark, read_input(spark, data_dir, FLAGS))


def select_flag_features(df: DataFrame, k: int = 5) -> tuple[DataFrame, list[int]]:
    """Rows with a reduced vector of the ``k`` flags most dependent on Target, and the slots.

    Selection is by ascending p-value (values below 1e-12 count as 0), ties by lower slot;
    the reduced vector keeps slot order.
    """
    assembled, _ = _chi_square_input(df)
    return select_chi_square(assembled, "features", LABEL, k, "selected_features")


def select_flag_features_chi_square(spark: SparkSession, data_dir: str, k: int = 5,
                                    output: str | None = None) -> DataFrame:
    """The ``k`` flags most dependent on Target, in slot order, with their test results.

    The reduced vector of every usable row (ID, Target, selected_features) is written to a
    new version folder below ``<output>/reduced`` for model input.
    """
    output = output or job_dir(spark, "select_flag_features_chi_square", data_dir)
    assembled, features = _chi_square_input(read_input(spark, data_dir, FLAGS))
    ranking = _ranking(spark, assembled, features)
    chosen = ranking.where(F.col("rank") <= int(k)).orderBy("slot")
    slots = [r.slot for r in chosen.select("slot").collect()]
    reduced = select_slots(assembled, "features", slots, "selected_features")
    reduced.select("ID", LABEL, "selected_features").write.parquet(
        new_version(f"{output}/reduced"))
    return chosen.select("slot", "feature", "statistic", "dof", "p_value")


def strongest_flags(rows: DataFrame, k: int = 5) -> list[str]:
    """The ``k`` flags with the largest chi-square statistic against Target, strongest first;
    equal ones in table order."""
    assembled, features = _chi_square_input(rows)
    scores = chi_square_scores(assembled, "features", LABEL)
    # Twelve digits, so that rounding does not part a flag from its opposite.
    ranked = sorted(scores, key=lambda score: (-float(f"{score[1]:.12g}"), score[0]))
    return [features[slot] for slot, *_ in ranked[:k]]


def predict_flag_target(spark: SparkSession, data_dir: str, k: int = 5, folds: int = 3,
                        seed: int = 42, output: str | None = None) -> DataFrame:
    """Probability that each row's Target is 1, from a model that has not seen the row.

    Rows are dealt to folds by a seeded hash of their ID. For each fold the ``k`` strongest flags
    are selected, and a logistic regression on them fitted, on the other folds' rows without a
    missing flag. A missing flag counts as 0 when scoring. The seed, each fold's flags and their
    coefficients are written to a new version folder below ``<output>/models``.
    """
    output = output or job_dir(spark, "predict_flag_target", data_dir)
    df = read_input(spark, data_dir, FLAGS)
    flags = feature_columns(df)
    dealt = df.withColumn(FOLD_COL, F.pmod(F.xxhash64(F.lit(int(seed)), "ID"), F.lit(folds)).cast("int"))
    probability, report = F.lit(None), []
    for fold in range(folds):
        others = dealt.where(F.col(FOLD_COL) != fold).drop(FOLD_COL).dropna(subset=[LABEL, *flags])
        chosen = strongest_flags(others, k)
        # Few different rows are left, so the fit takes as long for any number of rows.
        model = fit_logistic(others.groupBy(LABEL, *chosen).agg(
            F.count(F.lit(1)).cast("double").alias("weight")), chosen, LABEL, "weight")
        report.append((int(seed), fold, chosen, float(model.intercept),
                       model.coefficients.toArray().tolist()))
        probability = F.when(F.col("fold") == fold, logistic_probability(model, chosen)
                             ).otherwise(probability)
    spark.createDataFrame(report, "seed long, fold int, flags array<string>, intercept double, "
                          "coefficients array<double>").write.parquet(new_version(f"{output}/models"))
    return dealt.select("ID", F.col(FOLD_COL).alias("fold"), LABEL, *flags).fillna(0, flags).select(
        "ID", "fold", LABEL, probability.alias("probability"))
