"""Passenger jobs: stored preparations and the reports around them.

Every job reads the delivered tables from ``data_dir`` with declared schemas. Jobs that
store tables take a database name and an output folder; by default the folder sits under
the session's shared checkpoint folder and depends on the inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions import missing, present
from tabforge.operators.joins import with_others
from tabforge.operators.ordering import assign_positions, limit_rows, split_rows
from tabforge.operators.profile import describe_columns, present_value_summary, repeated_keys
from tabforge.operators.quantiles import approx_group_quantiles, exact_lower_quantile
from tabforge.plans import survival_prep as prep
from tabforge.session import job_dir
from tabforge.sources import (ensure_database, query_views, read_input, read_source,
                              replace_table)

DATABASE = "tabforge"
MANIFEST = "passenger_manifest"
PENDING = "passenger_pending"


def _output(spark: SparkSession, job: str, data_dir: str, output: str | None) -> str:
    return output or job_dir(spark, job, data_dir)


def _database(spark: SparkSession, database: str, output: str) -> None:
    ensure_database(spark, database, f"{output}/_db/{database}.db")


# ---------------------------------------------------------------- raw reports

def count_passengers_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled passengers and survivors per class and raw Sex text (null its own group)."""
    return query_views(spark, """
        SELECT Pclass, Sex, count(*) AS passengers, count_if(Survived = 1) AS survivors
        FROM labeled_passengers
        GROUP BY Pclass, Sex""", labeled_passengers=read_input(spark, data_dir, MANIFEST))


SURVIVAL_BY_PORT = """
    SELECT Embarked, Pclass, count_if(labeled) AS passengers, count_if(Survived = 1) AS survivors,
           count_if(NOT labeled) AS to_score
    FROM (SELECT Embarked, Pclass, Survived, true AS labeled FROM labeled
          UNION ALL SELECT Embarked, Pclass, NULL, false FROM pending)
    GROUP BY Embarked, Pclass"""


def query_named_views(spark: SparkSession, data_dir: str,
                      names: dict[str, str] | str = f"labeled={MANIFEST},pending={PENDING}",
                      question: str = SURVIVAL_BY_PORT) -> DataFrame:
    """Answer an SQL question over tables under names of the analyst's choice.

    ``names`` maps each name to a delivered table, a path or a stored table, also as text such as
    ``old=archive.passengers,new=passenger_manifest``. By default: passengers, survivors and
    passengers to score per port of embarkation and class.
    """
    if isinstance(names, str):
        names = dict(pair.split("=", 1) for pair in names.split(","))
    return query_views(spark, question, **{
        name.strip(): read_source(spark, data_dir, source.strip())
        for name, source in names.items()})


def ticket_group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group on each passenger's ticket: its size, the passenger's labeled companions and the
    share of those that survived (null without any).

    Copies of a labeled passenger count once, and nobody's own survival enters their own row.
    """
    labeled = read_input(spark, data_dir, MANIFEST).select(
        F.lit("labeled").alias("side"), "PassengerID", "Ticket", "Survived")
    pending = read_input(spark, data_dir, PENDING).select(
        F.lit("pending").alias("side"), "PassengerID", "Ticket", F.lit(None).alias("Survived"))
    everyone = labeled.unionByName(pending).dropDuplicates(["side", "PassengerID"])
    grouped = with_others(everyone, ["Ticket"], {
        "others": F.lit(1),
        "labeled_companions": (F.col("side") == "labeled").cast("long"),
        "saved_companions": F.coalesce(F.col("Survived") == 1, F.lit(False)).cast("long")})
    return grouped.select(
        "side", "PassengerID", (F.col("others") + 1).alias("group_size"), "labeled_companions",
        F.try_divide("saved_companions", "labeled_companions").alias("companion_survival"))


def repeated_passenger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled PassengerIDs delivered on more than one row, with their copy counts."""
    return repeated_keys(read_input(spark, data_dir, MANIFEST), ["PassengerID"], "copies")


def passenger_side_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled versus pending passengers, per numeric column: rows, missing values, and
    mean, population deviation and max of the present values."""
    cols = ["Pclass", "Age", "SibSp", "Parch", "Fare"]
    labeled = present_value_summary(read_input(spark, data_dir, MANIFEST), cols,
                                    label={"side": F.lit("labeled")})
    pending = present_value_summary(read_input(spark, data_dir, PENDING), cols,
                                    label={"side": F.lit("pending")})
    return labeled.unionByName(pending)


def first_passengers_by_id(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` pending passengers with the smallest PassengerID, raw (a top-n report)."""
    return limit_rows(read_input(spark, data_dir, PENDING), int(n), ["PassengerID"])


def fare_quantiles_by_class_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles per class over present fares, to judge the fixed fill."""
    df = read_input(spark, data_dir, MANIFEST)
    # Rank error at most n / 10000: ten times inside the n / 1000 the report needs.
    return approx_group_quantiles(df, ["Pclass"], "Fare", [0.25, 0.5, 0.75],
                                  ["fare_q25", "fare_q50", "fare_q75"], accuracy=10_000,
                                  count_name="fares")


# ---------------------------------------------------------------- age imputation

def _recoded(df: DataFrame) -> DataFrame:
    return df.withColumn("Sex", prep.recoded_sex())


def group_median_age_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of present ages per class and recoded Sex, ordered by Sex, Pclass."""
    df = _recoded(read_input(spark, data_dir, MANIFEST))
    # Rank error at most n / 20000: half the n / 10000 the estimate may be off by.
    medians = approx_group_quantiles(df, ["Pclass", "Sex"], "Age", [0.5], ["median_age"],
                                     accuracy=20_000)
    return medians.orderBy(F.col("Sex").asc_nulls_first(), F.col("Pclass").asc_nulls_first())


def group_median_age_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of present ages per class and recoded Sex, with the age count."""
    df = _recoded(read_input(spark, data_dir, MANIFEST))
    return exact_lower_quantile(df, ["Pclass", "Sex"], "Age", 0.5, "median_age", "ages"
                                ).select("Pclass", "Sex", "ages", "median_age")


def impute_age_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending passengers' ages, missing ones filled with medians learned from labeled rows."""
    medians = prep.learn_age_medians(read_input(spark, data_dir, MANIFEST))
    pending = read_input(spark, data_dir, PENDING).select(
        "PassengerID", "Pclass", prep.recoded_sex().alias("Sex"), "Age")
    return prep.fill_age_from_medians(pending, medians)


def age_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and recoded Sex: rows, missing ages (null, NaN or the placeholder), how many
    the rule fill replaced and how many it left at the placeholder."""
    spec = prep.DEFAULT_SPEC
    df = _recoded(read_input(spark, data_dir, MANIFEST))
    is_missing = missing("Age") | (F.col("Age") == F.lit(spec.age_sentinel))
    ruled = F.col("Sex").isin(*sorted({k[0] for k in spec.age_rules})) & F.col("Pclass").isin(
        *sorted({k[1] for k in spec.age_rules}))
    return df.groupBy("Pclass", "Sex").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.count(F.when(is_missing, F.lit(1))).alias("missing_age"),
        F.count(F.when(is_missing & ruled, F.lit(1))).alias("filled"),
        F.count(F.when(is_missing & ~F.coalesce(ruled, F.lit(False)), F.lit(1))
                ).alias("left_999"))


# ---------------------------------------------------------------- prepared tables

def survival_rate_by_class_sex_alone(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the training preparation: survival rate and mean age per class, recoded Sex
    and IsAlone."""
    prepared = prep.prepare_training(read_input(spark, data_dir, MANIFEST))
    return prepared.groupBy("Pclass", "Sex", "IsAlone").agg(
        F.count(F.lit(1)).alias("passengers"),
        F.avg("Survived").cast("double").alias("survival_rate"),
        F.avg("Age").cast("double").alias("mean_age"))


def describe_prepared_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed summary statistics of the prepared labeled table's numeric columns."""
    prepared = prep.prepare_training(read_input(spark, data_dir, MANIFEST))
    return describe_columns(prepared, ["Survived", "Pclass", "Age", "Fare", "IsAlone"])


def prepare_survival_training(spark: SparkSession, data_dir: str, database: str = DATABASE,
                              output: str | None = None) -> DataFrame:
    """Prepare the labeled passengers, replace the stored training table and return it.

    The typed summary of the stored table is kept beside it as ``passengers_train_summary``.
    """
    output = _output(spark, "prepare_survival_training", data_dir, output)
    _database(spark, database, output)
    prepared = prep.prepare_training(read_input(spark, data_dir, MANIFEST))
    stored = replace_table(prepared, database, "passengers_train", f"{output}/passengers_train")
    replace_table(describe_columns(stored, ["Survived", "Pclass", "Age", "Fare", "IsAlone"]),
                  database, "passengers_train_summary", f"{output}/passengers_train_summary")
    return stored


def prepare_survival_scoring(spark: SparkSession, data_dir: str, database: str = DATABASE,
                             output: str | None = None) -> DataFrame:
    """Prepare the pending passengers with the training constants and store the table."""
    output = _output(spark, "prepare_survival_scoring", data_dir, output)
    _database(spark, database, output)
    prepared = prep.prepare_scoring(read_input(spark, data_dir, PENDING))
    stored = replace_table(prepared, database, "passengers_score", f"{output}/passengers_score")
    replace_table(describe_columns(stored, ["Pclass", "Age", "Fare", "IsAlone"]),
                  database, "passengers_score_summary", f"{output}/passengers_score_summary")
    return stored


def prepare_survival_scoring_double(spark: SparkSession, data_dir: str,
                                    database: str = DATABASE, output: str | None = None
                                    ) -> DataFrame:
    """Scoring preparation with every feature as double (model input), stored."""
    output = _output(spark, "prepare_survival_scoring_double", data_dir, output)
    _database(spark, database, output)
    prepared = prep.as_double(prep.prepare_scoring(read_input(spark, data_dir, PENDING)))
    return replace_table(prepared, database, "passengers_score_double",
                         f"{output}/passengers_score_double")


def prepare_survival_training_learned_fill(spark: SparkSession, data_dir: str,
                                           database: str = DATABASE,
                                           output: str | None = None) -> DataFrame:
    """Training preparation with ages filled from medians learned on the same rows.

    The medians are stored first (``age_medians``) so the scoring side can reuse them.
    """
    output = _output(spark, "prepare_survival_training_learned_fill", data_dir, output)
    _database(spark, database, output)
    manifest = read_input(spark, data_dir, MANIFEST)
    medians = replace_table(prep.learn_age_medians(manifest), database, "age_medians",
                            f"{output}/age_medians")
    prepared = prep.prepare_training_learned(manifest, medians)
    return replace_table(prepared, database, "passengers_train_learned",
                         f"{output}/passengers_train_learned")


def prepare_survival_scoring_learned_fill(spark: SparkSession, data_dir: str,
                                          database: str = DATABASE,
                                          output: str | None = None) -> DataFrame:
    """Scoring preparation with missing ages filled from class-and-sex medians learned on
    the labeled passengers (the scoring side of the learned fill), stored.

    Scoring rows never change a learned median; groups the labeled rows lack stay null.
    """
    output = _output(spark, "prepare_survival_scoring_learned_fill", data_dir, output)
    _database(spark, database, output)
    medians = prep.learn_age_medians(read_input(spark, data_dir, MANIFEST))
    prepared = prep.prepare_scoring_learned(read_input(spark, data_dir, PENDING), medians)
    return replace_table(prepared, database, "passengers_score_learned",
                         f"{output}/passengers_score_learned")


def sort_prepared_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared pending passengers numbered by Sex, Pclass, Age and PassengerID, nulls first."""
    prepared = prep.prepare_scoring(read_input(spark, data_dir, PENDING))
    return assign_positions(prepared, ["Sex", "Pclass", "Age", "PassengerID"])


def split_labeled_passengers(spark: SparkSession, data_dir: str, seed: int = 42
                             ) -> DataFrame:
    """Prepared labeled rows, each tagged 'train' (probability 0.7) or 'holdout'."""
    sides = split_rows(read_input(spark, data_dir, MANIFEST), ["PassengerID"], 0.7, int(seed))
    return prep.prepare_passengers(sides, (*prep.DEFAULT_SPEC.training_columns, "side"))


# ---------------------------------------------------------------- validation

def failed_checks() -> Column:
    """Array of the checks a labeled row fails: 'sex' (Sex not exactly 'female' or 'male',
    null included), 'pclass' (not 1, 2 or 3), 'survived' (not 0 or 1), 'age' (present but
    negative). Null or NaN Age is not a failure."""
    spec = prep.DEFAULT_SPEC
    sex_ok = F.coalesce(F.col("Sex").isin(*spec.sex_codes.keys()), F.lit(False))
    checks = [
        ("sex", ~sex_ok),
        ("pclass", ~F.coalesce(F.col("Pclass").isin(1, 2, 3), F.lit(False))),
        ("survived", ~F.coalesce(F.col("Survived").isin(0, 1), F.lit(False))),
        ("age", present("Age") & (F.col("Age") < 0)),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda r: r.isNotNull())


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """(PassengerID, reason) for every failed check; repeated rows give one row."""
    return (df.select("PassengerID", F.explode(failed_checks()).alias("reason"))
            .dropDuplicates(["PassengerID", "reason"]))


def quarantine_unmapped_passengers(spark: SparkSession, data_dir: str,
                                   database: str = DATABASE, output: str | None = None
                                   ) -> DataFrame:
    """Store valid labeled rows as the raw table and failing rows, with reasons, apart.

    Each row is checked once; rows without a failed check go to ``passenger_manifest``
    and the others, with their ``reasons``, to ``passenger_quarantine``. Returns the stored
    (PassengerID, reason) table derived from the quarantined rows.
    """
    output = _output(spark, "quarantine_unmapped_passengers", data_dir, output)
    _database(spark, database, output)
    checked = read_input(spark, data_dir, MANIFEST).withColumn("reasons", failed_checks())
    replace_table(checked.where(F.size("reasons") == 0).drop("reasons"), database,
                  MANIFEST, f"{output}/passenger_manifest")
    failing = replace_table(checked.where(F.size("reasons") > 0), database,
                            "passenger_quarantine", f"{output}/passenger_quarantine")
    reasons = (failing.select("PassengerID", F.explode("reasons").alias("reason"))
               .dropDuplicates(["PassengerID", "reason"]))
    return replace_table(reasons, database, "passenger_quarantine_reasons",
                         f"{output}/passenger_quarantine_reasons")
