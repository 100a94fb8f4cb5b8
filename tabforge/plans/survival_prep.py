"""Cleaning and imputation of passenger rows for the survival model.

The preparation recodes Sex to '1'/'0', fills Age (by fixed rules, or by class-and-sex
medians learned on the labeled rows), fills SibSp, Parch and Fare, and derives IsAlone.
All steps are column expressions collapsed into a single projection; the learned fill adds
one broadcast join against a table with one row per (Pclass, Sex) group.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions import flag, lookup_rules, missing, present, recode
from tabforge.operators.impute import fill_from_groups, group_median


@dataclass(frozen=True)
class SurvivalPrepSpec:
    """Constants of the survival preparation."""

    # Sex recoding: exact text to code; other text and null pass unchanged.
    sex_codes: dict = field(default_factory=lambda: {"female": "1", "male": "0"})
    # Placeholder for a missing Age before the rule fill.
    age_sentinel: float = 999.0
    # Rule ages by (recoded Sex, Pclass): men 40, 30, 25 and women 35, 28, 21 in classes 1-3.
    age_rules: dict = field(default_factory=lambda: {
        ("0", 1): 40.0, ("0", 2): 30.0, ("0", 3): 25.0,
        ("1", 1): 35.0, ("1", 2): 28.0, ("1", 3): 21.0,
    })
    # Fills for other missing values.
    sibsp_fill: int = 0
    parch_fill: int = 0
    fare_fill: float = 32.0
    training_columns: tuple = ("Survived", "Pclass", "Sex", "Age", "Fare", "IsAlone")
    scoring_columns: tuple = ("PassengerID", "Pclass", "Sex", "Age", "Fare", "IsAlone")
    features: tuple = ("Pclass", "Sex", "Age", "Fare", "IsAlone")


DEFAULT_SPEC = SurvivalPrepSpec()


def recoded_sex(spec: SurvivalPrepSpec = DEFAULT_SPEC) -> Column:
    return recode("Sex", spec.sex_codes)


def rule_age(sex: Column, spec: SurvivalPrepSpec = DEFAULT_SPEC) -> Column:
    """Age, with missing values (null, NaN) and the sentinel replaced by the rule for
    (Sex, Pclass); groups without a rule get the sentinel.

    The expression is kept short: Spark repeats it in filters, and the JVM doesn't compile the
    code of a step that grows too long.
    """
    known = F.when(present("Age") & (F.col("Age") != F.lit(spec.age_sentinel)), F.col("Age"))
    by_sex: dict[tuple, dict] = {}
    for (code, pclass), age in spec.age_rules.items():
        by_sex.setdefault((code,), {})[(pclass,)] = age
    rule = lookup_rules([sex], {code: lookup_rules(["Pclass"], ages)
                                for code, ages in by_sex.items()})
    return F.coalesce(known, rule, F.lit(spec.age_sentinel))


def _common(sibsp: Column, parch: Column, spec: SurvivalPrepSpec) -> dict[str, Column]:
    return {
        "Fare": F.when(missing("Fare"), F.lit(spec.fare_fill)).otherwise(F.col("Fare")),
        "IsAlone": flag((sibsp == 0) & (parch == 0)),
    }


def prepare_passengers(df: DataFrame, keep: tuple[str, ...],
                       spec: SurvivalPrepSpec = DEFAULT_SPEC) -> DataFrame:
    """Recode, rule-fill and derive in one projection, keeping the ``keep`` columns."""
    sex = recoded_sex(spec)
    sibsp = F.coalesce(F.col("SibSp"), F.lit(spec.sibsp_fill))
    parch = F.coalesce(F.col("Parch"), F.lit(spec.parch_fill))
    exprs = {"Sex": sex, "Age": rule_age(sex, spec).cast("double"),
             "SibSp": sibsp, "Parch": parch, **_common(sibsp, parch, spec)}
    return df.select(*[(exprs[c] if c in exprs else F.col(c)).alias(c) for c in keep])


def prepare_training(df: DataFrame, spec: SurvivalPrepSpec = DEFAULT_SPEC) -> DataFrame:
    """Labeled passengers to Survived, Pclass, Sex, Age, Fare, IsAlone (rows kept as is)."""
    return prepare_passengers(df, spec.training_columns, spec)


def prepare_scoring(df: DataFrame, spec: SurvivalPrepSpec = DEFAULT_SPEC) -> DataFrame:
    """Passengers to score to PassengerID, Pclass, Sex, Age, Fare, IsAlone, with the
    training side's constants."""
    return prepare_passengers(df, spec.scoring_columns, spec)


def sex_as_double(spec: SurvivalPrepSpec = DEFAULT_SPEC) -> Column:
    """Recoded Sex as a number: '1' is 1.0, '0' is 0.0, anything else null."""
    codes = sorted(set(spec.sex_codes.values()))
    expr = None
    for code in codes:
        expr = (F.when(F.col("Sex") == code, F.lit(float(code))) if expr is None
                else expr.when(F.col("Sex") == code, F.lit(float(code))))
    return expr


def as_double(prepared: DataFrame, keep_key: str | None = "PassengerID",
              spec: SurvivalPrepSpec = DEFAULT_SPEC) -> DataFrame:
    """Every prepared column except the key as double, Sex through its codes."""
    out = []
    for c in prepared.columns:
        if c == keep_key:
            out.append(F.col(c))
        elif c == "Sex":
            out.append(sex_as_double(spec).alias(c))
        else:
            out.append(F.col(c).cast("double").alias(c))
    return prepared.select(*out)


def complete_features(spec: SurvivalPrepSpec = DEFAULT_SPEC) -> Column:
    """True when every model feature is present (not null, not NaN)."""
    cond = None
    for c in spec.features:
        term = present(c)
        cond = term if cond is None else cond & term
    return cond


def learn_age_medians(labeled: DataFrame, spec: SurvivalPrepSpec = DEFAULT_SPEC,
                      name: str = "median_age") -> DataFrame:
    """Exact lower median of present ages per (Pclass, recoded Sex) of the labeled rows."""
    rows = labeled.select("Pclass", recoded_sex(spec).alias("Sex"), "Age")
    return group_median(rows, "Age", ["Pclass", "Sex"], exact=True, name=name)


def fill_age_from_medians(df: DataFrame, medians: DataFrame,
                          spec: SurvivalPrepSpec = DEFAULT_SPEC,
                          median_col: str = "median_age") -> DataFrame:
    """Keep present ages and give missing ones the (Pclass, Sex) group's learned median.

    ``df`` must already carry the recoded Sex. Groups without a median stay null.
    """
    return fill_from_groups(df, medians, "Age", ["Pclass", "Sex"], median_col)


def prepare_learned(df: DataFrame, medians: DataFrame, keep: tuple[str, ...],
                    spec: SurvivalPrepSpec = DEFAULT_SPEC) -> DataFrame:
    """Preparation with the learned age fill instead of the rule fill."""
    sibsp = F.coalesce(F.col("SibSp"), F.lit(spec.sibsp_fill))
    parch = F.coalesce(F.col("Parch"), F.lit(spec.parch_fill))
    passthrough = [c for c in keep if c not in ("Sex", "Age", "Fare", "IsAlone")]
    staged = df.select(*passthrough, recoded_sex(spec).alias("Sex"), "Age",
                       *[e.alias(c) for c, e in _common(sibsp, parch, spec).items()])
    filled = fill_age_from_medians(staged, medians, spec)
    return filled.select(*keep)


def prepare_training_learned(df: DataFrame, medians: DataFrame,
                             spec: SurvivalPrepSpec = DEFAULT_SPEC) -> DataFrame:
    """Training preparation with ages filled from learned (Pclass, Sex) medians."""
    return prepare_learned(df, medians, spec.training_columns, spec)


def prepare_scoring_learned(df: DataFrame, medians: DataFrame,
                            spec: SurvivalPrepSpec = DEFAULT_SPEC) -> DataFrame:
    """Scoring preparation with ages filled from medians learned on the labeled rows."""
    return prepare_learned(df, medians, spec.scoring_columns, spec)
