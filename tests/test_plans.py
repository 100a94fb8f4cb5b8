"""Physical plans of the report jobs: no Python per row, no Cartesian products, pruned
scans and pushed filters."""

from __future__ import annotations

import re

import pytest

from tabforge.operators.features import bin_columns
from tabforge.operators.models import MAX_BINS
from tabforge.plans import flags, houses, lookup, passengers, survival
from tabforge.sources import schema_of

REPORTS = {
    "survival_rate_by_class_sex_alone": passengers.survival_rate_by_class_sex_alone,
    "count_passengers_by_class_sex": passengers.count_passengers_by_class_sex,
    "passenger_side_summary": passengers.passenger_side_summary,
    "group_median_age_exact": passengers.group_median_age_exact,
    "impute_age_group_median": passengers.impute_age_group_median,
    "sort_prepared_passengers": passengers.sort_prepared_passengers,
    "age_fill_audit": passengers.age_fill_audit,
    "price_baseline_rmse": houses.price_baseline_rmse,
    "price_by_neighborhood_year": houses.price_by_neighborhood_year,
    "one_hot_house_categories": houses.one_hot_house_categories,
    "unseen_listing_categories": houses.unseen_listing_categories,
    "flag_column_profile": flags.flag_column_profile,
    "flag_target_crosstab": flags.flag_target_crosstab,
    "flag_interactions": flags.flag_interactions,
    "enrich_probes_with_distance": lookup.enrich_probes_with_distance,
    "assemble_survival_features": survival.assemble_survival_features,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_plan_has_no_python_rows_or_cartesian_joins(spark, small_dir, name):
    plan = _plan(REPORTS[name](spark, small_dir))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(passengers.count_passengers_by_class_sex(spark, small_dir))
    assert "ReadSchema: struct<Survived:int,Pclass:int,Sex:string>" in plan


def test_profile_is_one_scan(spark, small_dir):
    plan = _plan(flags.flag_column_profile(spark, small_dir)).split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 1


def test_lookup_broadcasts_the_reduced_table(spark, small_dir):
    plan = _plan(lookup.enrich_probes_with_distance(spark, small_dir)).split("Initial Plan")[0]
    assert "BroadcastHashJoin" in plan
    assert "partial_min" in plan


def test_binning_passengers_is_short_enough_to_be_compiled(spark, scratch, capsys):
    """The JVM interprets methods of more than 8000 bytes, which takes ten times as long."""
    names = ["PassengerID", "Survived", "Pclass", "Sex", "Age", "Fare"]
    rows = [dict(zip(names, [i, i % 2, 1 + i % 3, "male", 20.0 + i, 5.0 * i])) for i in range(40)]
    schema = schema_of("passenger_manifest")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/rows")
    labeled = survival.labeled_features(spark.read.schema(schema).parquet(f"{scratch}/rows"))
    bin_columns(labeled, survival.BINNED, MAX_BINS).transform(labeled).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) <= 8000
