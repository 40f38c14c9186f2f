"""Tests that query plans minimise scans, prune columns and keep all row-level work in the JVM."""

import re

import pytest
from pyspark.sql.functions import udf

from cohortstats.heart import HEART
from cohortstats.models.encoding import Encoding
from cohortstats.models.predictors import fit_fold_models
from cohortstats.operators.correlation import upper_triangle
from cohortstats.operators.moments import cohort_moments
from cohortstats.operators.profiling import profile
from cohortstats.operators.sites import top_k_per_site
from cohortstats.plans.catalog import jobs
from cohortstats.plans.dashboard.export import Report
from cohortstats.plans.inputs import load_raw_patients
from cohortstats.streaming.runner import deduplicate_stream


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def scanned_columns(plan: str) -> set[frozenset]:
    return {
        frozenset(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    }


@pytest.mark.parametrize(
    "name, scans",
    [
        ("age_sex_crosstab", ["age sex num"]),
        ("severity_distribution", ["trestbps chol", "age trestbps chol num"]),
        (
            "risk_level_distribution",
            ["trestbps chol oldpeak", "age sex cp trestbps chol fbs exang oldpeak num"],
        ),
        (
            "correlation_matrix",
            ["trestbps chol thalch oldpeak", "age trestbps chol thalch oldpeak num"],
        ),
        (
            "ttest_results",
            ["trestbps chol thalch oldpeak", "age trestbps chol thalch oldpeak num"],
        ),
    ],
)
def test_jobs_prune_unused_columns_and_imputation_means(
    spark, sample_dir, plan_of, name, scans
):
    plan = plan_of(jobs()[name](spark, sample_dir))
    assert scanned_columns(plan) == {frozenset(scan.split()) for scan in scans}
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["top_values", "top_risk_per_site"])
def test_rankings_apply_partial_limit_before_shuffle(spark, sample_dir, plan_of, name):
    assert re.search(
        r"(row_number|dense_rank)\(.*\), \d+, Partial",
        plan_of(jobs()[name](spark, sample_dir)),
    )


def test_multi_column_operators_scan_source_once(spark, plan_of):
    columns = [f"c{i}" for i in range(12)]
    df = spark.range(9).selectExpr(
        "int(id % 2) AS ill", *[f"double(id % 4) AS {name}" for name in columns]
    )
    for result_df in (
        profile(df),
        cohort_moments(df, columns, "ill"),
        upper_triangle(df, columns, "zero"),
    ):
        assert plan_of(result_df).count("Arguments: Range") == 1


def test_top_k_per_site_applies_limit_before_single_shuffle(spark, plan_of):
    df = spark.range(99).selectExpr(
        "id % 3 AS site", "id % 20 AS person", "id % 5 AS score"
    )
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|WindowGroupLimit)",
        plan_of(top_k_per_site(df, *df.columns, 2, 5)),
        re.M,
    )
    assert (
        plan_nodes[:2] == ["WindowGroupLimit", "Exchange"]
        and plan_nodes.count("Exchange") == 1
    )


def test_stream_deduplication_uses_no_python_udfs(spark, plan_of):
    assert not re.search(
        "Python|Arrow", plan_of(deduplicate_stream(spark.range(9), "id", []))
    )


@pytest.fixture
def counted(spark):
    """Return an always-true predicate and an accumulator counting the rows it is evaluated on."""
    row_counter = spark.sparkContext.accumulator(0)
    return (
        udf(lambda: row_counter.add(1) is None, "boolean").asNondeterministic()(),
        row_counter,
    )


def test_export_scans_source_three_times(spark, odd_dir, counted, tmp_path):
    (predicate, row_counter), raw_df = counted, load_raw_patients(spark, odd_dir)
    Report.of(raw_df.filter(predicate), HEART).export(str(tmp_path))
    assert row_counter.value == 3 * raw_df.count()


def test_fold_models_share_one_scan_per_iteration(spark, counted):
    (predicate, row_counter), columns = counted, (
        "string(id % 7) AS fold",
        "double(id % 5) AS x",
        "int(id % 3 = 0) AS ill",
    )
    df = spark.range(0, 100, 1, 2).selectExpr(*columns)
    models = fit_fold_models(
        df.filter(predicate), Encoding.fit(df, ["x"], []), "ill", "fold"
    )
    assert row_counter.value == 100 * (
        1 + max(model.iterations for model in models.values())
    )
