"""Tests for operator edge cases that the study's tables do not cover."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortstats.operators import profiling, resampling
from cohortstats.operators.cleaning import CleaningRules, clean
from cohortstats.operators.contingency import category_counts
from cohortstats.operators.correlation import correlations, upper_triangle
from cohortstats.operators.mean_tests import t_tests
from cohortstats.operators.moments import cohort_moments
from cohortstats.operators.neighbours import (
    assign_leaf,
    fit_kd_tree,
    nearest_neighbours,
)
from cohortstats.operators.reshape import create_literal_df
from cohortstats.operators.sampling import stratified_sample
from cohortstats.operators.schemes import compare_schemes
from cohortstats.operators.sketches import find_heavy_hitters
from cohortstats.operators.summary import Summary
from tests.support import assert_same_rows, collect_by_key, values


def test_imputed_mean_rounds_half_up_despite_float_error(spark):
    df = create_literal_df(spark, zip([0.1, 0.7, 0.1, 0.1, None]), "x double")
    assert (
        values(clean(df, CleaningRules(numbers=("x",), mean_filled=("x",))), "x")[-1]
        == 0.3
    )


def test_profile_handles_arbitrary_column_names_and_types(spark):
    df = spark.sql(
        "SELECT 1 AS `a.b`, 'NA' AS `c ``d`, array(1) AS list, 1.5F AS single, double('nan') AS nan"
    )
    profiles = collect_by_key(profiling.profile(df), "column_name")
    assert [row.value_count for row in profiles.values()] == [1, None, None, None, 0]
    assert (
        profiles["c `d"].missing_count,
        profiles["c `d"].missing_pct,
        profiles["a.b"].std_dev,
    ) == (1, 0, None)


def test_top_values_break_ties_by_value_and_skip_missing_columns(spark):
    df = create_literal_df(spark, zip([*"lkjihgfedcba", None]), "letter string")
    assert values(
        profiling.top_values(df, ["absent", "letter"]).orderBy("rank"), "value"
    ) == [None, *"abcdefghi"]
    assert profiling.top_values(df, ["absent"]).isEmpty()


@pytest.mark.parametrize("nulls, expected", [("zero", -0.1661), ("pairwise", 0.9934)])
def test_correlation_null_handling(spark, nulls, expected):
    df = create_literal_df(spark, [(1, 2), (2, 4), (3, 7), (None, 9)], "x int, y int")
    assert correlations(df, [("x", "y")], nulls).first().correlation == pytest.approx(
        expected, abs=5e-5
    )


def test_constant_column_gives_null_statistics_across_partitions(spark):
    df = spark.range(0, 1000, 1, 13).selectExpr(
        "237.3D AS x", "double(id) AS y", "int(id % 3 = 0) AS ill"
    )
    assert t_tests(cohort_moments(df, ["x"], "ill")).first().t_statistic is None
    assert correlations(df, [("x", "y")]).first().correlation is None


def test_stratified_sample_fallback_matches_fast_path(spark):
    df = spark.range(3000).selectExpr("id", "nullif(id % 30, 0) AS stratum")
    fast_path_df, fallback_df = (
        stratified_sample(df, ["stratum"], 7, "id", slack=slack) for slack in (25, 0)
    )
    assert fast_path_df.count() == 30 * 15
    assert_same_rows(fast_path_df, fallback_df)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 50 = 1 THEN NULL WHEN id % 250 = 2 THEN -2 ELSE id END AS x"
    )
    heavy_hitters = dict(
        find_heavy_hitters(df, ["x"]).select("value", "estimated_count").collect()
    )
    assert heavy_hitters == {
        "-1": pytest.approx(2000, abs=400),
        None: pytest.approx(4000, abs=400),
    }


@pytest.mark.parametrize("block_values", [2, resampling.BLOCK_VALUES])
def test_permutation_p_value_matches_exact_enumeration_with_ties(spark, block_values):
    readings = [0.1, 0.2, 0.2, 0.3, 0.4, 0.5, 0.7, 0.7, 0.9, 1.1]
    case_indices = (2, 5, 7, 8)
    df = create_literal_df(
        spark,
        [(x, int(i in case_indices)) for i, x in enumerate(readings)],
        "x double, ill int",
    )
    scaled_readings = np.rint(np.array(readings) * 10)

    def compute_statistic(indices):
        return abs(
            10 * scaled_readings[list(indices)].sum()
            - len(case_indices) * scaled_readings.sum()
        )

    exact_p_value = np.mean(
        [
            compute_statistic(indices) >= compute_statistic(case_indices)
            for indices in itertools.combinations(range(10), len(case_indices))
        ]
    )
    result_df = resampling.permutation_tests(
        df, ["x"], "ill", permutations=9999, block_values=block_values
    )
    assert result_df.first().p_value == pytest.approx(exact_p_value, abs=0.02)


def test_hypergeometric_sampling_scales_to_trillions_of_rows():
    group_sizes = np.array([3 * 10**12, 10**12 - 2, 2])
    sample_size = 10**12
    rng = np.random.default_rng(0)
    samples = np.array(
        [
            resampling.sample_hypergeometric(rng, group_sizes, sample_size)
            for _ in range(2000)
        ]
    )
    assert (samples.sum(axis=1) == sample_size).all() and (samples <= group_sizes).all()
    assert samples[:, 2].mean() == pytest.approx(0.5, abs=0.05)
    assert samples[:, 0].var() == pytest.approx(
        sample_size * 0.75 * 0.25 * 0.75, rel=0.1
    )


def test_bootstrap_with_many_blocks_is_deterministic_and_matches_theoretical_ci_width(
    spark,
):
    df = spark.range(2500).selectExpr(
        "1e9 + hash(id) % 1000 AS x", "int(id % 2) AS ill"
    )
    single_partition_df, multi_partition_df = (
        resampling.bootstrap_correlations(
            df.repartition(num_partitions), ["x"], "ill", block_values=200
        )
        for num_partitions in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df)
    assert single_partition_df.select(F.expr("ci_high - ci_low")).first()[
        0
    ] == pytest.approx(2 * 1.96 / 50, rel=0.2)


@pytest.mark.parametrize(
    "candidates, box_points", [(3000, 40), (3000, 5000), (3, 1), (0, 10)]
)
def test_nearest_neighbours_across_kd_tree_leaves_match_brute_force(
    spark, candidates, box_points
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(candidates + 200, 3)).round(1) * [1, 1, 1e-3]
    points[::3], points[1] = 0, 1e6
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    queries_df = create_literal_df(
        spark, rows[:200], "seeker int, x double, y double, z double"
    )
    candidates_df = create_literal_df(
        spark, rows[200:], "other int, x double, y double, z double"
    )
    result = nearest_neighbours(
        queries_df, candidates_df, ["x", "y", "z"], "other", 5, box_points
    ).toPandas()

    expected = np.sort(np.linalg.norm(points[:200, None] - points[200:], axis=2))[
        :, :5
    ].ravel()
    assert list(result.sort_values(["seeker", "rank"]).distance) == pytest.approx(
        list(expected)
    )
    assert np.allclose(
        result.distance,
        np.linalg.norm(points[result.seeker] - points[result.other], axis=1),
    )
    assert not result.duplicated(["seeker", "other"]).any()


def test_kd_tree_splits_oversized_leaves_when_sample_is_too_small(spark):
    points_df = spark.range(0, 4000, 1, 2).selectExpr(
        "exp(id % 41 / 4) AS x", "double(id DIV 41) AS y"
    )
    leaf_sizes = values(
        points_df.groupBy(
            assign_leaf(fit_kd_tree(points_df, "xy", 12, sample_points=2000), "xy")
        ).count(),
        "count",
    )
    assert sum(leaf_sizes) == 4000 and max(leaf_sizes) <= 12


def test_scheme_comparison_is_independent_of_batch_size(spark, odd_dir):
    df = spark.range(90).selectExpr(
        "double(id) AS age", "IF(id % 4 = 0, 'Male', '') AS sex", "int(id % 2) AS ill"
    )
    rules_df = spark.read.parquet(f"{odd_dir}/score_rules.parquet")
    assert_same_rows(
        *(
            compare_schemes(df, rules_df, ["age", "sex"], "ill", batch_size)
            for batch_size in (1, 100)
        )
    )


@pytest.mark.parametrize("rows", [0, 1, 300])
def test_single_scan_summary_matches_individual_operators(spark, rows):
    measures = {
        "offset": "1e6 + id % 7",
        "gappy": "IF(id % 4 = 0, NULL, id)",
        "constant": "0.1",
        "absent": "NULL",
    }
    numeric_exprs = [f"double({expr}) AS {name}" for name, expr in measures.items()]
    df = spark.range(rows).selectExpr(
        "nullif(id % 4, 3) AS kind", "int(id % 3 = 0) AS ill", *numeric_exprs
    )
    summary = Summary.of(df, ["kind"], ["kind"], "ill", list(measures))

    assert_same_rows(summary.category_counts(), category_counts(df, ["kind"], "ill"))
    moments_dfs = summary.cohort_moments(), cohort_moments(df, list(measures), "ill")
    assert_same_rows(
        *(
            moments_df.selectExpr(
                "variable", "inline(array(healthy, diseased, moments))"
            )
            for moments_df in moments_dfs
        )
    )
    assert_same_rows(
        summary.upper_triangle(), upper_triangle(df, [*measures, "ill"], "zero")
    )
