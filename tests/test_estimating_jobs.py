"""Validate approximate, sampling and iterative jobs against brute-force results or their estimating equations."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cohortstats.heart import HEART
from cohortstats.plans.catalog import jobs, load_sql
from cohortstats.session import settings
from tests.support import assert_same_rows, read_csv_folder, run_sql, run_reference_sql

MEASURED_COLUMNS = HEART.measured


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run(spark, name: str, *args: object) -> pd.DataFrame:
    return jobs()[name](spark, *map(str, args)).toPandas()


def test_site_quantiles_are_within_rank_error_bound(spark, data_dir):
    result = jobs()["approx_site_quantiles"](spark, data_dir).collect()
    sql = f"""SELECT dataset, variable, list(value ORDER BY value) AS v
        FROM ({load_sql('observed_readings')}) GROUP BY ALL"""
    groups = {
        (row["dataset"], row["variable"]): np.array(row["v"])
        for row in run_sql(sql, data_dir).to_pylist()
    }

    assert len(result) == len(groups)
    for row in result:
        readings = groups[row.dataset, row.variable]
        assert row.n == len(readings) and list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), row[3:]):
            ranks = np.flatnonzero(readings == estimate) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.01 * row.n + 1


def test_distinct_patients_are_estimated_at_every_grouping_level(spark, data_dir):
    exact_rows = run_sql(
        """SELECT ['site_month', 'site', 'month', 'all'][grouping(site, month) + 1] AS level, site, month,
            count(*) AS deliveries, count(DISTINCT id) AS patients
        FROM (SELECT *, trim(dataset, ' ') AS site, date_trunc('month', exam_time AT TIME ZONE 'UTC')::DATE AS month
              FROM exam_feed WHERE id IS NOT NULL AND exam_time IS NOT NULL)
        GROUP BY CUBE (site, month)""",
        data_dir,
    ).to_pylist()
    result = {
        row[:3]: row
        for row in jobs()["approx_distinct_patients"](spark, data_dir).collect()
    }

    assert len(result) == len(exact_rows)
    for expected in exact_rows:
        row = result[expected["level"], expected["site"], expected["month"]]
        assert row.delivery_count == expected["deliveries"]
        assert (
            abs(row.patient_estimate - expected["patients"])
            <= 0.05 * expected["patients"] + 1
        )


def test_approx_top_values_finds_all_heavy_hitters(spark, data_dir):
    exact_rows = run_sql(
        f"""SELECT name, value, count(*) AS rows, (SELECT count(*) FROM exam_feed) AS total
        FROM (SELECT COLUMNS(*)::TEXT FROM exam_feed)
        UNPIVOT INCLUDE NULLS (value FOR name IN (id, {load_sql('study_fields')})) GROUP BY name, value""",
        data_dir,
    ).to_pylist()
    result = {
        row[:2]: row.estimated_count
        for row in jobs()["approx_top_values"](spark, data_dir).collect()
    }

    for expected in exact_rows:
        estimate = result.pop((expected["name"], expected["value"]), None)
        frequency = expected["rows"] / expected["total"]
        if estimate is None:
            assert frequency < 0.01
        else:
            assert (
                frequency >= 0.005
                and abs(estimate - expected["rows"]) <= 0.002 * expected["total"] + 1
            )
    assert not result


def test_stratified_sample_draws_five_percent_per_stratum(spark, data_dir, tmp_path):
    sample_df = jobs()["stratified_sample"](spark, data_dir, str(tmp_path / "sample"))
    scored_df = jobs()["stratify_patients"](spark, data_dir)
    strata_df = sample_df.groupBy("dataset", "risk_level").agg(
        count("*").alias("drawn"), F.sum("weight").alias("weight")
    )
    sql = f"""SELECT dataset, risk_level, (count(*) + 19) // 20 AS drawn, count(*)::DOUBLE AS weight
        FROM ({load_sql('stratify_patients')}) GROUP BY ALL"""
    assert_same_rows(strata_df, run_sql(sql, data_dir))
    assert (
        sample_df.drop("weight")
        .exceptAll(scored_df.select(*sample_df.columns[:-1]))
        .isEmpty()
    )

    written = read_csv_folder(tmp_path / "sample")
    assert (
        list(written.columns) == [*scored_df.columns, "weight"]
        and len(written) == sample_df.count()
    )
    error = (
        written.weight @ written.has_heart_disease
        - scored_df.where("has_heart_disease = 1").count()
    )
    assert abs(error) <= 2.5 * np.linalg.norm(written.weight)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.files.maxPartitionBytes": "20k",
        },
    ):
        assert_same_rows(jobs()["stratified_sample"](spark, data_dir), sample_df)


def test_bootstrap_intervals_match_numpy_resampling(spark, data_dir):
    result = run(spark, "bootstrap_correlation_intervals", data_dir).set_index(
        "variable"
    )
    data = (
        run_reference_sql("stratify_patients", data_dir)[
            [*MEASURED_COLUMNS, HEART.outcome]
        ]
        .fillna(0)
        .to_numpy()
    )
    rng = np.random.default_rng(0)
    replicates = [
        np.corrcoef(rng.choice(data, len(data)).T)[-1, :-1] for _ in range(2000)
    ]
    low, high = np.percentile(replicates, [2.5, 97.5], axis=0)

    assert np.allclose(
        result.correlation[MEASURED_COLUMNS], np.corrcoef(data.T)[-1, :-1].round(4)
    )
    assert (result.resample_count == 200).all()
    assert (np.abs(result.ci_low[MEASURED_COLUMNS] - low) < (high - low) / 4).all()
    assert (np.abs(result.ci_high[MEASURED_COLUMNS] - high) < (high - low) / 4).all()


def test_permutation_tests_match_numpy_permutations(spark, data_dir):
    result = run(spark, "permutation_tests", data_dir).set_index("variable")
    rng = np.random.default_rng(0)
    for variable, rows in run_reference_sql("observed_readings", data_dir).groupby(
        "variable"
    ):
        readings, has_disease = (
            rows.value.to_numpy(),
            rows.has_heart_disease.to_numpy() == 1,
        )
        contrast = np.where(
            has_disease, 1 / has_disease.sum(), -1 / (~has_disease).sum()
        )
        null_distribution = np.array(
            [rng.permutation(readings) @ contrast for _ in range(4000)]
        )
        p_value = (np.abs(null_distribution) >= abs(readings @ contrast) - 1e-9).mean()

        assert result.n[variable] == len(rows)
        assert result.mean_difference[variable] == pytest.approx(
            readings @ contrast, abs=5e-5
        )
        assert abs(result.p_value[variable] - p_value) <= 0.003 + 5 * np.sqrt(
            p_value * (1 - p_value) / 999
        )


def test_adjusted_odds_maximise_the_likelihood(spark, data_dir, tmp_path):
    result = run(spark, "logistic_adjusted_odds", data_dir, tmp_path)
    rows = run_reference_sql("stratify_patients", data_dir).dropna(subset="num")
    factors = [
        rows.age >= 55,
        rows.sex == "Male",
        rows.cp == "asymptomatic",
        rows.trestbps >= 140,
        rows.chol >= 240,
    ]
    design = np.column_stack(
        [
            np.ones(len(rows)),
            *factors,
            rows.fbs.eq(True),
            rows.exang.eq(True),
            rows.oldpeak >= 2,
        ]
    )
    risk = 1 / (1 + np.exp(-design @ np.log(result.odds_ratio)))

    assert list(result.term) == [
        "intercept",
        "age",
        "sex",
        "cp",
        "trestbps",
        "chol",
        "fbs",
        "exang",
        "oldpeak",
    ]
    assert (
        np.allclose(design.T @ (rows.has_heart_disease - risk), 0, atol=1e-7)
        and (result.n == len(rows)).all()
    )
    assert np.allclose(
        result.std_error**2,
        np.diag(np.linalg.inv((design.T * risk * (1 - risk)) @ design)),
    )
    assert np.allclose(
        result.ci_high / result.odds_ratio, np.exp(1.96 * result.std_error)
    )
    assert np.allclose(result.ci_high * result.ci_low, result.odds_ratio**2)
    assert json.loads((tmp_path / "fit.json").read_text())["converged"]


def test_em_moments_maximise_the_observed_data_likelihood(spark, data_dir, tmp_path):
    result = run(spark, "em_measurement_moments", data_dir, tmp_path)
    data = (
        run_reference_sql("observed_patients", data_dir)[MEASURED_COLUMNS]
        .dropna(how="all")
        .to_numpy()
    )
    mean = result.mean_a.to_numpy()[::5]
    covariance = result.covariance.to_numpy().reshape(5, 5)
    mean_gradient = np.zeros(5)
    covariance_gradient = np.zeros((5, 5))
    for row in data:
        observed = np.flatnonzero(~np.isnan(row))
        precision = np.linalg.inv(covariance[np.ix_(observed, observed)])
        row_gradient = precision @ (row - mean)[observed]
        mean_gradient[observed] += row_gradient
        covariance_gradient[np.ix_(observed, observed)] += (
            np.outer(row_gradient, row_gradient) - precision
        )

    observed_mask = 1 - np.isnan(data)
    assert (result.pair_count == (observed_mask.T @ observed_mask).ravel()).all() and (
        covariance == covariance.T
    ).all()
    assert np.allclose(mean_gradient, 0, atol=1e-6) and np.allclose(
        covariance_gradient, 0, atol=1e-6
    )
    assert json.loads((tmp_path / "fit.json").read_text())["converged"]


def test_pooled_rates_match_bisection_solution(spark, data_dir):
    result = run(spark, "pooled_site_rates", data_dir)
    cases = result.disease_count + 0.5
    non_cases = result.total_count - result.disease_count + 0.5
    effect = np.log(cases / non_cases)
    variance = 1 / cases + 1 / non_cases
    low, high = 0.0, 100.0
    for _ in range(100):
        tau2 = (low + high) / 2
        mean = np.average(effect, weights=1 / (variance + tau2))
        low, high = (
            (tau2, high)
            if ((effect - mean) ** 2 / (variance + tau2)).sum() > len(result) - 1
            else (low, tau2)
        )

    assert sorted(result.total_count) == sorted(
        run_reference_sql("site_standardized_rates", data_dir).total_count
    )
    assert np.allclose(result.tau2, tau2, rtol=1e-9, atol=1e-12)
    assert np.allclose(
        result.shrunk_rate,
        1 / (1 + np.exp(-mean - tau2 / (variance + tau2) * (effect - mean))),
    )


def test_multiple_imputation_estimates_are_close_to_observed_differences(
    spark, sample_dir
):
    result = run(spark, "multiple_imputation_tests", sample_dir).set_index("variable")
    means = (
        run_reference_sql("observed_patients", sample_dir)
        .dropna(subset="num")
        .groupby(HEART.outcome)[MEASURED_COLUMNS]
        .mean()
    )

    assert set(result.index) == set(HEART.fields) - {"dataset", "num"}
    assert (
        result.p_value.between(0, 1).all()
        and result.missing_information.between(0, 1).all()
    )
    assert (
        np.abs(result.estimate[MEASURED_COLUMNS] - means.diff().iloc[1])
        < 2 * result.std_error[MEASURED_COLUMNS]
    ).all()
    assert result.missing_information["thal"] > result.missing_information["age"]


def test_propensity_pairs_are_balanced_and_disjoint(spark, sample_dir, tmp_path):
    result = run(
        spark, "propensity_matched_effect", sample_dir, tmp_path / "pairs"
    ).set_index("variable")
    pairs = pd.json_normalize(pd.read_parquet(tmp_path / "pairs").to_dict("records"))
    effect = result.loc[HEART.outcome]

    assert (pairs["case.fbs"] == 1).all() and (pairs["control.fbs"] == 0).all()
    assert pd.concat(
        [pairs["case.id"], pairs["control.id"]]
    ).is_unique and effect.pair_count == len(pairs)
    difference = (
        pairs["case.has_heart_disease"] - pairs["control.has_heart_disease"]
    ).mean()
    assert (
        effect.risk_difference == pytest.approx(difference)
        and effect.ci_low < difference < effect.ci_high
    )
    assert result.balanced[["age", "trestbps", "chol", "sex = Male"]].all()


@pytest.mark.exhaustive
@pytest.mark.parametrize("tables", ["flat_dir", "empty_dir"])
def test_jobs_terminate_and_return_null_for_undefined_estimates(
    spark, tables, request, tmp_path
):
    input_dir = request.getfixturevalue(tables)
    assert run(spark, "permutation_tests", input_dir).p_value.isna().sum() == 5
    assert (
        run(spark, "bootstrap_correlation_intervals", input_dir)[
            ["correlation", "ci_low"]
        ]
        .isna()
        .all(axis=None)
    )
    assert run(spark, "multiple_imputation_tests", input_dir).significant.eq("No").all()
    assert run(spark, "pooled_site_rates", input_dir).tau2.eq(0).all()
    assert run(spark, "propensity_matched_effect", input_dir).pair_count.max() == 0
    assert "all" in set(run(spark, "approx_distinct_patients", input_dir).level)
    for name, expected_count in (
        ("logistic_adjusted_odds", 9),
        ("em_measurement_moments", 25),
    ):
        assert len(run(spark, name, input_dir, tmp_path)) == expected_count
        assert not json.loads((tmp_path / "fit.json").read_text())["converged"]
    for name in ("approx_site_quantiles", "approx_top_values", "stratified_sample"):
        assert run(spark, name, input_dir).empty == (tables == "empty_dir")
