"""Tests for the ML jobs, evaluated on holdout data and against brute-force references."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql.functions import explode, expr, lit

from cohortstats.heart import HEART
from cohortstats.models.attribution import Forest
from cohortstats.models.predictors import LinearModel
from cohortstats.plans.catalog import load_sql
from cohortstats.plans.inputs import observed_patients, load_raw_patients
from cohortstats.plans.learning import jobs
from tests.support import assert_same_rows, read_csv_folder, run_sql, run_reference_sql

MEASURED_COLUMNS = HEART.measured
PROBABILITY_COLUMNS = ["p_none", "p_mild", "p_moderate", "p_severe"]


def auc(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def standardise(pdf: pd.DataFrame) -> np.ndarray:
    values = pdf[MEASURED_COLUMNS]
    return ((values - values.mean()) / values.std()).to_numpy()


def split_records(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split labelled records into training and holdout sets, with risk factors encoded as one string column."""
    records = run_sql(
        f"""SELECT *, coalesce(id % 5 = 0, false) AS held_out, [x IS TRUE FOR x IN [age >= 55, sex = 'Male',
            cp = 'asymptomatic', trestbps >= 140, chol >= 240, fbs, exang, oldpeak >= 2]]::TEXT AS factors
        FROM ({load_sql('stratify_patients')}) WHERE num IS NOT NULL""",
        data_dir,
    ).to_pandas()
    return records[~records.held_out], records[records.held_out]


def test_disease_classifier_outperforms_risk_score_on_holdout(
    spark, sample_dir, tmp_path
):
    result = jobs.disease_classifier(spark, sample_dir, str(tmp_path)).toPandas()
    training, holdout = split_records(sample_dir)
    evaluated = result[result.held_out & result.num.notna()]
    rates = holdout.factors.map(training.groupby("factors").has_heart_disease.mean())
    baseline_brier = (
        (rates.fillna(training.has_heart_disease.mean()) - holdout.has_heart_disease)
        ** 2
    ).mean()

    assert len(result) == len(run_reference_sql("clean_patients", sample_dir)) and len(
        evaluated
    ) == len(holdout)
    assert result.probability.between(0, 1).all()
    assert auc(evaluated.probability, evaluated.num > 0) > auc(
        evaluated.risk_score, evaluated.num > 0
    )
    assert ((evaluated.probability - (evaluated.num > 0)) ** 2).mean() < baseline_brier
    metrics = read_csv_folder(tmp_path / "quality").set_index("predictor")
    assert metrics.auc.to_dict() == pytest.approx(
        {name: auc(evaluated[name], evaluated.num > 0) for name in metrics.index}
    )
    saved_model = json.loads((tmp_path / "model.json").read_text())
    assert (
        saved_model["fill_values"]
        == run_reference_sql("imputation_means", sample_dir)
        .set_index("variable")
        .fill_value.to_dict()
    )
    assert saved_model["converged"] and saved_model["iterations"] > 1


def test_rare_category_associated_with_disease_increases_probability(
    spark, sample_dir, tmp_path
):
    # The smallest sample has only a dozen records in this category; sf0.01 has 178 out of 50,000.
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    jobs.disease_classifier(spark, data_dir, str(tmp_path))
    saved_model = json.loads((tmp_path / "model.json").read_text())
    patients_df = HEART.score(
        load_raw_patients(spark, sample_dir), saved_model["fill_values"]
    )
    counterfactual_df = patients_df.withColumn(
        "thal", explode(lit(["mixed defect", "never seen"]))
    )
    scored_df = LinearModel.from_json(saved_model).with_probabilities(
        counterfactual_df, ["healthy", "ill"]
    )
    mean_probabilities = dict(scored_df.groupBy("thal").avg("ill").collect())
    assert mean_probabilities["mixed defect"] > mean_probabilities["never seen"] + 0.05


def test_holdout_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    patients_df = spark.read.parquet(f"{odd_dir}/patients.parquet")
    flipped_df = patients_df.withColumn(
        "num", expr("IF(id % 5 = 0, IF(num > 0, 0, 3), num)")
    )
    flipped_df.write.parquet(str(tmp_path / "patients.parquet"))

    original, flipped = (
        jobs.disease_classifier(spark, data_dir).toPandas()
        for data_dir in (odd_dir, str(tmp_path))
    )
    assert original.probability.between(0, 1).all()
    assert sorted(original.probability) == pytest.approx(
        sorted(flipped.probability), abs=1e-9
    )


def test_severity_classifier_outperforms_class_frequencies_by_risk_score(
    spark, sample_dir, tmp_path
):
    result = jobs.severity_classifier(spark, sample_dir, str(tmp_path)).toPandas()
    training, holdout = (
        split[split.num.isin(range(5))] for split in split_records(sample_dir)
    )
    counts = (
        pd.crosstab(training.risk_score, training.severity).reindex(
            range(10), fill_value=0
        )
        + 1
    )
    class_frequencies = counts.div(counts.sum(axis=1), axis=0)
    baseline_probs = [
        class_frequencies.loc[row.risk_score, row.severity]
        for row in holdout.itertuples()
    ]
    evaluated = result[result.held_out & result.label.notna()]
    model_probs = [
        getattr(row, f"p_{row.label.lower()}") for row in evaluated.itertuples()
    ]

    assert np.allclose(result[PROBABILITY_COLUMNS].sum(axis=1), 1) and (
        result[PROBABILITY_COLUMNS] >= 0
    ).all(axis=None)
    assert (
        len(model_probs) == len(baseline_probs)
        and np.log(model_probs).mean() > np.log(baseline_probs).mean()
    )
    assert read_csv_folder(tmp_path / "confusion")["count"].sum() == len(evaluated)
    assert json.loads((tmp_path / "model.json").read_text())["converged"]


def test_model_generalises_to_every_large_region(spark, sample_dir, tmp_path):
    result = jobs.region_cross_validation(spark, sample_dir, str(tmp_path)).toPandas()
    reported_auc = (
        read_csv_folder(tmp_path / "quality")
        .set_index(["health_region", "predictor"])
        .auc
    )

    assert (
        len(result) == sum(map(len, split_records(sample_dir)))
        and result.probability.between(0, 1).all()
    )
    fits = json.loads((tmp_path / "fits.json").read_text())
    for region, group in result.groupby("health_region"):
        assert fits[region]["converged"]
        is_positive = group.has_heart_disease == 1
        assert reported_auc[region, "probability"] == pytest.approx(
            auc(group.probability, is_positive)
        )
        assert min(is_positive.sum(), (~is_positive).sum()) < 100 or auc(
            group.probability, is_positive
        ) > auc(group.risk_score, is_positive)


def test_heart_rate_imputation_outperforms_age_group_mean(spark, sample_dir, tmp_path):
    result = jobs.learned_imputation(spark, sample_dir, str(tmp_path)).toPandas()
    observed = run_reference_sql("observed_patients", sample_dir).dropna(
        subset="thalch"
    )
    is_holdout = observed.id % 5 == 0
    age_group_means = observed[is_holdout].age_group.map(
        observed[~is_holdout].groupby("age_group").thalch.mean()
    )
    mse = (
        (result.thalch_predicted - result.thalch_observed)[result.held_out] ** 2
    ).mean()

    assert np.isfinite(result.thalch_predicted).all()
    assert result.thalch_filled.equals(
        result.thalch_observed.fillna(result.thalch_predicted)
    )
    assert mse < ((age_group_means - observed[is_holdout].thalch) ** 2).mean()
    reported_mse = (
        read_csv_folder(tmp_path / "quality").set_index("predictor").mean_squared_error
    )
    assert (
        reported_mse["model"] == pytest.approx(mse)
        and reported_mse["model"] < reported_mse["mean_fill"]
    )


def test_attributions_sum_to_prediction_that_outperforms_risk_score(
    spark, sample_dir, tmp_path
):
    result = jobs.disease_attribution(spark, sample_dir, str(tmp_path)).toPandas()
    effects = result.filter(like="_effect").rename(
        columns=lambda name: name.removesuffix("_effect")
    )
    evaluated, (_, holdout) = result[
        result.held_out & result.num.notna()
    ], split_records(sample_dir)

    model_path = str(tmp_path / "model")
    examples_df = Forest.load(spark, model_path).encoding.examples(
        observed_patients(spark, sample_dir), HEART.outcome
    )
    predictions = (
        RandomForestRegressionModel.load(f"{model_path}/forest")
        .transform(examples_df)
        .select("prediction")
        .toPandas()
    )
    assert np.allclose(
        np.sort(result.baseline + effects.sum(axis=1)), np.sort(predictions.prediction)
    )
    assert (effects.abs().idxmax(axis=1) == result.main_field).all()
    assert auc(evaluated.probability, evaluated.num > 0) > auc(
        holdout.risk_score, holdout.num > 0
    )
    importance = (
        read_csv_folder(tmp_path / "importance")
        .sort_values("rank")
        .set_index("field_name")
    )
    assert importance.mean_abs_effect.to_dict() == pytest.approx(
        effects.abs().mean().to_dict()
    )
    assert (
        importance.mean_abs_effect.is_monotonic_decreasing
        and importance.share.sum() == pytest.approx(1)
    )
    for options in ({"model": model_path}, {}):
        ranked = (
            jobs.disease_field_importance(spark, sample_dir, **options)
            .toPandas()
            .set_index("field_name")
        )
        assert ranked.mean_abs_effect.to_dict() == pytest.approx(
            effects.abs().mean().to_dict()
        )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_principal_components_are_correlation_matrix_eigenvectors(
    spark, tables, request, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    result = jobs.principal_components(
        spark, data_dir, str(tmp_path / "scores")
    ).toPandas()
    records = run_reference_sql("clean_patients", data_dir)[MEASURED_COLUMNS].dropna()
    loadings = result.pivot(index="component", columns="variable", values="loading")[
        MEASURED_COLUMNS
    ].to_numpy()
    eigenvalues = result.groupby("component").eigenvalue.first().to_numpy()

    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(records.corr())[::-1])
    assert np.allclose(
        loadings @ records.corr().to_numpy(), loadings * eigenvalues[:, None], atol=1e-3
    )
    assert (loadings.max(axis=1) == np.abs(loadings).max(axis=1)).all()
    scores = pd.read_parquet(tmp_path / "scores")
    assert len(scores) == len(records) and np.allclose(
        scores[["pc1", "pc2"]].cov(), np.diag(eigenvalues[:2])
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_clusters_converge_with_inertia_at_most_quadrant_baseline(
    spark, tables, request
):
    data_dir = request.getfixturevalue(tables)
    clusters_df = jobs.patient_clusters(spark, data_dir)
    result = clusters_df.toPandas()
    points = pd.DataFrame(standardise(result))
    centroids = points.groupby(result.cluster).mean().to_numpy()
    nearest_centroid = np.linalg.norm(
        points.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)

    def compute_inertia(groups: object) -> float:
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    assert len(result) == len(
        run_reference_sql("clean_patients", data_dir).dropna(subset=MEASURED_COLUMNS)
    )
    assert (
        set(result.cluster) == {0, 1, 2, 3}
        and (nearest_centroid == result.cluster).mean() >= 0.99
    )
    assert compute_inertia(result.cluster) <= compute_inertia(
        [points[0] > 0, points[4] > 0]
    )
    assert_same_rows(jobs.patient_clusters(spark, data_dir), clusters_df)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_similar_patients_are_exact_nearest_neighbours(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    result = (
        jobs.similar_patients(spark, data_dir).toPandas().sort_values(["id", "rank"])
    )
    fill_values = (
        run_reference_sql("imputation_means", data_dir).set_index("variable").fill_value
    )
    sql = f"WITH raw AS ({load_sql('deduplicate_patients')}) FROM ({load_sql('observed_values')}) ORDER BY id"
    patients = (
        run_sql(sql, data_dir)
        .to_pandas()
        .fillna(fill_values)
        .dropna(subset=MEASURED_COLUMNS)
        .set_index("id")
    )
    points = pd.DataFrame(standardise(patients), patients.index)
    is_query = patients.num.isna()
    distances = np.linalg.norm(
        points[is_query].to_numpy()[:, None] - points[~is_query].to_numpy(), axis=2
    )

    assert list(result.id) == list(patients.index[is_query].repeat(5))
    assert not result.duplicated(["id", "neighbour_id"]).any()
    assert np.allclose(result.distance, np.sort(distances)[:, :5].ravel())
    differences = (
        points.loc[result.id].to_numpy() - points.loc[result.neighbour_id].to_numpy()
    )
    assert np.allclose(result.distance, np.linalg.norm(differences, axis=1))
    assert list(result.neighbour_num) == list(patients.num[result.neighbour_id])


@pytest.mark.exhaustive
def test_jobs_terminate_on_degenerate_input(spark, flat_dir):
    row_count = len(run_reference_sql("clean_patients", flat_dir))
    assert (
        jobs.disease_classifier(spark, flat_dir)
        .where("probability > 0 AND probability < 0.1")
        .count()
        == row_count
    )
    assert (
        jobs.severity_classifier(spark, flat_dir)
        .where("p_none > 0.7 AND p_severe > 0")
        .count()
        == row_count
    )
    assert (
        jobs.region_cross_validation(spark, flat_dir)
        .where("probability IS NULL")
        .count()
        == row_count
    )
    assert (
        jobs.learned_imputation(spark, flat_dir).where("thalch_predicted = 141").count()
        == row_count
    )
    assert jobs.patient_clusters(spark, flat_dir).count() == 0
    assert jobs.principal_components(spark, flat_dir).count() == 0
    assert jobs.similar_patients(spark, flat_dir).count() == 0
    assert (
        jobs.disease_field_importance(spark, flat_dir)
        .where("mean_abs_effect = 0")
        .count()
        == 13
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "job",
    [
        jobs.disease_classifier,
        jobs.region_cross_validation,
        jobs.learned_imputation,
        jobs.disease_attribution,
    ],
)
def test_empty_input_returns_no_rows(spark, job, empty_dir):
    assert job(spark, empty_dir).count() == 0
