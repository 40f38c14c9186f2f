"""Tests for the models on synthetic data with known ground truth."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql.functions import col, desc, expr

from cohortstats.models import propensity
from cohortstats.models.attribution import Forest
from cohortstats.models.clustering import fit_centres, with_nearest_centre
from cohortstats.models.encoding import Encoding
from cohortstats.models.logistic import fit_logistic
from cohortstats.models.multiple_imputation import (
    Imputer,
    pool_chi_square_tests,
    pool_t_tests,
)
from cohortstats.models.newton import Objective, minimise
from cohortstats.models.predictors import (
    fit_fold_models,
    fit_classifier,
    predict_out_of_fold,
)
from cohortstats.models.random_effects import paule_mandel
from cohortstats.operators.reshape import create_literal_df
from tests.support import assert_same_rows


def test_forest_effects_match_shapley_values_of_mllib_prediction(spark, tmp_path):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"id": range(600), "a": rng.normal(size=600), "b": rng.normal(size=600)}
    )
    pdf["kind"] = rng.choice(list("xyz"), 600)
    pdf["ill"] = ((pdf.a * pdf.b > 0) ^ (pdf.kind == "x")).astype(int)
    df = spark.createDataFrame(pdf)
    encoding = Encoding.fit(df, ["a", "b"], ["kind"], {"a": [0]})
    attributions = (
        Forest.train(df, encoding, "ill", str(tmp_path), trees=3)
        .explain(df, ["id"])
        .toPandas()
    )

    model = RandomForestRegressionModel.load(str(tmp_path / "forest"))
    predictions = (
        model.transform(encoding.examples(df, "ill", keep=["id"]))
        .orderBy("id")
        .collect()
    )
    assert list(attributions.probability) == pytest.approx(
        [row.prediction for row in predictions]
    )

    nodes = {
        (tree_id, node["id"]): node
        for tree_id, node in pd.read_parquet(tmp_path / "forest" / "data").to_numpy()
    }
    feature_fields = [feature.field for feature in encoding.features()]

    def compute_expected_value(features, known_fields, tree_id, node_id=0):
        node = nodes[tree_id, node_id]
        if node["leftChild"] < 0:
            return node["prediction"]
        children = (node["leftChild"], node["rightChild"])
        split = node["split"]
        weights = [nodes[tree_id, child]["impurityStats"][0] for child in children]
        if feature_fields[split["featureIndex"]] in known_fields:
            weights = (
                [1, 0]
                if features[split["featureIndex"]]
                <= split["leftCategoriesOrThreshold"][0]
                else [0, 1]
            )
        return np.average(
            [
                compute_expected_value(features, known_fields, tree_id, child)
                for child in children
            ],
            weights=weights,
        )

    for row, field in itertools.product(predictions[:4], encoding.fields):
        marginal_contributions = [
            compute_expected_value(
                row.features, order[: order.index(field) + 1], tree_id
            )
            - compute_expected_value(row.features, order[: order.index(field)], tree_id)
            for order in itertools.permutations(encoding.fields)
            for tree_id in range(3)
        ]
        assert attributions[f"{field}_effect"][row.id] == pytest.approx(
            np.mean(marginal_contributions)
        )


def test_imputation_preserves_observed_values_and_recovers_distribution(spark):
    rng, num_rows = np.random.default_rng(0), 8000
    has_disease = rng.random(num_rows) < 0.3
    a = rng.normal(50 + 10 * has_disease, 5)
    category = np.where(rng.random(num_rows) < 0.2 + 0.5 * has_disease, "x", "y")
    ground_truth = pd.DataFrame(
        {
            "row": range(num_rows),
            "ill": has_disease.astype(int),
            "a": a,
            "b": rng.normal(2 * a, 10),
            "kind": category,
        }
    )
    # Missingness in b depends on a, which biases the observed values of b.
    incomplete_df = spark.createDataFrame(ground_truth).selectExpr(
        "row",
        "IF(row % 10 = 0, NULL, int(ill)) AS ill",
        "a",
        "IF(a > 52 AND row % 3 > 0, NULL, b) AS b",
        "IF(row % 2 = 1, NULL, kind) AS kind",
    )
    imputer = Imputer.fit(incomplete_df, "ill", ["a", "b"], ["kind"], "row")
    imputed, numeric_only, categorical_only = (
        imputer.complete(incomplete_df, fields)
        .toPandas()
        .sort_values(["row", "completion"], ignore_index=True)
        for fields in (None, ["a", "b"], ["kind"])
    )
    observed = incomplete_df.toPandas().set_index("row")
    assert numeric_only.equals(
        imputed.drop(columns="kind")
    ) and categorical_only.equals(imputed.drop(columns=["a", "b"]))

    assert len(imputed) == 5 * num_rows and imputed.notna().all(axis=None)
    for _, imputation in imputed.set_index("row").groupby("completion"):
        assert ((imputation[observed.columns] == observed) | observed.isna()).all(
            axis=None
        )
    assert abs(
        observed.b.mean() - ground_truth.b.mean()
    ) > 4 and imputed.b.mean() == pytest.approx(ground_truth.b.mean(), abs=0.5)
    assert imputed.b.std() == pytest.approx(ground_truth.b.std(), rel=0.03)
    assert np.allclose(
        imputed[["ill", "a", "b"]].corr(),
        ground_truth[["ill", "a", "b"]].corr(),
        atol=0.02,
    )
    assert np.allclose(
        *(
            pd.crosstab(pdf.kind, pdf.ill, normalize=True)
            for pdf in (imputed, ground_truth)
        ),
        atol=0.015,
    )


def test_pooling_rules_match_hand_calculation(spark):
    estimates = [("x", difference, 1.0, 99) for difference in (1.0, 2.0, 3.0)]
    pooled = pool_t_tests(
        create_literal_df(
            spark,
            estimates,
            "variable string, mean_difference double, std_error double, degrees_of_freedom long",
        )
    ).first()
    assert (
        pooled.estimate,
        pooled.std_error**2,
        pooled.missing_information,
    ) == pytest.approx((2, 7 / 3, 4 / 7))
    assert 1 / pooled.denominator_dof == pytest.approx(
        1 / 6.125 + 1 / (100 / 102 * 99 * 3 / 7)
    )

    identical_results = [("x", 0.1, 6.0, 2)] * 3
    schema = "variable string, cramers_v double, chi2_statistic double, degrees_of_freedom long"
    assert pool_chi_square_tests(
        create_literal_df(spark, identical_results, schema)
    ).first().p_value == pytest.approx(math.exp(-3))


def test_propensity_matching_removes_confounding(spark):
    rng, num_rows = np.random.default_rng(0), 20_000
    frailty = rng.random(num_rows)
    exposed = rng.random(num_rows) < 0.1 + 0.6 * frailty
    outcome = rng.random(num_rows) < 0.1 + 0.6 * frailty + 0.1 * exposed
    pdf = pd.DataFrame(
        {
            "id": range(num_rows),
            "frailty": frailty,
            "exposed": exposed * 1,
            "ill": outcome * 1,
        }
    )
    patients_df = spark.createDataFrame(pdf)
    pairs_df = propensity.match_on_propensity(
        patients_df, Encoding.fit(patients_df, ["frailty"], []), "exposed", "id"
    )
    effect = propensity.estimate_paired_effect(pairs_df, "ill").first()

    assert (
        effect.ci_low
        < 0.1
        < effect.ci_high
        < outcome[exposed].mean() - outcome[~exposed].mean()
    )


def test_out_of_fold_predictions_use_only_other_folds(spark):
    # The two folds have opposite labels, so a model trained on one misclassifies every row of the other.
    columns = (
        "string(id % 2) AS fold",
        "double(id < 200) AS x",
        "int(id < 200 = (id % 2 = 0)) AS ill",
    )
    df = spark.range(400).selectExpr(*columns)
    scored_df = predict_out_of_fold(
        df, fit_fold_models(df, Encoding.fit(df, ["x"], []), "ill", "fold"), "fold"
    )
    assert scored_df.where("abs(probability - ill) > 0.5").count() == 400


def test_fits_one_model_per_fold_with_many_folds(spark):
    columns = "string(id % 110) AS fold", "double(id % 7) AS x", "int(id < 99) AS ill"
    df = spark.range(0, 440, 1, 2).selectExpr(*columns)
    models = fit_fold_models(
        df, Encoding.fit(df, ["x"], []), "ill", "fold", together=60
    )
    assert len(models) == 110 and all(model.converged for model in models.values())


@pytest.fixture(scope="module")
def many_kinds(spark):
    """Return a DataFrame with a high-cardinality categorical column, and its encoding.

    One category covers 90% of the rows. Of the 150 rare categories, every third is always in class 2.
    """
    category_expr = "IF(id < 1800, string(id % 150), 'common')"
    label_expr = "IF(id < 1800 AND id % 3 = 0, 2, pmod(hash(id), 2)) AS label"
    df = spark.range(0, 18_000, 1, 2).selectExpr(
        f"{category_expr} AS kind", "double(id % 11) AS x", label_expr
    )
    return df, Encoding.fit(df, ["x"], ["kind"])


def test_classifier_learns_all_rare_categories_and_reaches_optimum(many_kinds):
    df, encoding = many_kinds
    model = fit_classifier(df, encoding, "label", classes=3)
    scored_df = model.with_probabilities(df, ["p0", "p1", "p2"])
    assert model.converged and len(encoding.levels) == 151
    assert scored_df.where("(label = 2) != (p2 > greatest(p0, p1))").isEmpty()

    examples_df = df.select(
        encoding.inputs().alias("inputs"), col("label").cast("double")
    )
    (exact_fit,) = minimise(
        examples_df, Objective(encoding.layout(), 3, coupled_levels=151)
    )
    assert exact_fit.iterations < 15 and np.allclose(
        model.weights[1:], exact_fit.raw_weights(), atol=0.01
    )


def test_solvers_report_reaching_max_iterations(spark, many_kinds, caplog):
    df, encoding = many_kinds
    examples_df = df.select(
        encoding.inputs().alias("inputs"), col("label").cast("double")
    )
    assert not minimise(examples_df, Objective(encoding.layout(), 3), give_up_after=1)[
        0
    ].converged
    fit_centres(df, ["x"], 2, start=expr("int(x < 2)"), max_steps=1)
    paule_mandel(
        spark.range(9).selectExpr("double(id) AS effect", "0.1D + id / 9 AS variance"),
        max_steps=1,
    )
    assert sum("after 1 steps" in message for message in caplog.messages) == 3


def test_forest_is_independent_of_row_order_and_partitioning(
    spark, many_kinds, tmp_path
):
    df, encoding = many_kinds
    inputs = {"first": df, "second": df.orderBy(desc("x")).repartition(5)}
    forests = [
        Forest.train(input_df, encoding, "label", str(tmp_path / name), 2, 3)
        for name, input_df in inputs.items()
    ]
    assert_same_rows(*(forest.explain(df.limit(200), []) for forest in forests))

    (metadata_path,) = (tmp_path / "first" / "forest" / "metadata").glob("part-*")
    spark.sql("SELECT '9.0.0' AS sparkVersion").write.json(
        str(metadata_path.parent), mode="overwrite"
    )
    with pytest.raises(ValueError, match="saved by Spark 9"):
        Forest.load(spark, str(tmp_path / "first"))


def test_imputer_can_sample_every_category(spark):
    columns = (
        "id AS row",
        "int(id % 2) AS ill",
        "double(id % 7) AS a",
        "IF(id < 1500, string(id % 150), NULL) AS kind",
    )
    incomplete_df = spark.range(0, 3000, 1, 2).selectExpr(*columns)
    imputed = (
        Imputer.fit(incomplete_df, "ill", ["a"], ["kind"], "row")
        .complete(incomplete_df)
        .where("row >= 1500")
        .toPandas()
    )
    assert len(imputed) == 5 * 1500 and imputed.kind.nunique() == 150
    assert (imputed.kind.astype(int) % 2 == imputed.ill).mean() > 0.9


@pytest.mark.parametrize("distinct", [1, 3, 4, 6])
def test_no_empty_clusters_given_enough_distinct_points(spark, distinct):
    points_df = spark.range(60).selectExpr(f"id % {distinct} / 100 AS x", "0D AS y")
    centroids = fit_centres(points_df, ["x", "y"], 4, start=expr("int(x < 0)"))
    assert with_nearest_centre(points_df, ["x", "y"], centroids, "cluster").select(
        "cluster"
    ).distinct().count() == min(distinct, 4)


def test_logistic_fit_reports_non_convergence_under_separation(spark):
    df = spark.range(100).selectExpr("int(id < 20) AS flag", "int(id < 60) AS ill")
    assert not fit_logistic(df, {"flag": col("flag")}, "ill").converged
