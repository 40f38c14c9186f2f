"""Model training jobs. Patients whose id is divisible by five form the holdout set for evaluation."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    expr,
    get,
    greatest,
    lit,
    when,
)

from cohortstats.functions.columns import nested_literal
from cohortstats.heart import HEART, VALID_GRADES
from cohortstats.models import predictors
from cohortstats.models.attribution import Forest, field_importance
from cohortstats.models.clustering import fit_centres, with_nearest_centre
from cohortstats.models.components import fit_pca
from cohortstats.models.encoding import Encoding
from cohortstats.models.predictors import LinearModel
from cohortstats.models.scaling import Scaling
from cohortstats.operators.neighbours import nearest_neighbours
from cohortstats.operators.records import deduplicate_by_completeness
from cohortstats.operators.reshape import round_columns, create_literal_df
from cohortstats.operators.sites import with_region
from cohortstats.plans.inputs import observed_patients, load_raw_patients
from cohortstats.session import rows_per_task, size_tasks_by_rows
from cohortstats.sources.csv import write_csv
from cohortstats.sources.files import child, read_json, write_json
from cohortstats.sources.tables import read_table
from cohortstats.sources.workspace import new_output_path, releasing, stage, store

CLINICAL_FIELDS = HEART.fields_without(HEART.site, HEART.risk.grade)


def _with_holdout_flag(records: DataFrame) -> DataFrame:
    return records.withColumn("held_out", predictors.held_out(col(HEART.key)))


def _fit_clinical_encoding(train_df: DataFrame, *excluded_cols: str) -> Encoding:
    """Fit an encoding of the clinical fields except ``excluded_cols``, with step features at the study's cut-offs."""
    fields = [name for name in CLINICAL_FIELDS if name not in excluded_cols]
    cutoffs = {
        factor.field: [factor.at_least]
        for factor in HEART.risk.factors
        if factor.at_least is not None
    }
    cutoffs[HEART.risk.age] += HEART.risk.age_bands.edges
    numeric_cols = [name for name in fields if name in HEART.measured]
    return Encoding.fit(
        train_df,
        numeric_cols,
        [name for name in fields if name not in numeric_cols],
        cutoffs,
    )


def _select_training_rows(records: DataFrame, target: Column) -> DataFrame:
    """Select the key, clinical fields and ``target`` from non-holdout rows with a non-null target."""
    train_df = records.filter("NOT held_out").select(
        HEART.key, *CLINICAL_FIELDS, target.alias("target")
    )
    return train_df.dropna(subset="target")


def _prepare_training_set(records: DataFrame, target: Column) -> DataFrame:
    """Select the training rows for a linear model.

    Small inputs are staged to avoid reparsing on every pass. For large inputs, the model keeps its own copy.
    """
    train_df = _select_training_rows(records, target)
    return (
        train_df
        if train_df.count() > rows_per_task(train_df.sparkSession)
        else stage(train_df)
    )


def _outcome_or_null() -> Column:
    return when(col(HEART.risk.grade).isNotNull(), col(HEART.outcome))


def _train_and_score(
    raw: DataFrame, target: Column, probability_cols: list[str], output: str
) -> DataFrame:
    """Train a classifier on ``target``, save it with its fill values, and score all records with the saved model."""
    spark = raw.sparkSession
    model_path = child(output, "model.json")
    fill_values = HEART.fit(raw)
    train_df = _prepare_training_set(
        _with_holdout_flag(HEART.score(raw, fill_values)), target
    )
    model = predictors.fit_classifier(
        train_df, _fit_clinical_encoding(train_df), "target", len(probability_cols)
    )
    write_json(spark, model_path, {"fill_values": fill_values, **model.to_json()})

    model_json = read_json(spark, model_path)
    records = _with_holdout_flag(HEART.score(raw, model_json["fill_values"]))
    return LinearModel.from_json(model_json).with_probabilities(
        records, probability_cols
    )


@releasing
def disease_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on the clinical fields and predict the probability of disease for every record.

    Writes the model, the predictions, and holdout metrics for the model and the risk score (``quality``).
    The risk score is divided by its maximum possible value before computing its MSE.
    """
    output = output or new_output_path(spark, "disease-model")
    grade_col = HEART.risk.grade
    outcome_col = HEART.outcome
    raw = load_raw_patients(spark, data_dir)
    with size_tasks_by_rows(spark, raw.count()):
        scored = _train_and_score(
            raw, _outcome_or_null(), ["p_healthy", "probability"], output
        )
        columns = [HEART.key, grade_col, "risk_score", "held_out", "probability"]
        predictions = store(
            scored.select(*columns, outcome_col), child(output, "predictions")
        )

        holdout_df = predictions.filter("held_out").dropna(subset=grade_col)
        auc_scores = predictors.compute_roc_auc(
            holdout_df, ["probability", "risk_score"], outcome_col
        )
        prediction_exprs = {
            "probability": col("probability"),
            "risk_score": col("risk_score") / HEART.risk.top_score,
        }
        metrics = auc_scores.join(
            predictors.compute_mse(holdout_df, prediction_exprs, outcome_col),
            "predictor",
        )
        write_csv(metrics, child(output, "quality"), single_file=True)
    return predictions.select(*columns)


@releasing
def severity_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a severity classifier and predict the probability of each grade for every record.

    Writes the model, the predictions, and the holdout confusion matrix (``confusion``).
    """
    output = output or new_output_path(spark, "severity-model")
    severities = nested_literal(HEART.risk.severities, "array<string>")
    probability_cols = [f"p_{name.lower()}" for name in HEART.risk.severities]
    label = when(col(HEART.risk.grade).isin(*VALID_GRADES), col("severity"))
    scored = _train_and_score(
        load_raw_patients(spark, data_dir),
        array_position(severities, label) - 1,
        probability_cols,
        output,
    )
    columns = [HEART.key, label.alias("label"), "held_out", *probability_cols]
    predictions = store(scored.select(*columns), child(output, "predictions"))

    predicted_label = get(
        severities,
        (
            array_position(array(*probability_cols), greatest(*probability_cols)) - 1
        ).cast("int"),
    )
    holdout_df = predictions.filter("held_out").dropna(subset="label")
    confusion = holdout_df.groupBy("label", predicted_label.alias("predicted")).count()
    write_csv(confusion, child(output, "confusion"), single_file=True)
    return predictions


@releasing
def region_cross_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run leave-one-region-out cross-validation to check that a disease model generalises to unseen sites.

    Writes the predictions, per-region ROC AUC for the model and the risk score (``quality``), and
    each model's convergence status (``fits.json``).
    """
    output = output or new_output_path(spark, "cross-validation")
    outcome_col = HEART.outcome
    raw = load_raw_patients(spark, data_dir)
    labelled = HEART.score(raw, HEART.fit(raw)).dropna(subset=HEART.risk.grade)
    columns = [HEART.key, "health_region", outcome_col, "risk_score"]
    enriched = with_region(labelled, read_table(spark, data_dir, "sites"), HEART.site)
    records = stage(enriched.select(*columns, *CLINICAL_FIELDS))
    models = predictors.fit_fold_models(
        records, _fit_clinical_encoding(records), outcome_col, "health_region"
    )
    reports = {
        name: {"converged": model.converged, "iterations": model.iterations}
        for name, model in models.items()
    }
    write_json(spark, child(output, "fits.json"), reports)
    scored = predictors.predict_out_of_fold(records, models, "health_region")
    predictions = store(
        scored.select(*columns, "probability"), child(output, "predictions")
    )

    metrics = predictors.compute_roc_auc(
        predictions, ["probability", "risk_score"], outcome_col, ["health_region"]
    )
    write_csv(metrics, child(output, "quality"), single_file=True)
    return predictions


@releasing
def learned_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing peak heart rates by regression on the other clinical fields.

    Writes the predictions and the holdout MSE of the model and a mean imputation baseline (``quality``).
    """
    output = output or new_output_path(spark, "heart-rate-model")
    records = _with_holdout_flag(observed_patients(spark, data_dir))
    train_df = _prepare_training_set(records, col("thalch"))
    model = predictors.fit_regressor(
        train_df, _fit_clinical_encoding(train_df, "thalch"), "target"
    )
    if model is None:
        scored = records.withColumn("thalch_predicted", lit(None).cast("double"))
    else:
        write_json(spark, child(output, "model.json"), model.to_json())
        scored = model.with_scores(records, ["thalch_predicted"])
    columns = [HEART.key, "held_out", "thalch AS thalch_observed", "thalch_predicted"]
    predictions = store(
        scored.selectExpr(
            *columns, "coalesce(thalch, thalch_predicted) AS thalch_filled"
        ),
        child(output, "predictions"),
    )

    training_mean = (
        predictions.filter("NOT held_out").select(avg("thalch_observed")).scalar()
    )
    prediction_exprs = {"model": col("thalch_predicted"), "mean_fill": training_mean}
    metrics = predictors.compute_mse(
        predictions.filter("held_out"), prediction_exprs, "thalch_observed"
    )
    write_csv(metrics, child(output, "quality"), single_file=True)
    return predictions


def _explain_predictions(
    spark: SparkSession, data_dir: str, output: str | None, model: str | None = None
) -> DataFrame:
    """Compute per-record feature attributions using the forest at ``model``, or a new one saved under ``output``."""
    records = _with_holdout_flag(observed_patients(spark, data_dir))
    if model:
        forest = Forest.load(spark, model)
    else:
        train_df = stage(_select_training_rows(records, _outcome_or_null()))
        output = output or new_output_path(spark, "attribution")
        forest = Forest.train(
            train_df, _fit_clinical_encoding(train_df), "target", child(output, "model")
        )
    return forest.explain(records, [HEART.key, HEART.risk.grade, "held_out"])


@releasing
def disease_attribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decompose a random forest's disease probability for every record into additive per-field attributions.

    Writes the model, the attributions (``effects``), and global feature importance (``importance``).
    """
    output = output or new_output_path(spark, "attribution")
    attributions = store(
        _explain_predictions(spark, data_dir, output), child(output, "effects")
    )
    write_csv(
        field_importance(attributions), child(output, "importance"), single_file=True
    )
    return attributions


@releasing
def disease_field_importance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Rank the clinical fields by their mean absolute contribution to the random forest's disease probability.

    Pass the ``model`` directory from an earlier run or from ``disease_attribution`` to skip training
    and examine the same forest on newer records.
    """
    return field_importance(_explain_predictions(spark, data_dir, output, model))


@releasing
def principal_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run PCA on the measurements and store each record's first two component scores for plotting."""
    raw = load_raw_patients(spark, data_dir)
    records = HEART.clean(raw, HEART.fit(raw))
    pca, rows = fit_pca(records, HEART.measured), []
    if pca is not None:
        scores = records.select(
            HEART.key, pca.score(0).alias("pc1"), pca.score(1).alias("pc2")
        ).dropna(subset="pc1")
        store(scores, output or new_output_path(spark, "component-scores"))
        rows = [
            (component, name, loading, eigenvalue, eigenvalue / len(pca.columns))
            for component, (eigenvalue, loadings) in enumerate(
                zip(pca.eigenvalues, pca.loadings), start=1
            )
            for name, loading in zip(pca.columns, loadings)
        ]
    schema = "component int, variable string, loading double, eigenvalue double, explained_share double"
    return round_columns(create_literal_df(spark, rows, schema), {4: ["loading"]})


@releasing
def patient_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group records into four clusters by their measurements, and save the scaling parameters and centroids."""
    raw = load_raw_patients(spark, data_dir)
    records = (
        HEART.clean(raw, HEART.fit(raw))
        .select(HEART.key, *HEART.measured)
        .dropna(subset=HEART.measured)
    )
    scaling = Scaling.fit(records, HEART.measured)
    scaled_features = scaling.scaled()
    points = records.withColumns(scaled_features)
    quadrant = expr("2 * int(scaled_age > 0) + int(scaled_oldpeak > 0)")
    centres = fit_centres(points, list(scaled_features), 4, start=quadrant)
    model = {**asdict(scaling), "centres": centres.tolist()}
    write_json(
        spark, child(output or new_output_path(spark, "clusters"), "model.json"), model
    )
    return with_nearest_centre(points, list(scaled_features), centres, "cluster").drop(
        *scaled_features
    )


@releasing
def similar_patients(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each undiagnosed patient's exact ``k`` nearest neighbours among diagnosed patients across all sites."""
    raw = load_raw_patients(spark, data_dir)
    grade = col(HEART.risk.grade)
    cleaned = HEART.clean(deduplicate_by_completeness(raw, HEART.key), HEART.fit(raw))
    patients = stage(cleaned.select(HEART.key, grade, *HEART.measured))
    complete_cases = patients.dropna(subset=HEART.measured)
    scaled_features = Scaling.fit(complete_cases, HEART.measured).scaled()
    points = complete_cases.withColumns(scaled_features)
    query_points = points.filter(grade.isNull()).select(HEART.key, *scaled_features)
    diagnosed = points.filter(grade.isNotNull())
    candidates = diagnosed.select(
        col(HEART.key).alias("neighbour_id"),
        grade.alias("neighbour_num"),
        *scaled_features,
    )
    neighbours = nearest_neighbours(
        query_points, candidates, list(scaled_features), "neighbour_id", k
    )
    return neighbours.select(
        HEART.key, "rank", "neighbour_id", "neighbour_num", "distance"
    )
