"""Jobs that evaluate the risk score and its factors."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, struct, when

from cohortstats.functions.tails import Z_95
from cohortstats.heart import EXAMS, HEART
from cohortstats.models import propensity
from cohortstats.models.encoding import Encoding
from cohortstats.models.logistic import fit_logistic
from cohortstats.operators import cubes, diagnostics, visits
from cohortstats.operators.matching import match_by_rank
from cohortstats.operators.records import deduplicate_by_completeness
from cohortstats.operators.reshape import create_literal_df
from cohortstats.operators.schemes import compare_schemes
from cohortstats.operators.strata import with_rates_and_means
from cohortstats.plans.inputs import (
    load_raw_patients,
    load_scored_deliveries,
    load_scored_patients,
)
from cohortstats.sources import files
from cohortstats.sources.tables import read_table
from cohortstats.sources.workspace import new_output_path, releasing, stage, store

log = logging.getLogger(__name__)


def _risk_factor_flags() -> dict[str, Column]:
    return {factor.field: factor.present() for factor in HEART.risk.factors}


@releasing
def risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a cube of patient counts and disease rates by site, age band, sex and risk level."""
    dimensions = [HEART.site, "age_group", HEART.sex, "risk_level"]
    cube = cubes.cube(
        load_scored_patients(spark, data_dir),
        dimensions,
        HEART.key,
        HEART.outcome,
        ["risk_score"],
    )
    return with_rates_and_means(cube, {"risk_score": "avg_risk_score"}).select(
        "grouped_by",
        *dimensions,
        "total_count",
        "patient_count",
        "disease_count",
        "disease_rate_pct",
        "avg_risk_score",
    )


@releasing
def frequent_finding_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of findings with at least 1% support, and report each itemset's lift for disease."""
    finding_cols = [
        "age_group",
        "cp",
        "exang",
        "fbs",
        "restecg",
        "sex",
        "slope",
        "thal",
    ]
    return cubes.frequent_itemsets(
        load_scored_patients(spark, data_dir), finding_cols, HEART.outcome
    )


@releasing
def compare_score_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every record under each candidate scoring scheme, and compare disease rates by score."""
    rules = read_table(spark, data_dir, "score_rules")
    return compare_schemes(
        load_scored_patients(spark, data_dir), rules, HEART.fields, HEART.outcome
    )


@releasing
def risk_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the risk score as a diagnostic test: sensitivity and specificity at each threshold, and ROC AUC."""
    scored = load_scored_patients(spark, data_dir)
    return diagnostics.evaluate_thresholds(
        scored, "risk_score", HEART.risk.top_score, HEART.outcome
    )


@releasing
def risk_factor_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crude and site-adjusted disease odds ratios for each of the score's risk factors."""
    return diagnostics.odds_ratios(
        load_scored_patients(spark, data_dir),
        _risk_factor_flags(),
        HEART.outcome,
        HEART.site,
    )


@releasing
def logistic_adjusted_odds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each risk factor's adjusted odds ratio by logistic regression, to check the score's manual weights.

    Only records with a diagnosis grade are used. Convergence status is written to ``fit.json``.
    """
    labelled = load_scored_patients(spark, data_dir).dropna(subset=HEART.risk.grade)
    fit = fit_logistic(labelled, _risk_factor_flags(), HEART.outcome)
    report = {"converged": fit.converged, "iterations": fit.iterations}
    log.log(
        logging.INFO if fit.converged else logging.WARNING, "adjusted odds: %s", report
    )
    files.write_json(
        spark,
        files.child(output or new_output_path(spark, "adjusted-odds"), "fit.json"),
        report,
    )

    rows = zip(fit.terms, fit.coefficients, fit.std_errors)
    coefficient = col("coefficient")
    margin = Z_95 * col("std_error")
    return create_literal_df(
        spark, rows, "term string, coefficient double, std_error double"
    ).select(
        "term",
        lit(fit.rows).cast("bigint").alias("n"),
        exp(coefficient).alias("odds_ratio"),
        "std_error",
        exp(coefficient - margin).alias("ci_low"),
        exp(coefficient + margin).alias("ci_high"),
    )


@releasing
def risk_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise risk level transitions between each patient's consecutive follow-up exams."""
    return visits.transitions(
        load_scored_deliveries(spark, data_dir), "risk_level", EXAMS
    )


@releasing
def time_to_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier disease-free survival by baseline risk level for patients healthy at their first exam."""
    event_times = visits.compute_time_to_event(
        load_scored_deliveries(spark, data_dir), HEART.risk.grade, "risk_level", EXAMS
    )
    return visits.kaplan_meier(event_times, "risk_level")


@releasing
def risk_level_log_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run log-rank tests on time to diagnosis for initially healthy patients, each higher risk level vs. the lowest."""
    event_times = visits.compute_time_to_event(
        load_scored_deliveries(spark, data_dir), HEART.risk.grade, "risk_level", EXAMS
    )
    reference_level, *comparison_levels = HEART.risk.levels.labels
    return visits.log_rank_tests(
        event_times, "risk_level", reference_level, comparison_levels
    )


@releasing
def matched_case_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a case-control cohort by matching diseased to healthy patients on site, sex and age band."""
    strata = [HEART.site, HEART.sex, "age_group"]
    grade = col(HEART.risk.grade)
    patients = HEART.observe(
        deduplicate_by_completeness(load_raw_patients(spark, data_dir), HEART.key)
    )
    eligible = patients.dropna(subset=[HEART.site, HEART.sex, "age"]).filter(grade >= 0)
    return match_by_rank(eligible, strata, grade > 0, ["id"], ["id", "age"]).selectExpr(
        "`case`.id AS case_id",
        "control.id AS control_id",
        *strata,
        "`case`.age - control.age AS age_gap",
    )


@releasing
def propensity_matched_effect(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the effect of high fasting blood sugar on disease using propensity score matching.

    The propensity model uses age, sex, blood pressure and cholesterol. Symptoms and test results
    are consequences of the disease, so adjusting for them would mask part of the effect.

    The row whose ``role`` is 'outcome' holds the effect; the 'covariate' rows show the balance before
    and after matching. The matched pairs are written to ``output``.
    """
    exposure_col = "fbs"
    numeric_cols = ["age", "trestbps", "chol"]
    patients = HEART.observe(
        deduplicate_by_completeness(load_raw_patients(spark, data_dir), HEART.key)
    )
    eligible = patients.dropna(subset=[exposure_col, HEART.risk.grade])
    cohort = stage(
        eligible.select(
            HEART.key,
            col(exposure_col).cast("int"),
            HEART.outcome,
            *numeric_cols,
            HEART.sex,
        )
    )
    encoding = Encoding.fit(cohort, numeric_cols, [HEART.sex])
    matched = propensity.match_on_propensity(cohort, encoding, exposure_col, HEART.key)
    pairs = store(matched, output or new_output_path(spark, "propensity-pairs"))

    effect = (
        propensity.estimate_paired_effect(pairs, HEART.outcome)
        .select(struct("*"))
        .scalar()
    )
    is_covariate = col("variable") != HEART.outcome
    balance = propensity.covariate_balance(
        cohort, pairs, encoding, exposure_col, HEART.outcome
    )
    return balance.withColumn("effect", when(~is_covariate, effect)).select(
        "variable",
        when(is_covariate, "covariate").otherwise("outcome").alias("role"),
        *balance.columns[1:],
        when(is_covariate, F.abs("smd_after") < propensity.SMD_THRESHOLD).alias(
            "balanced"
        ),
        "effect.*",
    )
