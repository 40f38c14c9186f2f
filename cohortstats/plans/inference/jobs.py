"""Correlation and hypothesis testing jobs. The last two apply the same operators to the ``lineitem`` table."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, posexplode

from cohortstats.heart import HEART
from cohortstats.operators import contingency, moments, ranks, resampling
from cohortstats.operators.correlation import correlations
from cohortstats.operators.mean_tests import one_way_anova
from cohortstats.operators.reshape import round_columns
from cohortstats.operators.screening import outcome_summary, outcome_tests
from cohortstats.plans.inputs import observed_patients, load_scored_patients
from cohortstats.sources.tables import read_table
from cohortstats.sources.workspace import releasing

LINEITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
LINEITEM_CATEGORIES = ("l_returnflag", "l_linenumber")
LINEITEM_OUTCOME = "l_linestatus = 'F'"


@releasing
def cohort_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and variance of each cleaned measurement for the healthy and diseased cohorts."""
    cohorts = moments.cohort_moments(
        load_scored_patients(spark, data_dir), HEART.measured, HEART.outcome
    )
    return cohorts.select(
        "variable", posexplode(array("healthy", "diseased")).alias(HEART.outcome, "of")
    ).select("variable", HEART.outcome, "of.n", "of.mean", "of.variance_pop")


@releasing
def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed and expected counts of each category by outcome, including empty cells."""
    counts = contingency.category_counts(
        load_scored_patients(spark, data_dir), HEART.tested_categories, HEART.outcome
    )
    return contingency.contingency_cells(counts, HEART.outcome)


@releasing
def category_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-square statistic and Cramer's V for every pair of categorical fields, including site."""
    associations = contingency.pairwise_associations(
        load_scored_patients(spark, data_dir), HEART.categories
    )
    stat_cols = ["chi2_statistic", "cramers_v"]
    return round_columns(associations, {4: stat_cols}).select(
        "variable_a", "variable_b", "n", "degrees_of_freedom", *stat_cols
    )


@releasing
def severity_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA on each cleaned measurement across the severity grades."""
    tests = one_way_anova(
        load_scored_patients(spark, data_dir), HEART.measured, "severity"
    )
    return round_columns(tests, {4: ["f_statistic", "eta_squared"], 6: ["p_value"]})


@releasing
def pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all numeric fields using observed values only, with pairwise deletion of missing values."""
    pairs = combinations(HEART.cleaning.numbers, 2)
    return round_columns(
        correlations(observed_patients(spark, data_dir), pairs), {4: ["correlation"]}
    )


@releasing
def spearman_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations, which are robust to outliers, among the measurements and the outcome."""
    return round_columns(
        ranks.spearman(
            observed_patients(spark, data_dir), [*HEART.measured, HEART.outcome]
        ),
        {4: ["rho"]},
    )


@releasing
def rank_sum_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare healthy and diseased cohorts with nonparametric rank-sum tests, reporting each measurement's ROC AUC."""
    tests = ranks.rank_sum_tests(
        observed_patients(spark, data_dir), [*HEART.measured, "ca"], HEART.outcome
    )
    return round_columns(tests, {4: ["z_score"], 6: ["p_value"]})


@releasing
def permutation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each difference between diseased and healthy means using 999 permutations of the outcome."""
    tests = resampling.permutation_tests(
        observed_patients(spark, data_dir), HEART.measured, HEART.outcome
    )
    return round_columns(tests, {4: ["mean_difference"]})


@releasing
def bootstrap_correlation_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the dashboard's correlations with disease."""
    scored = load_scored_patients(spark, data_dir).fillna(0.0, HEART.measured)
    return round_columns(
        resampling.bootstrap_correlations(scored, HEART.measured, HEART.outcome),
        {4: ["correlation"]},
    )


@releasing
def lineitem_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the line item measures and correlate each with fulfilment status."""
    summary = outcome_summary(
        read_table(spark, data_dir, "lineitem"),
        LINEITEM_MEASURES,
        expr(LINEITEM_OUTCOME),
    )
    return round_columns(summary, {4: ["correlation"]})


@releasing
def lineitem_outcome_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether measures and categorical fields differ between fulfilled and other line items."""
    line_items = read_table(spark, data_dir, "lineitem")
    tests = outcome_tests(
        line_items, LINEITEM_MEASURES, LINEITEM_CATEGORIES, expr(LINEITEM_OUTCOME)
    )
    return round_columns(tests, {4: ["statistic"], 6: ["p_value"]})
