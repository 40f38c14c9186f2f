"""Screen the columns of any table against a binary outcome, without a study config or cleaning step."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit, when

from cohortstats.functions.bands import significance_label
from cohortstats.functions.columns import labelled_struct_array
from cohortstats.operators.cleaning import coerce_numeric
from cohortstats.operators.contingency import (
    CHI_SQUARE_TEST,
    category_counts,
    chi_square_tests,
)
from cohortstats.operators.correlation import pearson
from cohortstats.operators.mean_tests import T_TEST, t_tests
from cohortstats.operators.moments import cohort_moments, with_summary_stats, moments
from cohortstats.operators.reshape import add_missing_variables

_OUTCOME_COL = "_outcome"


def _prepare_inputs(
    df: DataFrame, measures: Sequence[str], outcome: Column
) -> DataFrame:
    return coerce_numeric(
        df.withColumn(_OUTCOME_COL, when(outcome, 1).otherwise(0)), measures
    )


def outcome_summary(
    df: DataFrame, measures: Sequence[str], outcome: Column
) -> DataFrame:
    """Summarise each measure's finite values and correlate them with ``outcome`` (null is false) in one scan."""
    agg_exprs = {
        name: [moments(name).alias("moments"), pearson(name, _OUTCOME_COL)]
        for name in measures
    }
    summary = _prepare_inputs(df, measures, outcome).agg(
        labelled_struct_array("variable", agg_exprs).alias("variables")
    )
    return with_summary_stats(summary.select(inline("variables"))).select(
        "variable", "n", "mean", "std_dev", "min", "max", "correlation"
    )


def outcome_tests(
    df: DataFrame,
    measures: Sequence[str],
    categories: Sequence[str],
    outcome: Column,
    alpha: float = 0.05,
) -> DataFrame:
    """Run a t-test per measure and a chi-square test per categorical column against a boolean ``outcome``."""
    prepared_df = _prepare_inputs(df, measures, outcome)

    def format_results(
        results_df: DataFrame, test_type: str, statistic_col: str
    ) -> DataFrame:
        return results_df.select(
            "variable",
            lit(test_type).alias("test_type"),
            col(statistic_col).alias("statistic"),
            "degrees_of_freedom",
            "p_value",
            significance_label(col("p_value"), alpha).alias("significant"),
        )

    t_test_df = t_tests(cohort_moments(prepared_df, measures, _OUTCOME_COL))
    chi2_df = add_missing_variables(
        chi_square_tests(category_counts(prepared_df, categories, _OUTCOME_COL)),
        categories,
        counts=[],
    )
    return format_results(t_test_df, T_TEST, "t_statistic").union(
        format_results(chi2_df, CHI_SQUARE_TEST, "chi2_statistic")
    )
