"""Missing-data jobs. They use observed values, with invalid zeros and unparseable text treated as null."""

import logging
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cohortstats.functions.bands import significance_label
from cohortstats.functions.parsing import MISSING_TOKENS
from cohortstats.heart import EXAMS, HEART
from cohortstats.models.gaussian import fit_gaussian, pattern_statistics
from cohortstats.models.multiple_imputation import (
    Imputer,
    pool_chi_square_tests,
    pool_t_tests,
)
from cohortstats.operators import imputation, missingness
from cohortstats.operators.contingency import (
    CHI_SQUARE_TEST,
    category_counts,
    chi_square_tests,
)
from cohortstats.operators.mean_tests import T_TEST, t_tests
from cohortstats.operators.moments import cohort_moments, with_summary_stats
from cohortstats.operators.reshape import round_columns, create_literal_df
from cohortstats.plans.inputs import (
    load_keyed_patients,
    load_observed_deliveries,
    observed_patients,
)
from cohortstats.session import run_concurrently
from cohortstats.sources import files
from cohortstats.sources.workspace import checkpoint, new_output_path, releasing

log = logging.getLogger(__name__)


@releasing
def site_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's missingness per site and across the whole study."""
    fields = HEART.fields_without(HEART.site)
    return missingness.missing_by_group(
        observed_patients(spark, data_dir), fields, HEART.site
    )


@releasing
def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each combination of missing fields with its site count and disease frequency."""
    return missingness.missing_patterns(
        observed_patients(spark, data_dir), HEART.fields, HEART.site, HEART.outcome
    )


@releasing
def impute_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measurements with the median for the same site and sex."""
    group_cols = [HEART.site, HEART.sex]
    measurement_cols = HEART.cleaning.mean_filled
    records = observed_patients(spark, data_dir).select(
        HEART.key, *group_cols, *measurement_cols
    )
    return imputation.fill_group_medians(records, measurement_cols, group_cols)


@releasing
def impute_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing exam measurements per patient, looking back at most 180 days."""
    measurement_cols = HEART.cleaning.mean_filled
    exams = load_observed_deliveries(spark, data_dir).select(
        EXAMS.visit, EXAMS.person, EXAMS.time, *measurement_cols
    )
    return imputation.forward_fill(exams, measurement_cols, EXAMS).drop(EXAMS.time)


@releasing
def imputation_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare t-tests on imputed data, available cases and complete cases as a sensitivity analysis."""
    observed = observed_patients(spark, data_dir)
    tests = t_tests(
        with_summary_stats(
            imputation.moments_by_method(
                observed, HEART.cleaning, HEART.measured, HEART.outcome
            )
        )
    )
    return round_columns(tests, {4: ["t_statistic"], 6: ["p_value"]}).select(
        "variable", "method", "n", "mean", "std_dev", "t_statistic", "p_value"
    )


@releasing
def em_measurement_moments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate maximum-likelihood means and covariances from incomplete records using EM.

    This avoids the variance shrinkage of mean imputation. Convergence status is written to ``fit.json``.
    """
    measurement_cols = HEART.measured
    patterns = pattern_statistics(observed_patients(spark, data_dir), measurement_cols)
    fit = fit_gaussian(patterns, len(measurement_cols))
    report = {"converged": fit.converged, "iterations": fit.iterations}
    log.log(
        logging.INFO if fit.converged else logging.WARNING,
        "moments of incomplete records: %s",
        report,
    )
    files.write_json(
        spark,
        files.child(output or new_output_path(spark, "moments"), "fit.json"),
        report,
    )
    rows = [
        (
            measurement_cols[i],
            measurement_cols[j],
            sum(
                pattern.rows
                for pattern in patterns
                if pattern.present[i] and pattern.present[j]
            ),
            fit.mean[i],
            fit.covariance[i, j],
        )
        for i, j in product(range(len(measurement_cols)), repeat=2)
    ]
    schema = "variable_a string, variable_b string, pair_count bigint, mean_a double, covariance double"
    return create_literal_df(spark, rows, schema)


@releasing
def multiple_imputation_tests(
    spark: SparkSession, data_dir: str, completions: int = 5
) -> DataFrame:
    """Pool t-tests and chi-square tests over multiple imputations of all missing values, including the diagnosis.

    ``missing_information`` is the fraction of a test's uncertainty that is due to missing data.
    """
    outcome_col = HEART.outcome
    measurement_cols = HEART.measured
    categorical_cols = HEART.fields_without(
        HEART.site, HEART.risk.grade, *measurement_cols
    )
    placeholders = [*MISSING_TOKENS, "?", *HEART.cleaning.labels.values()]
    string_exprs = {name: col(name).cast("string") for name in categorical_cols}
    records = HEART.observe(load_keyed_patients(spark, data_dir)).select(
        "row_key",
        when(col(HEART.risk.grade).isNotNull(), col(outcome_col)).alias(outcome_col),
        *measurement_cols,
        *[
            when(~expr.isin(placeholders), expr).alias(name)
            for name, expr in string_exprs.items()
        ],
    )
    imputer = Imputer.fit(
        records, outcome_col, measurement_cols, categorical_cols, "row_key", completions
    )
    moments, counts = run_concurrently(
        spark,
        [
            lambda: checkpoint(
                cohort_moments(
                    imputer.complete(records, measurement_cols),
                    measurement_cols,
                    outcome_col,
                    ["completion"],
                )
            ),
            lambda: category_counts(
                imputer.complete(records, categorical_cols),
                categorical_cols,
                outcome_col,
                ["completion"],
                repetitive=True,
            ),
        ],
    )
    pooled_t_tests = pool_t_tests(t_tests(moments)).withColumn("test_type", lit(T_TEST))
    chi2_results = chi_square_tests(counts, ["completion"])
    pooled_chi2_tests = pool_chi_square_tests(chi2_results).withColumn(
        "test_type", lit(CHI_SQUARE_TEST)
    )
    return pooled_t_tests.unionByName(
        pooled_chi2_tests, allowMissingColumns=True
    ).select(
        "variable",
        "test_type",
        lit(completions).alias("completions"),
        *pooled_t_tests.drop("variable", "test_type").columns,
        significance_label(col("p_value"), HEART.alpha).alias("significant"),
    )
