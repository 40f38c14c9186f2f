"""Hypothesis tests on means, computed from moments without collecting any group's values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, try_divide

from cohortstats.functions.tails import f_p_value, two_sided_t_p_value
from cohortstats.operators.moments import column_moments
from cohortstats.operators.reshape import add_missing_variables
from cohortstats.operators.running import with_running_aggregates, min_aggregate, total
from cohortstats.sources.workspace import checkpoint

T_TEST = "Independent T-Test"


def t_tests(moments_df: DataFrame) -> DataFrame:
    """Add Student's pooled-variance t-test to each row of ``cohort_moments``.

    ``t_statistic`` is healthy minus diseased, while ``mean_difference`` is diseased minus healthy.
    The statistic, its degrees of freedom and the two-sided ``p_value`` are null if a cohort is empty
    or both have zero variance.
    """
    dof = "(healthy.n + diseased.n - 2)"
    pooled_variance = f"try_divide(healthy.n * healthy.variance_pop + diseased.n * diseased.variance_pop, {dof})"
    std_error = f"sqrt({pooled_variance} * (try_divide(1D, healthy.n) + try_divide(1D, diseased.n)))"
    results = moments_df.selectExpr(
        "*",
        "healthy.n AS n_no_disease",
        "diseased.n AS n_disease",
        "healthy.mean AS mean_no_disease",
        "diseased.mean AS mean_disease",
        "diseased.mean - healthy.mean AS mean_difference",
        f"{std_error} AS std_error",
        f"try_divide(healthy.mean - diseased.mean, {std_error}) AS t_statistic",
    ).withColumn("degrees_of_freedom", expr(f"IF(t_statistic IS NULL, NULL, {dof})"))
    return results.withColumn(
        "p_value", two_sided_t_p_value(col("t_statistic"), col("degrees_of_freedom"))
    )


def one_way_anova(df: DataFrame, columns: Sequence[str], group_col: str) -> DataFrame:
    """Test whether each variable's mean differs across the groups in ``group_col``.

    Returns ``n``, ``group_count``, ``f_statistic``, ``p_value`` and ``eta_squared``. The test result is null
    if there are fewer than two groups or every group has zero variance.
    """
    group_moments = checkpoint(
        column_moments(df, columns, [group_col]).select("variable", "moments.*")
    )
    grand_means = group_moments.groupBy("variable").agg(
        expr("try_divide(sum(n * mean), sum(n)) AS centre")
    )
    sums_of_squares = (
        group_moments.join(grand_means, "variable")
        .groupBy("variable")
        .agg(
            expr("sum(n) AS n"),
            expr("int(count_if(n > 0)) AS group_count"),
            expr(
                "IF(min(min) < max(max), sum(n * pow(mean - centre, 2)), 0D) AS between_groups"
            ),
            expr("sum(n * variance_pop) AS within_groups"),
        )
    )
    dof_between = col("group_count") - 1
    dof_within = col("n") - col("group_count")
    f_statistic = try_divide(
        try_divide("between_groups", dof_between),
        try_divide("within_groups", dof_within),
    )
    return (
        add_missing_variables(sums_of_squares, columns, counts=["n", "group_count"])
        .withColumn("f_statistic", f_statistic)
        .select(
            "variable",
            "n",
            "group_count",
            "f_statistic",
            f_p_value(col("f_statistic"), dof_between, dof_within).alias("p_value"),
            expr(
                "try_divide(between_groups, between_groups + within_groups) AS eta_squared"
            ),
        )
    )


def with_q_values(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` for each non-null ``p_value``. ``keys`` identify a test."""
    order_by = [desc("p_value"), *keys]
    test_count = total(col("p_value").isNotNull().cast("int"))
    ranked = with_running_aggregates(
        checkpoint(results),
        [],
        order_by,
        before={"_larger": test_count},
        overall={"_tests": test_count},
    )
    adjusted = ranked.withColumn(
        "_adjusted", expr("try_divide(_tests * p_value, _tests - _larger)")
    )
    return with_running_aggregates(
        adjusted, [], order_by, before={"_least": min_aggregate(col("_adjusted"))}
    ).select(
        *results.columns,
        expr("IF(p_value IS NULL, NULL, least(_adjusted, _least)) AS q_value"),
    )
