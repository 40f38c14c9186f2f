"""Rank statistics. Ranks are computed over distinct values to avoid sorting the input rows."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cohortstats.functions.tails import two_sided_normal_tail
from cohortstats.operators.correlation import correlations
from cohortstats.operators.lookup import Lookup
from cohortstats.operators.quantiles import with_cumulative_counts, value_counts
from cohortstats.operators.reshape import add_missing_variables
from cohortstats.operators.running import with_running_aggregates, total
from cohortstats.sources.workspace import checkpoint


def with_percentiles(
    df: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each value's mid-rank percentile within its group. ``columns`` maps input to output column names.

    The percentile is the percentage of the group's values that are smaller, with ties counting as half.
    """
    cumulative_counts = with_cumulative_counts(value_counts(df, list(columns), by), by)
    percentile_lookup = Lookup.computed(
        cumulative_counts.selectExpr(
            *by, "variable", "value", "100 * (below + count / 2) / n AS percentile"
        )
    )
    for name, output_col in columns.items():
        df = percentile_lookup.of_variable(
            name, {"value": name, "percentile": output_col}
        ).join(df, [*by, name])
    return df


def spearman(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman's ``rho`` for each column pair, over the ``n`` rows with no missing values in ``columns``."""
    # For a fixed set of rows, percentiles are a linear function of mid-ranks, so the correlation is the same.
    percentile_cols = {name: f"_percentile_{i}" for i, name in enumerate(columns)}
    ranked = with_percentiles(df.select(*columns).dropna(), percentile_cols)
    ranks = ranked.select(*percentile_cols.values()).toDF(*columns)
    return correlations(
        ranks, combinations(columns, 2), nulls="zero"
    ).withColumnsRenamed({"pair_count": "n", "correlation": "rho"})


def rank_sum_tests(
    df: DataFrame, columns: Sequence[str], outcome: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the tie-corrected Mann-Whitney U test and ROC AUC per group and variable.

    ``u_statistic`` counts the pairs in which the diseased value is larger, with ties counting as half.
    """
    counts = value_counts(df, columns, by, outcome).withColumn(
        "healthy", expr("count - disease_count")
    )
    cumulative_counts = with_running_aggregates(
        checkpoint(counts),
        [*by, "variable"],
        ["value"],
        before={"below": total(col("count")), "healthy_below": total(col("healthy"))},
    )
    sums = cumulative_counts.groupBy(*by, "variable").agg(
        expr("sum(healthy) AS n_no_disease"),
        expr("sum(disease_count) AS n_disease"),
        expr("nullif(double(sum(healthy)) * sum(disease_count), 0) AS pairs"),
        expr("sum(disease_count * (healthy_below + healthy / 2)) AS wins"),
        # Equals (N^3 - sum(t^3)) / 3 for tie sizes t, rearranged to avoid catastrophic cancellation.
        expr("sum(double(count) * below * (below + count)) AS spread"),
        expr("double(sum(count)) AS n"),
    )
    if not by:
        sums = add_missing_variables(
            sums, columns, counts=["n_no_disease", "n_disease"]
        )
    results = sums.selectExpr(
        *by,
        "variable",
        "n_no_disease",
        "n_disease",
        "IF(pairs > 0, wins, NULL) AS u_statistic",
        "wins / pairs AS auc",
        "try_divide(wins - pairs / 2, sqrt(pairs / 4 * try_divide(spread, n * (n - 1)))) AS z_score",
    )
    return results.withColumn("p_value", two_sided_normal_tail(col("z_score")))
