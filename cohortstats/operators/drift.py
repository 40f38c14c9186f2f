"""Measures of distribution drift between subsets of the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    count,
    expr,
    log,
    size,
    when,
)

from cohortstats.operators.lookup import Lookup
from cohortstats.operators.quantiles import (
    with_cumulative_counts,
    reaches_quantile,
    value_counts,
)
from cohortstats.operators.reshape import melt

DECILES = tuple(decile / 10 for decile in range(1, 10))

# Added to every bin's count, so that an empty bin has a finite logarithm.
_PSEUDO_COUNT = 0.5


def ks_distance_from_rest(
    frame: DataFrame, columns: Sequence[str], group: str
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each group and all other groups combined.

    A group's empirical CDF is flat between its own values while that of the rest is non-decreasing, so the
    difference peaks at or just below one of its values. Each group is therefore evaluated only at those values.
    """
    group_counts = with_cumulative_counts(
        value_counts(frame, columns, [group]), [group]
    )
    pooled_counts = with_cumulative_counts(
        group_counts.groupBy("variable", "value").agg(F.sum("count").alias("count"))
    )
    pooled_lookup = Lookup.computed(
        pooled_counts.withColumnsRenamed(
            {"count": "all_count", "below": "all_below", "n": "all_n"}
        )
    )
    distance_below = "abs(below / n - (all_below - below) / n_rest)"
    distance_at_value = (
        "abs((below + count) / n - (all_below + all_count - below - count) / n_rest)"
    )
    return (
        pooled_lookup.join(group_counts, ["variable", "value"], "inner")
        .withColumn("n_rest", expr("all_n - n"))
        .filter("n_rest > 0")
        .groupBy(group, "variable")
        .agg(
            F.max("n").alias("n_site"),
            F.max("n_rest").alias("n_rest"),
            expr(
                f"max(greatest({distance_below}, {distance_at_value})) AS ks_distance"
            ),
        )
    )


def population_stability(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    period: str,
    levels: Sequence[float] = DECILES,
) -> DataFrame:
    """Compute the population stability index ``psi`` per period and variable, over the period's ``n`` values.

    Bin edges are the baseline's distinct quantiles, and a value on an edge falls in the lower bin.
    """
    edge = expr("struct(value AS upper, below + count AS through)")
    last_edge = expr("struct(double('inf') AS upper, max(n) AS through)")
    edges = array_distinct(
        array(
            *[F.min(when(reaches_quantile(level), edge)) for level in sorted(levels)],
            last_edge,
        )
    )
    # One row per variable, with at most len(levels) + 1 edges.
    bins = (
        with_cumulative_counts(value_counts(baseline, columns))
        .groupBy("variable")
        .agg(edges.alias("edges"))
    )

    cumulative_counts = [
        f"count_if(value <= get(edges, {index}).upper)"
        for index in range(len(levels) + 1)
    ]
    period_bins = (
        melt(current, columns, [period], "double")
        .dropna(subset="value")
        .join(broadcast(bins), "variable")
        .groupBy(period, "variable")
        .agg(
            count("*").alias("n"),
            expr(f"array({', '.join(cumulative_counts)}) AS actual"),
        )
        .join(broadcast(bins), "variable")
        .selectExpr(
            "*",
            "edges.through AS expected",
            "explode(sequence(0, size(edges) - 1)) AS bin",
        )
    )

    def compute_bin_proportion(cumulative: str):
        bin_count = expr(f"{cumulative}[bin] - coalesce(get({cumulative}, bin - 1), 0)")
        return (bin_count + _PSEUDO_COUNT) / (
            array_max(cumulative) + _PSEUDO_COUNT * size("edges")
        )

    actual = compute_bin_proportion("actual")
    expected = compute_bin_proportion("expected")
    return period_bins.groupBy(period, "variable", "n").agg(
        F.sum((actual - expected) * log(actual / expected)).alias("psi")
    )
