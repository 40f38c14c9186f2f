"""Exact order statistics computed from value counts.

Values are pre-aggregated before the shuffle and only the aggregated rows are sorted, which avoids
collecting any group's values.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from cohortstats.functions.columns import column
from cohortstats.operators.lookup import Lookup
from cohortstats.operators.reshape import melt
from cohortstats.operators.running import with_running_aggregates, total
from cohortstats.sources.workspace import checkpoint

BOX_PLOT = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# A value must be more than this far outside an IQR fence, so rounding error cannot cause false outliers.
_FENCE_TOLERANCE = 1e-6


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    outcome: str | None = None,
) -> DataFrame:
    """Return ``count`` per group, ``variable`` and non-null ``value``, plus ``disease_count`` if ``outcome`` is set."""
    count_exprs = [count("*").alias("count")]
    if outcome:
        count_exprs.append(count_if(column(outcome) == 1).alias("disease_count"))
    melted = melt(df, columns, [*by, outcome] if outcome else by, "double").dropna(
        subset="value"
    )
    return melted.groupBy(*by, "variable", "value").agg(*count_exprs)


def with_cumulative_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each variable's count of smaller values (``below``) and total count (``n``) to ``value_counts`` output."""
    count_sum = total(col("count"))
    return with_running_aggregates(
        checkpoint(counts),
        [*by, "variable"],
        ["value"],
        before={"below": count_sum},
        overall={"n": count_sum},
    )


def reaches_quantile(level: float) -> Column:
    """Check whether a ``with_cumulative_counts`` row reaches rank ceil(level * n), using integer arithmetic."""
    fraction = Fraction(level).limit_denominator(100_000)
    return expr(f"(below + count) * {fraction.denominator} >= n * {fraction.numerator}")


def _min_value_where(condition: Column) -> Column:
    return F.min(when(condition, col("value")))


def _quantile(level: float) -> Column:
    return _min_value_where(reaches_quantile(level))


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n`` and one column per level for each group and non-empty ``variable``, without interpolation."""
    cumulative_counts = with_cumulative_counts(value_counts(df, columns, by), by)
    return cumulative_counts.groupBy(*by, "variable").agg(
        F.max("n").alias("n"),
        *[_quantile(level).alias(name) for name, level in levels.items()],
    )


def medians(cumulative_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` and ``median`` from ``with_cumulative_counts``, averaging the middle two values for even n."""
    upper_median = _min_value_where(expr("(below + count) * 2 > n"))
    return cumulative_counts.groupBy(*by, "variable").agg(
        F.max("n").alias("n"), (_quantile(0.5) / 2 + upper_median / 2).alias("median")
    )


def histograms(
    df: DataFrame, bin_widths: Mapping[str, float], outcome: str
) -> DataFrame:
    """Return the bin start, row count, disease count and ``cumulative_share`` per ``variable`` and non-empty bin."""
    bin_starts = {}
    for name, width in bin_widths.items():
        # Unlike floor, which yields a 64-bit integer, the remainder is exact for any double.
        remainder = column(name) % width
        bin_starts[name] = (
            column(name) - remainder - when(remainder < 0, width).otherwise(0.0)
        )
    return with_cumulative_counts(
        value_counts(df.withColumns(bin_starts), list(bin_widths), outcome=outcome)
    ).selectExpr(
        "variable",
        "value AS bin_start",
        "count AS row_count",
        "disease_count",
        "(below + count) / n AS cumulative_share",
    )


def find_iqr_outliers(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    key: str,
    iqr_multiplier: float = 3.0,
    min_values: int = 20,
) -> DataFrame:
    """Return values more than ``iqr_multiplier`` interquartile ranges outside their group's quartiles.

    A variable is skipped in groups where it has fewer than ``min_values`` non-null values.
    """
    quartiles = exact_quantiles(df, columns, {"q1": 0.25, "q3": 0.75}, by)
    quartile_lookup = Lookup.computed(
        quartiles.filter(col("n") >= min_values).drop("n")
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1)
    too_low = (q1 - margin) - value > _FENCE_TOLERANCE
    too_high = value - (q3 + margin) > _FENCE_TOLERANCE
    return (
        quartile_lookup.join(
            melt(df, columns, [key, *by], "double"), [*by, "variable"], "inner"
        )
        .filter(too_low | too_high)
        .withColumn("side", when(too_low, "low").otherwise("high"))
    )
