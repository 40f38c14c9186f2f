"""Count, mean, variance and range of multiple columns in a single aggregation.

A "moments" value is a struct of ``n``, ``mean``, ``variance_pop``, ``min`` and ``max``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, posexplode, sqrt

from cohortstats.functions.columns import quote_identifier

MOMENTS_TYPE = (
    "struct<n: bigint, mean: double, variance_pop: double, min: double, max: double>"
)


def moments(name: str) -> Column:
    """Aggregate the non-null values of a double column into moments.

    Merging partial aggregates introduces floating-point error that a test would treat as real variance,
    so a constant column gets its exact value as the mean and a variance of exactly 0.
    """
    value = quote_identifier(name)
    is_constant = f"min({value}) = max({value})"
    return expr(f"""named_struct(
            'n', count({value}),
            'mean', IF({is_constant}, min({value}), avg({value})),
            'variance_pop', IF({is_constant}, 0D, var_pop({value})),
            'min', min({value}),
            'max', max({value}))""")


def merge_moments(a: str, b: str) -> Column:
    """Merge the moments of two disjoint sets of values."""
    n = f"({a}.n + {b}.n)"
    weight = f"({b}.n / {n})"
    delta = f"({b}.mean - {a}.mean)"
    return expr(
        f"""CASE WHEN {a}.n = 0 THEN {b} WHEN {b}.n = 0 THEN {a} ELSE named_struct(
            'n', {n},
            'mean', {a}.mean + {weight} * {delta},
            'variance_pop', (1 - {weight}) * ({a}.variance_pop + {weight} * {delta} * {delta})
                + {weight} * {b}.variance_pop,
            'min', least({a}.min, {b}.min),
            'max', greatest({a}.max, {b}.max)) END"""
    )


def sample_variance(name: str) -> Column:
    """Return the sample variance (divisor n - 1) of a moments column, or null if n < 2."""
    return expr(f"{name}.variance_pop * try_divide({name}.n, {name}.n - 1)")


def aggregate_moments_array(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return an array of column ``moments`` per group. Uses a single aggregation, so it supports streaming."""
    numeric_df = df.selectExpr(
        *by,
        *[
            f"double({quote_identifier(name)}) AS {quote_identifier(name)}"
            for name in columns
        ],
    )
    return numeric_df.groupBy(*by).agg(array(*map(moments, columns)).alias("moments"))


def _explode_variable_names(columns: Sequence[str]) -> Column:
    return posexplode(lit(list(columns))).alias("_place", "variable")


def column_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and ``variable``, with its ``moments``."""
    summary = aggregate_moments_array(df, columns, by).select(
        "*", _explode_variable_names(columns)
    )
    return summary.selectExpr(*by, "variable", "moments[_place] AS moments")


def pivot_moments_by_outcome(
    moments_df: DataFrame, columns: Sequence[str], outcome: str, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot ``aggregate_moments_array`` output per group and 0/1 outcome to the ``cohort_moments`` schema."""
    cohorts = ("healthy", "diseased")
    pivot_exprs = [
        expr(
            f"first(moments) FILTER (WHERE {quote_identifier(outcome)} = {code}) AS {cohort}"
        )
        for code, cohort in enumerate(cohorts)
    ]
    empty_moments = f"CAST((0, NULL, NULL, NULL, NULL) AS {MOMENTS_TYPE})"
    return (
        moments_df.groupBy(*by)
        .agg(*pivot_exprs)
        .select("*", _explode_variable_names(columns))
        .selectExpr(
            *by,
            "variable",
            *[
                f"coalesce({cohort}[_place], {empty_moments}) AS {cohort}"
                for cohort in cohorts
            ],
        )
        .withColumn("moments", merge_moments(*cohorts))
    )


def cohort_moments(
    df: DataFrame, columns: Sequence[str], outcome: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``healthy``, ``diseased`` and combined moments per group and ``variable``.

    ``outcome`` is a 0/1 column, and the combined moments are in ``moments``. A cohort without values has n = 0.
    """
    return pivot_moments_by_outcome(
        aggregate_moments_array(df, columns, [*by, outcome]), columns, outcome, by
    )


def with_summary_stats(moments_df: DataFrame) -> DataFrame:
    """Add n, mean, sample ``std_dev`` and ``variance``, min and max from the ``moments`` column."""
    variance = sample_variance("moments")
    return moments_df.select(
        "*",
        "moments.n",
        "moments.mean",
        sqrt(variance).alias("std_dev"),
        variance.alias("variance"),
        "moments.min",
        "moments.max",
    )
