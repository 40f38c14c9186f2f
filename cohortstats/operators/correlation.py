"""Pearson correlations among any number of columns, computed in a single aggregation."""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from cohortstats.functions.bands import CORRELATION_STRENGTH, direction
from cohortstats.functions.columns import quote_identifier
from cohortstats.operators.reshape import create_literal_df

NullRule = Literal["zero", "pairwise"]


def _pearson(x: str, y: str) -> Column:
    coefficient = (
        "1D"
        if x == y
        else f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    )
    # Detect constant columns with min and max, since rounding error can make their variance non-zero.
    return expr(
        f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {coefficient}, NULL) AS correlation"
    )


def pearson(a: str, b: str) -> Column:
    """Compute ``correlation`` over rows where both columns are non-null. It is null if either is constant."""
    x, y = quote_identifier(a), quote_identifier(b)
    return _pearson(f"IF({y} IS NULL, NULL, {x})", f"IF({x} IS NULL, NULL, {y})")


def _zero_filled_correlations(
    frame: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute correlations with nulls treated as zero.

    All pairs share each column's standard deviation, so one wide aggregation is the cheapest plan.
    """
    quoted_names = [
        quote_identifier(name)
        for name in dict.fromkeys(name for pair in pairs for name in pair)
    ]
    pair_structs = [
        struct(
            lit(a).alias("variable_a"),
            lit(b).alias("variable_b"),
            expr("count(*) AS pair_count"),
            _pearson(quote_identifier(a), quote_identifier(b)),
        )
        for a, b in pairs
    ]
    zero_filled = frame.selectExpr(
        *[f"coalesce(double({name}), 0D) AS {name}" for name in quoted_names]
    )
    return zero_filled.agg(array(*pair_structs).alias("pairs")).select(inline("pairs"))


def _pairwise_complete_correlations(
    frame: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute correlations with pairwise deletion of nulls.

    Each pair needs its own standard deviations, so pairs are stacked into groups of one narrow aggregation.
    """
    stack_args = ", ".join(
        f"{index}, double({quote_identifier(a)}), double({quote_identifier(b)})"
        for index, (a, b) in enumerate(pairs)
    )
    pair_stats = (
        frame.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
        .dropna()
        .groupBy("pair")
        .agg(count("*").alias("pair_count"), _pearson("x", "y"))
    )
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    all_pairs = create_literal_df(
        frame.sparkSession,
        indexed_pairs,
        "pair int, variable_a string, variable_b string",
    )
    return (
        all_pairs.join(pair_stats, "pair", "left")
        .fillna(0, ["pair_count"])
        .drop("pair")
    )


def correlations(
    frame: DataFrame, pairs: Iterable[tuple[str, str]], nulls: NullRule = "pairwise"
) -> DataFrame:
    """Return one row per pair, with ``variable_a``, ``variable_b``, ``pair_count`` and ``correlation``.

    ``nulls='pairwise'`` skips rows where either value is null; ``'zero'`` treats nulls as 0. The
    correlation is null where either variable is constant.
    """
    if nulls not in ("zero", "pairwise"):
        raise ValueError(f"nulls must be 'zero' or 'pairwise', not {nulls!r}")
    return (
        _zero_filled_correlations
        if nulls == "zero"
        else _pairwise_complete_correlations
    )(frame, list(pairs))


def upper_triangle(
    frame: DataFrame, columns: Sequence[str], nulls: NullRule = "pairwise"
) -> DataFrame:
    """Compute ``correlations`` for the upper triangle of the matrix, including the diagonal."""
    return correlations(frame, combinations_with_replacement(columns, 2), nulls)


def to_symmetric_matrix(triangle: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot an ``upper_triangle`` into a symmetric matrix with one row and one column per variable."""
    mirrored = triangle.selectExpr(
        "correlation",
        "stack(2, variable_a, variable_b, variable_b, variable_a) AS (variable, other)",
    )
    pivot_columns = [
        F.max(when(col("other") == name, col("correlation"))).alias(name)
        for name in columns
    ]
    return mirrored.groupBy("variable").agg(*pivot_columns)


def select_outcome_correlations(pairs: DataFrame, outcome: str) -> DataFrame:
    """Select the ``correlations`` with the outcome and label their strength and direction."""
    correlation = col("correlation")
    return pairs.filter(
        (col("variable_b") == outcome) & (col("variable_a") != outcome)
    ).select(
        col("variable_a").alias("variable"),
        correlation,
        F.abs(correlation).alias("abs_correlation"),
        CORRELATION_STRENGTH.label(F.abs(correlation)).alias("strength"),
        direction(correlation).alias("direction"),
    )
