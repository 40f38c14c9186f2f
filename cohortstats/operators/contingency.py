"""Category frequencies and chi-square tests of independence.

Rows are pre-aggregated per category before any shuffle. Marginal totals come from joins on those counts,
so columns of any cardinality are supported.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from cohortstats.functions.bands import EFFECT_SIZE
from cohortstats.functions.columns import column, percent
from cohortstats.functions.tails import chi_square_p_value
from cohortstats.operators.lookup import null_safe_join
from cohortstats.operators.reshape import melt
from cohortstats.sources.workspace import checkpoint

CHI_SQUARE_TEST = "Chi-Square"


def category_counts(
    frame: DataFrame,
    columns: Sequence[str],
    outcome: str,
    by: Sequence[str] = (),
    repetitive: bool = False,
) -> DataFrame:
    """Count ``healthy`` and ``diseased`` rows per group, ``variable`` and ``category``. Null is a category.

    The result is checkpointed because every downstream computation reads it twice. Set ``repetitive``
    to pre-aggregate identical rows, which gives the same counts faster when there are many duplicates.
    """
    weighted = frame.withColumn("_rows", lit(1))
    if repetitive:
        weighted = frame.groupBy(
            *map(column, dict.fromkeys([*by, outcome, *columns]))
        ).agg(count("*").alias("_rows"))
    healthy, diseased = (
        F.sum(when(column(outcome) == code, col("_rows")).otherwise(0))
        for code in (0, 1)
    )
    return checkpoint(
        melt(weighted, columns, [*by, outcome, "_rows"], "string")
        .groupBy(*by, "variable", col("value").alias("category"))
        .agg(healthy.alias("healthy"), diseased.alias("diseased"))
    )


def _with_margins(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each category's ``count``, and its variable's ``all_healthy``, ``all_diseased`` and ``n``."""
    keys = [*by, "variable"]
    margins = counts.groupBy(*keys).agg(
        F.sum("healthy").alias("all_healthy"), F.sum("diseased").alias("all_diseased")
    )
    return null_safe_join(counts, margins, keys).selectExpr(
        "*", "healthy + diseased AS count", "all_healthy + all_diseased AS n"
    )


def frequencies(counts: DataFrame) -> DataFrame:
    """Return the ``count`` and ``percentage`` of each category in ``category_counts``."""
    return _with_margins(counts).select(
        "variable", "category", "count", percent("count", "n").alias("percentage")
    )


def contingency_cells(
    counts: DataFrame, outcome: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``observed`` and ``expected`` counts for each non-null category and each outcome that occurs."""
    return (
        _with_margins(counts.filter(col("category").isNotNull()), by)
        .selectExpr(
            "*",
            "stack(2, 0, healthy, all_healthy, 1, diseased, all_diseased) AS (code, observed, margin)",
        )
        .filter(col("margin") > 0)
        .select(
            *by,
            "variable",
            "category",
            col("code").alias(outcome),
            "observed",
            expr("double(count) * margin / n AS expected"),
        )
    )


def chi_square_tests(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Test each variable of ``category_counts`` for independence from the outcome.

    Yates' correction is applied to 2x2 tables. ``min_expected`` shows whether the expected cell counts
    are large enough for the test to be reliable.
    """
    tables = (
        contingency_cells(counts, "code", by)
        .groupBy(*by, "variable")
        .agg(
            expr("sum(observed) AS n"),
            expr("count(*) DIV (max(code) - min(code) + 1) AS height"),
            expr("max(code) - min(code) + 1 AS width"),
            expr("sum(pow(observed - expected, 2) / expected) AS plain"),
            expr(
                "sum(pow(greatest(abs(observed - expected) - 0.5D, 0D), 2) / expected) AS corrected"
            ),
            expr("min(expected) AS min_expected"),
        )
    )
    return _with_test_results(tables)


def pairwise_associations(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the chi-square test and Cramer's V for each pair of categorical columns, dropping nulls pairwise.

    Empty cells are never materialized: each contributes its expected count, and those sum to n minus
    the expected counts of the non-empty cells.
    """
    pair_keys = ["variable_a", "variable_b"]
    pair_structs = [
        struct(
            lit(a).alias("variable_a"),
            lit(b).alias("variable_b"),
            column(a).cast("string").alias("a"),
            column(b).cast("string").alias("b"),
        )
        for a, b in combinations(columns, 2)
    ]
    cells = checkpoint(
        frame.groupBy(*columns)
        .agg(count("*").alias("_rows"))
        .select("_rows", inline(array(*pair_structs)))
        .dropna(subset=["a", "b"])
        .groupBy(*pair_keys, "a", "b")
        .agg(F.sum("_rows").alias("observed"))
    )
    row_totals = cells.groupBy(*pair_keys, "a").agg(
        F.sum("observed").alias("row_total")
    )
    column_totals = cells.groupBy(*pair_keys, "b").agg(
        F.sum("observed").alias("column_total")
    )
    heights = row_totals.groupBy(*pair_keys).agg(
        count("*").alias("height"), F.sum("row_total").alias("n")
    )
    widths = column_totals.groupBy(*pair_keys).agg(count("*").alias("width"))
    tables = (
        cells.join(row_totals, [*pair_keys, "a"])
        .join(column_totals, [*pair_keys, "b"])
        .join(heights.join(widths, pair_keys), pair_keys)
        .withColumn("expected", expr("double(row_total) * column_total / n"))
        .groupBy(*pair_keys, "n", "height", "width")
        .agg(
            expr(
                "greatest(sum(pow(observed - expected, 2) / expected + (observed - expected)), 0D) AS plain"
            ),
            expr("max(abs(observed - expected)) AS gap"),
        )
        # In a 2x2 table, |observed - expected| is the same for all four cells.
        .withColumn(
            "corrected", expr("IF(gap > 0.5D, plain * pow(1 - 0.5D / gap, 2), 0D)")
        )
        .drop("gap")
    )
    return _with_test_results(tables)


def _with_test_results(tables: DataFrame) -> DataFrame:
    """Select each table's statistic by its degrees of freedom, and add the p-value and effect size."""
    statistic = col("chi2_statistic")
    dof = col("degrees_of_freedom")
    cramers_v = expr(
        "coalesce(sqrt(try_divide(chi2_statistic, double(n) * (least(height, width) - 1))), 0D)"
    )
    return (
        tables.withColumn(
            "degrees_of_freedom", expr("bigint(height - 1) * (width - 1)")
        )
        .selectExpr(
            "*",
            "CASE degrees_of_freedom WHEN 0 THEN 0D WHEN 1 THEN corrected ELSE plain END chi2_statistic",
        )
        .withColumns(
            {
                "p_value": chi_square_p_value(statistic, dof),
                "cramers_v": cramers_v,
                "effect_size": EFFECT_SIZE.label(cramers_v),
            }
        )
        .drop("height", "width", "plain", "corrected")
    )
