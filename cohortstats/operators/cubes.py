"""Aggregations over every subset of a set of dimensions.

Rows are pre-aggregated to their distinct combinations, so only those are expanded per grouping set.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    count_distinct,
    expr,
    lit,
    try_divide,
    when,
)

from cohortstats.functions.columns import column, quote_identifier
from cohortstats.operators.reshape import aggregate_grouping_sets, melt
from cohortstats.operators.strata import roll_up_totals, totals
from cohortstats.sources.workspace import checkpoint


def cube(
    frame: DataFrame,
    dimensions: Sequence[str],
    key: str,
    outcome: str,
    measures: Sequence[str],
) -> DataFrame:
    """Compute ``totals`` and the exact ``patient_count`` of distinct keys for every subset of the dimensions.

    ``grouped_by`` names the grouping set. Patients who appear in only one combination are summed directly;
    only the rest need a distinct count.
    """
    patient_totals = totals(frame, [*dimensions, key], outcome, measures)
    sums = [
        F.sum(name).alias(name)
        for name in patient_totals.columns[len(dimensions) + 1 :]
    ]
    # However many records a key has, it has at most one row per combination here.
    in_multiple_cells = F.count("*").over(Window.partitionBy(key)) > 1
    cells = (
        patient_totals.withColumn("_shared", when(in_multiple_cells, column(key)))
        .groupBy(*dimensions, "_shared")
        .agg((F.count(key) - F.count("_shared")).alias("_unshared"), *sums)
    )
    grouping_sets = {
        ",".join(subset) or "all": subset
        for size in range(len(dimensions), -1, -1)
        for subset in combinations(dimensions, size)
    }
    patient_count = (F.sum("_unshared") + count_distinct("_shared")).alias(
        "patient_count"
    )
    return aggregate_grouping_sets(
        cells, grouping_sets, patient_count, *sums, label="grouped_by"
    )


def frequent_itemsets(
    frame: DataFrame, columns: Sequence[str], outcome: str, min_support: float = 0.01
) -> DataFrame:
    """Find every set of 'column=value' items that occurs in at least a ``min_support`` fraction of rows.

    ``lift`` is the itemset's disease rate divided by the overall disease rate.
    """
    as_strings = frame.select(
        outcome, *[column(name).cast("string") for name in columns]
    )
    combination_totals = checkpoint(totals(as_strings, columns, outcome))
    total_rows, total_cases = (
        count or 0 for count in roll_up_totals(combination_totals, []).first()
    )
    is_frequent = col("total_count") >= math.ceil(
        total_rows * Fraction(str(min_support))
    )

    # A column has at most 1 / min_support frequent values, and only those can appear in a frequent itemset.
    frequent_items = (
        melt(combination_totals, columns, ["total_count"], "string")
        .groupBy("variable", "value")
        .agg(F.sum("total_count").alias("total_count"))
        .filter(is_frequent & col("value").isNotNull())
        .collect()
    )
    pruned_columns = {
        name: when(
            column(name).isin(
                [row.value for row in frequent_items if row.variable == name]
            ),
            column(name),
        )
        for name in columns
    }
    itemsets = roll_up_totals(combination_totals.withColumns(pruned_columns), columns)
    for position, name in enumerate(columns, start=1):
        value = quote_identifier(name)
        itemsets = itemsets.withColumn(
            name,
            expr(f"explode(IF({value} IS NULL, array(NULL), array({value}, NULL)))"),
        )
        # Re-aggregate every four columns to cap each step's fan-out at 16.
        if position % 4 == 0 or position == len(columns):
            itemsets = roll_up_totals(itemsets, columns)

    findings = array_compact(
        array(*[concat(lit(f"{name}="), column(name)) for name in columns])
    )
    return itemsets.filter(is_frequent & (F.size(findings) > 0)).select(
        array_join(findings, "; ").alias("findings"),
        F.size(findings).alias("set_size"),
        col("total_count").alias("row_count"),
        "disease_count",
        try_divide(
            col("disease_count") / col("total_count") * total_rows, lit(total_cases)
        ).alias("lift"),
    )
