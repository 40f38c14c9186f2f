"""Data profiling for raw tables of any schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    sqrt,
)

from cohortstats.functions.columns import column, labelled_struct_array, percent
from cohortstats.functions.parsing import MISSING_TOKENS, is_missing, to_number
from cohortstats.operators.moments import MOMENTS_TYPE, moments, sample_variance
from cohortstats.operators.reshape import melt

SUMMARISED_TYPES = ("int", "bigint", "double")


def profile(
    df: DataFrame,
    count_tokens: tuple[str, ...] = MISSING_TOKENS,
    percent_tokens: tuple[str, ...] = ("",),
) -> DataFrame:
    """Return one row per column with its position, type, missing values and numeric summary, in a single scan.

    ``missing_count`` covers nulls and ``count_tokens``; ``missing_pct`` covers nulls and
    ``percent_tokens``. The summary covers the finite values of int, bigint and double columns.
    """
    numeric_cols, profile_exprs = [], {}
    for position, field in enumerate(df.schema, start=1):
        value = column(field.name)
        type_name = field.dataType.simpleString()
        summary = lit(None).cast(MOMENTS_TYPE)
        if type_name in SUMMARISED_TYPES:
            numeric_cols.append(
                to_number(value, field.dataType).alias(f"_number_{position}")
            )
            summary = moments(f"_number_{position}")
        profile_exprs[field.name] = [
            lit(position).alias("position"),
            lit(type_name).alias("data_type"),
            count_if(is_missing(value, field.dataType, count_tokens)).alias(
                "missing_count"
            ),
            count_if(is_missing(value, field.dataType, percent_tokens)).alias(
                "blank_count"
            ),
            summary.alias("summary"),
        ]
    return (
        df.select("*", *numeric_cols)
        .agg(
            count("*").alias("row_count"),
            labelled_struct_array("column_name", profile_exprs).alias("columns"),
        )
        .select("row_count", inline("columns"))
        .select(
            "column_name",
            "position",
            "data_type",
            "row_count",
            "missing_count",
            F.round(percent("blank_count", "row_count"), 2).alias("missing_pct"),
            col("summary.n").alias("value_count"),
            "summary.mean",
            sqrt(sample_variance("summary")).alias("std_dev"),
            "summary.min",
            "summary.max",
        )
    )


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values of each listed column, skipping columns not in ``df``.

    Null counts as a value. Ties are broken by value, nulls first.
    """
    existing_cols = [name for name in columns if name in df.columns]
    if not existing_cols:
        return df.sparkSession.createDataFrame(
            [], "variable string, rank int, value string, count bigint"
        )
    # Spark applies the row_number limit within each partition first, so the window stays small.
    frequency_window = Window.partitionBy("variable").orderBy(
        desc("count"), asc_nulls_first("value")
    )
    return (
        melt(df, existing_cols, [], "string")
        .groupBy("variable", "value")
        .count()
        .select(
            "variable",
            row_number().over(frequency_window).alias("rank"),
            "value",
            "count",
        )
        .filter(col("rank") <= k)
    )
