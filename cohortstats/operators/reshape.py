"""Helpers for reshaping, formatting and rolling up DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import create_map, grouping_id, inline, lit
from pyspark.sql.types import StructType

from cohortstats.functions.columns import (
    column,
    nested_literal,
    quote_identifier,
    round_half_up,
)


def melt(
    df: DataFrame, value_cols: Sequence[str], id_cols: Sequence[str], data_type: str
) -> DataFrame:
    """Unpivot ``value_cols`` into ``variable`` and ``value`` columns, preserving nulls."""
    typed_df = df.select(
        *id_cols, *[column(name).cast(data_type).alias(name) for name in value_cols]
    )
    return typed_df.unpivot(
        list(id_cols),
        [quote_identifier(name) for name in value_cols],
        "variable",
        "value",
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame, e.g. of model coefficients, as a plan literal that needs no Python workers."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(records, f"array<{row_type.simpleString()}>"))
    )


def add_missing_variables(
    results_df: DataFrame, columns: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add a row for each variable without results, with 0 in the ``counts`` columns and null elsewhere."""
    variables_df = create_literal_df(
        results_df.sparkSession, zip(columns), "variable string"
    )
    return variables_df.join(results_df, "variable", "left").fillna(0, list(counts))


def round_columns(
    df: DataFrame, cols_by_scale: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Round half up for presentation. ``cols_by_scale`` maps a number of decimal places to column names."""
    return df.withColumns(
        {
            name: round_half_up(column(name), scale)
            for scale, names in cols_by_scale.items()
            for name in names
        }
    )


def aggregate_grouping_sets(
    df: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    *aggregates: Column,
    label: str = "level",
) -> DataFrame:
    """Aggregate over named grouping sets, storing each set's name in the column ``label``.

    Keys outside a set are null. Every input row is replicated per set, so pass pre-aggregated rows.
    """
    keys = list(
        dict.fromkeys(
            key for group_keys in grouping_sets.values() for key in group_keys
        )
    )
    names_by_id = {
        sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in group_keys
        ): name
        for name, group_keys in grouping_sets.items()
    }
    name_map = create_map(
        *[lit(item) for entry in names_by_id.items() for item in entry]
    )
    grouped = df.groupingSets(
        [list(group_keys) for group_keys in grouping_sets.values()], *keys
    )
    result = grouped.agg(name_map[grouping_id().cast("int")].alias(label), *aggregates)
    return result.select(label, *[name for name in result.columns if name != label])


def with_grand_total(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Run ``aggregate_grouping_sets`` and add an 'all' total row, even for empty input. Scans ``df`` twice."""
    total_df = df.agg(lit("all").alias("level"), *aggregates)
    return aggregate_grouping_sets(df, grouping_sets, *aggregates).unionByName(
        total_df, allowMissingColumns=True
    )
