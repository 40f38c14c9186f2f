"""Missing-value counts and patterns. A value is missing if it is null, empty or exactly 'NA'."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    inline,
    when,
)

from cohortstats.functions.columns import column, labelled_struct_array, percent
from cohortstats.functions.parsing import is_missing
from cohortstats.operators.strata import totals
from cohortstats.sources.workspace import checkpoint


def _missing_indicators(df: DataFrame, fields: Sequence[str]) -> dict[str, Column]:
    schema = df.schema
    return {name: is_missing(column(name), schema[name].dataType) for name in fields}


def missing_by_group(df: DataFrame, fields: Sequence[str], group_col: str) -> DataFrame:
    """Return row and missing counts per group and field, with group and overall missing percentages."""
    count_exprs = {
        name: [count_if(indicator).alias("missing_count")]
        for name, indicator in _missing_indicators(df, fields).items()
    }
    counts = checkpoint(
        df.groupBy(group_col)
        .agg(
            count("*").alias("row_count"),
            labelled_struct_array("field_name", count_exprs).alias("fields"),
        )
        .select(group_col, "row_count", inline("fields"))
    )
    overall_rates = counts.groupBy("field_name").agg(
        percent(F.sum("missing_count"), F.sum("row_count")).alias("overall_missing_pct")
    )
    return counts.join(broadcast(overall_rates), "field_name").select(
        group_col,
        "field_name",
        "row_count",
        "missing_count",
        percent("missing_count", "row_count").alias("missing_pct"),
        "overall_missing_pct",
    )


def missing_patterns(
    df: DataFrame, fields: Sequence[str], site_col: str, outcome: str
) -> DataFrame:
    """Count the rows, diseased rows and sites for each combination of missing fields."""
    flag_cols = {name: f"_lacks_{i}" for i, name in enumerate(fields)}
    flagged = df.withColumns(
        {
            flag_cols[name]: indicator
            for name, indicator in _missing_indicators(df, fields).items()
        }
    )
    missing_names = array_compact(
        array(*[when(col(flag), name) for name, flag in flag_cols.items()])
    )
    return (
        totals(flagged, [*flag_cols.values(), site_col], outcome)
        .groupBy(missing_names.alias("_names"))
        .agg(
            F.sum("total_count").alias("row_count"),
            F.sum("disease_count").alias("disease_count"),
            count(site_col).alias("site_count"),
        )
        .selectExpr(
            "IF(size(_names) = 0, 'complete', array_join(_names, ',')) AS pattern",
            "size(_names) AS missing_fields",
            "row_count",
            "disease_count",
            "site_count",
        )
    )
