"""Single-pass, fixed-memory approximate aggregations using Spark's mergeable sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from cohortstats.functions.columns import (
    column,
    labelled_struct_array,
    quote_identifier,
)
from cohortstats.operators.reshape import with_grand_total

# Per-partition sketches are first merged into this many groups, so no single task reads them all.
_MERGE_PARTITIONS = 512


def compute_approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
    rank_error: float = 0.002,
) -> DataFrame:
    """Approximate ``exact_quantiles``, returning values within ``rank_error * n`` ranks of the exact ones."""
    probs = lit(list(quantiles.values()))
    accuracy = math.ceil(1 / rank_error)
    agg_exprs = {
        name: [
            count(column(name)).alias("n"),
            percentile_approx(column(name), probs, accuracy).alias("found"),
        ]
        for name in columns
    }
    return (
        df.groupBy(*group_by)
        .agg(labelled_struct_array("variable", agg_exprs).alias("variables"))
        .select(*group_by, inline("variables"))
        .filter(col("n") > 0)
        .select(
            *group_by,
            "variable",
            "n",
            *[col("found")[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def build_hll_sketches(
    df: DataFrame, key_col: str, group_by: Sequence[str], precision: int = 14
) -> DataFrame:
    """Compute each group's row count (``delivery_count``) and a HyperLogLog ``sketch`` of its keys.

    The standard error is 1.04 / sqrt(2 ** precision), which is 0.8% by default.
    """
    sketch = hll_sketch_agg(key_col, precision).alias("sketch")
    return df.groupBy(*group_by).agg(count("*").alias("delivery_count"), sketch)


def estimate_distinct_counts(
    sketches: DataFrame, grouping_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Merge ``build_hll_sketches`` output per grouping set and overall, without rescanning the source rows."""
    return with_grand_total(
        sketches,
        grouping_sets,
        coalesce(F.sum("delivery_count"), lit(0)).alias("delivery_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("patient_estimate"),
    )


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.01,
    count_error: float = 0.002,
) -> DataFrame:
    """Return each column's values, as strings, that occur in at least ``min_share`` of rows, including null.

    ``estimated_count`` is accurate to within ``count_error`` times the row count, so values with a
    frequency up to ``2 * count_error`` below ``min_share`` may also be returned.
    """
    if not 0 < 2 * count_error < min_share:
        raise ValueError("count_error must be positive and less than half of min_share")
    # A frequent-items sketch tracking m values has an error of at most 3.5 / m times the row count.
    max_tracked = math.ceil(3.5 / count_error)
    top_k = min(max_tracked, math.ceil(1 / (min_share - 2 * count_error)))
    sketch_cols = {name: f"_sketch_{i}" for i, name in enumerate(columns)}
    final_aggs = {
        name: [
            expr(
                f"approx_top_k_estimate(approx_top_k_combine({sketch_col}, {max_tracked}), {top_k}) AS items"
            )
        ]
        for name, sketch_col in sketch_cols.items()
    }
    partial_aggs = [
        expr(
            f"approx_top_k_accumulate(string({quote_identifier(name)}), {max_tracked}) AS {sketch_col}"
        )
        for name, sketch_col in sketch_cols.items()
    ]
    return (
        df.withColumn("_merger", spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("_merger")
        .agg(count("*").alias("_rows"), *partial_aggs)
        .groupBy(lit("all"))
        .agg(
            F.sum("_rows").alias("row_count"),
            labelled_struct_array("column_name", final_aggs).alias("columns"),
        )
        .select("row_count", inline("columns"))
        .select("row_count", "column_name", inline("items"))
        .filter(col("count") >= (min_share - count_error) * col("row_count"))
        .selectExpr("column_name", "item AS value", "count AS estimated_count")
    )
