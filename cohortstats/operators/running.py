"""Running aggregates over ordered groups of any size.

A window processes each group in a single task. That is the cheapest plan for small groups, so
``with_running_aggregates`` uses it after checking group sizes. Only groups too large for one task are
range-partitioned by sort order; each range is windowed independently and then combined with partial
aggregates from the other ranges.

Sum, min and max cover the common window functions: a running sum of ones is a row number, and the
maximum preceding ``struct(order..., value)`` is equivalent to ``lag``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from cohortstats.operators.lookup import HeavyKeys
from cohortstats.sources.workspace import stage

_GROUP, _RANGE = "_group", "_range"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value``. ``combine`` merges partial results, and ``empty`` is the default for no rows."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    empty: int | None = None

    def over(self, window: WindowSpec) -> Column:
        """Apply the aggregate over a window frame."""
        return coalesce(self.aggregate(self.value).over(window), lit(self.empty))


def total(value: Column) -> WindowAggregate:
    """Return a sum aggregate that defaults to 0 for an empty window."""
    return WindowAggregate(
        value, F.sum, lambda acc, x: acc + coalesce(x, lit(0)), empty=0
    )


def max_aggregate(value: Column) -> WindowAggregate:
    """Return a max aggregate that ignores nulls."""
    return WindowAggregate(value, F.max, greatest)


def min_aggregate(value: Column) -> WindowAggregate:
    """Return a min aggregate that ignores nulls."""
    return WindowAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    before: Mapping[str, WindowAggregate],
    overall: Mapping[str, WindowAggregate] | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a column per aggregate: ``before`` over the group's preceding rows, ``overall`` over the whole group.

    Rows are grouped by ``keys`` with null-safe equality. ``order_by`` should be unique within a
    group. Computing group sizes takes an extra scan of the keys; if ``df`` is expensive, checkpoint it
    or pass a cheaper DataFrame whose groups are at least as large as ``sized_by``.
    """
    overall = overall or {}
    heavy_keys = HeavyKeys.of(df if sized_by is None else sized_by, keys)
    if heavy_keys is None:
        return _apply_windows(df, keys, order_by, before, overall)
    # Range bounds are estimates, so double the partition count to leave headroom.
    num_partitions = 2 * heavy_keys.buckets.agg(F.sum("_tasks")).first()[0]
    small_df, large_df = (
        heavy_keys.with_tasks(df).filter(f"_tasks {cond}").drop("_tasks")
        for cond in ("= 1", "> 1")
    )
    large_result_df = _apply_range_partitioned_windows(
        large_df, keys, order_by, before, overall, num_partitions
    )
    return _apply_windows(small_df, keys, order_by, before, overall).unionByName(
        large_result_df
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a zero-based row index within each group."""
    return with_running_aggregates(df, keys, order_by, before={name: total(lit(1))})


def _apply_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    before: Mapping[str, WindowAggregate],
    overall: Mapping[str, WindowAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {name: agg.over(preceding_window) for name, agg in before.items()}
        | {name: agg.over(full_window) for name, agg in overall.items()}
    )


def _apply_range_partitioned_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    before: Mapping[str, WindowAggregate],
    overall: Mapping[str, WindowAggregate],
    num_partitions: int,
) -> DataFrame:
    aggregates = {**before, **overall}
    group_key = struct(lit(0).alias("all"), *keys)
    # Range bounds are sampled, so materialise the rows to keep the partitioning stable across retries.
    staged_df = stage(
        df.repartitionByRange(num_partitions, *keys, *order_by).withColumn(
            _RANGE, spark_partition_id()
        )
    )

    # Only the last group of a range can extend into the next, so both broadcasts below hold at most
    # two rows per range.
    boundary_groups = (
        staged_df.groupBy(_RANGE).agg(F.max(group_key).alias(_GROUP)).select(_GROUP)
    )
    partials_df = (
        staged_df.withColumn(_GROUP, group_key)
        .join(broadcast(boundary_groups), _GROUP, "left_semi")
        .groupBy(_GROUP, _RANGE)
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
    )
    window = Window.partitionBy(_GROUP).orderBy(_RANGE)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = partials_df.select(
        _GROUP,
        _RANGE,
        struct(
            *[
                agg.aggregate(col(name))
                .over(preceding_window if name in before else full_window)
                .alias(name)
                for name, agg in aggregates.items()
            ]
        ).alias("_carried"),
    )

    carry = col("_carried")
    return (
        _apply_windows(staged_df, [*keys, _RANGE], order_by, before, overall)
        .withColumn(_GROUP, group_key)
        .join(broadcast(carry_df), [_GROUP, _RANGE], "left")
        .withColumns(
            {name: agg.combine(col(name), carry[name]) for name, agg in before.items()}
            | {name: coalesce(carry[name], col(name)) for name in overall}
        )
        .drop(_GROUP, _RANGE, "_carried")
    )
