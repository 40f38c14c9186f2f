"""Tests that plans for skewed keys and large lookups match the default plans' results and spread work across tasks."""

import pytest
from hypothesis import HealthCheck, given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    spark_partition_id,
    struct,
)

from cohortstats.operators.lookup import Lookup, salt_skewed_keys
from cohortstats.operators.reshape import create_literal_df
from cohortstats.operators.running import (
    max_aggregate,
    with_row_index,
    with_running_aggregates,
    min_aggregate,
    total,
)
from cohortstats.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY, settings
from tests.support import assert_same_rows, values

KEYS = strategies.sampled_from(["hot", "hot", "", "z", None])
VALUES = strategies.none() | strategies.integers(-9, 9)


def make_skewed_df(spark, num_rows: int = 6000):
    """Return a DataFrame in which half of the rows have a null key."""
    return spark.range(0, num_rows, 1, 16).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id % 500) AS key"
    )


def max_partition_rows(df) -> int:
    return (
        df.groupBy(spark_partition_id())
        .agg(count(df.columns[-1]).alias("n"))
        .agg(F.max("n"))
        .first()[0]
    )


@hypothesis_settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(strategies.lists(strategies.tuples(KEYS, VALUES), min_size=20))
def test_range_partitioned_running_aggregates_match_window_functions(
    spark, as_if_large, rows
):
    df = create_literal_df(
        spark,
        [(*row, i) for i, row in enumerate(rows)],
        "key string, value int, turn int",
    )
    value = col("value")
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy(desc("turn")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    actual_df = with_running_aggregates(
        df,
        ["key"],
        [desc("turn")],
        before={"sum": total(value), "previous": min_aggregate(struct("turn", value))},
        overall={"all": total(value), "top": max_aggregate(value)},
    )
    expected_df = df.select(
        "*",
        coalesce(F.sum(value).over(preceding_window), lit(0)).alias("sum"),
        last(value).over(preceding_window).alias("previous"),
        coalesce(F.sum(value).over(key_window), lit(0)).alias("all"),
        F.max(value).over(key_window).alias("top"),
    )
    assert_same_rows(
        actual_df.withColumn("previous", col("previous.value")), expected_df
    )


def test_only_skewed_groups_are_split_into_task_sized_ranges(spark, as_if_large):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "32", ROWS_PER_TASK_KEY: "150"}
    ):
        result_df = with_row_index(make_skewed_df(spark), ["key"], ["id"], "place")
        assert (
            result_df.filter("place = id DIV IF(key IS NULL, 2, 500)").count() == 6000
        )
        assert max_partition_rows(result_df) < 1200
    range_sizes = values(
        spark.read.parquet(*result_df.inputFiles()).groupBy("_range").count(), "count"
    )
    assert sum(range_sizes) == 3000 and max(range_sizes) <= 150


def test_salting_handles_many_skewed_keys(spark):
    df = spark.range(0, 24_000, 1, 16).selectExpr("id % 1500 AS key")
    lookup_df = spark.range(1500).toDF("key")
    with settings(spark, {ROWS_PER_TASK_KEY: "4"}):
        salted_df, _ = salt_skewed_keys(df, lookup_df, ["key"])
    assert salted_df.groupBy("key", "_salt").count().agg(F.max("count")).first()[0] == 4


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, how):
    lookup_df = spark.range(100).selectExpr("nullif(id, 0) AS key", "id * 2 AS twice")
    with settings(spark, {ROWS_PER_TASK_KEY: "100"}):
        joined_dfs = [
            Lookup(lookup_df, broadcast).join(make_skewed_df(spark), ["key"], how)
            for broadcast in (False, True)
        ]
        assert_same_rows(*joined_dfs)


def test_join_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    lookup_df = spark.range(500).selectExpr("nullif(id, 0) AS key", "id AS found")
    assert (
        max_partition_rows(
            Lookup.stored(lookup_df).join(make_skewed_df(spark).drop("id"), ["key"])
        )
        < 1800
    )


def test_broadcast_threshold_uses_byte_size_not_row_count(spark):
    with settings(spark, {BROADCAST_BYTES_KEY: "5000"}):
        assert Lookup.stored(spark.range(10).selectExpr("'short' AS text")).small
        assert not Lookup.stored(
            spark.range(10).selectExpr("repeat('long', 200) AS text")
        ).small
