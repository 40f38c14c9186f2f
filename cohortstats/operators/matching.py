"""One-to-one matching within strata, without generating all candidate pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, row_number, struct, when

from cohortstats.functions.columns import column
from cohortstats.operators.lookup import HeavyKeys, Lookup
from cohortstats.operators.running import with_row_index
from cohortstats.session import size_tasks_by_rows
from cohortstats.sources.workspace import stage


def _rank_by_stratum(
    df: DataFrame, strata: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Rank each stratum's cases and controls in one partition, so pairing needs no further shuffle."""
    rank = row_number().over(Window.partitionBy(*strata, "_is_case").orderBy(*order_by))
    return df.repartition(*strata or [1]).withColumn("_place", rank)


def _rank_range_partitioned(
    df: DataFrame, strata: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Rank cases and controls in strata of any size, dropping unmatched rows before the pairing shuffle."""
    pair_count = least(count_if("_is_case"), count_if(~col("_is_case")))
    count_lookup = Lookup.computed(df.groupBy(*strata).agg(pair_count.alias("_pairs")))
    ranked = with_row_index(df, [*strata, "_is_case"], order_by, "_place")
    with_counts = (
        count_lookup.join(ranked, strata)
        if strata
        else ranked.withColumn("_pairs", count_lookup.table.scalar())
    )
    return (
        with_counts.filter("_place < _pairs")
        .drop("_pairs")
        .repartition(*strata, "_place")
    )


def _pair_by_rank(
    ranked: DataFrame, strata: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    def build_member_struct(condition: Column) -> Column:
        return struct(
            *[F.max(when(condition, column(name))).alias(name) for name in output_cols]
        )

    is_case = col("_is_case")
    return (
        ranked.groupBy(*strata, "_place")
        .agg(
            build_member_struct(is_case).alias("case"),
            build_member_struct(~is_case).alias("control"),
            count("*").alias("_members"),
        )
        .filter(col("_members") == 2)
        .drop("_place", "_members")
    )


def _match_all_strata(
    df: DataFrame,
    strata: Sequence[str],
    order_by: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    heavy_keys = HeavyKeys.of(df, strata)
    if heavy_keys is None:
        return _pair_by_rank(
            _rank_by_stratum(df, strata, order_by), strata, output_cols
        )
    unskewed, skewed = (
        heavy_keys.with_tasks(df).filter(f"_tasks {condition}").drop("_tasks")
        for condition in ("= 1", "> 1")
    )
    skewed_pairs = _pair_by_rank(
        _rank_range_partitioned(skewed, strata, order_by), strata, output_cols
    )
    return _pair_by_rank(
        _rank_by_stratum(unskewed, strata, order_by), strata, output_cols
    ).union(skewed_pairs)


def match_by_rank(
    df: DataFrame,
    strata: Sequence[str],
    is_case: Column,
    order_by: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Pair each stratum's k-th case with its k-th control, dropping unmatched rows.

    Returns the strata and two structs of ``output_cols``, ``case`` and ``control``. The result is
    materialised eagerly, and task size does not grow with the input row count.
    """
    required_cols = dict.fromkeys([*strata, *order_by, *output_cols])
    labelled = stage(
        df.select(*required_cols, is_case.alias("_is_case")).dropna(subset="_is_case")
    )
    with size_tasks_by_rows(labelled.sparkSession, labelled.count()):
        return stage(_match_all_strata(labelled, strata, order_by, output_cols))
