"""Enforce k-anonymity on released records by generalising their location."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cohortstats.operators.lookup import Lookup
from cohortstats.sources.workspace import checkpoint


def with_k_anonymous_location(
    df: DataFrame,
    hierarchy: Mapping[str, str | None],
    quasi_identifiers: Sequence[str],
    min_group_size: int,
) -> DataFrame:
    """Add the finest location ``level``, and its ``place``, at which each record is k-anonymous.

    A record qualifies when at least ``min_group_size`` records share its location and ``quasi_identifiers``.
    ``hierarchy`` maps each level, from finest to coarsest, to its location column, or to None to suppress
    the location. Each level groups only the records not released at a finer level, using null-safe equality.
    Both columns are null for a record that qualifies at no level. Levels are assigned on pre-aggregated
    counts, so the full records are never grouped.
    """
    keys = list(dict.fromkeys([*filter(None, hierarchy.values()), *quasi_identifiers]))
    null_string = lit(None).cast("string")
    counts_df = df.groupBy(*keys).agg(
        count("*").alias("_rows"),
        null_string.alias("level"),
        null_string.alias("place"),
    )
    for level, location_col in hierarchy.items():
        counts_df = checkpoint(counts_df)
        group_cols = [*filter(None, [location_col]), *quasi_identifiers]
        group_sizes_df = (
            counts_df.filter(col("level").isNull())
            .groupBy(*group_cols)
            .agg(F.sum("_rows").alias("_size"))
        )
        is_releasable = col("level").isNull() & (col("_size") >= min_group_size)
        updates = {
            "level": lit(level),
            "place": col(location_col) if location_col else null_string,
        }
        counts_df = (
            Lookup.stored(group_sizes_df)
            .join(counts_df, group_cols)
            .withColumns(
                {
                    name: when(is_releasable, value).otherwise(col(name))
                    for name, value in updates.items()
                }
            )
            .drop("_size")
        )
    return Lookup.computed(counts_df.drop("_rows")).join(df, keys)
