"""Duplicate detection and record deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from cohortstats.functions.columns import column, quote_identifier
from cohortstats.operators.lookup import Lookup, split_by_bloom_filter
from cohortstats.session import size_tasks_by_rows


def drop_exact_duplicates(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``key`` with ``columns``, assuming rows that share a key are exact duplicates.

    Grouping on all selected columns allows a hash aggregate, which removes duplicates before the shuffle.
    """
    return df.select(key, *[name for name in columns if name != key]).distinct()


def _best_per_key(
    df: DataFrame, key: str, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    quoted_names = [quote_identifier(name) for name in columns]
    null_count = " + ".join(f"int({name} IS NULL)" for name in quoted_names)
    nulls_last = ", ".join(f"{name} IS NULL, {name}" for name in quoted_names)
    best = df.groupBy(key).agg(
        expr(f"min(struct({null_count}, {nulls_last})) AS _best"), *extra_aggs
    )
    return best.selectExpr(
        quote_identifier(key),
        *[f"_best.{name}" for name in quoted_names],
        *best.columns[2:],
    )


def _split_duplicate_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split records with non-null keys into those with a known unique key and potential duplicates.

    Unique records skip the shuffle. If the duplicate key set is too large to broadcast, a Bloom filter
    is used, so a few unique records are also treated as potential duplicates.
    """
    keyed_df = df.dropna(subset=key).select(key, *df.drop(key).columns)
    with size_tasks_by_rows(df.sparkSession, df.count()):
        duplicate_keys = Lookup.computed(
            keyed_df.groupBy(key)
            .agg(count("*").alias("_rows"))
            .filter("_rows > 1")
            .select(key)
        )
    if not duplicate_keys.small:
        return split_by_bloom_filter(keyed_df, duplicate_keys.table, [key])
    return duplicate_keys.join(keyed_df, [key], "left_anti"), duplicate_keys.join(
        keyed_df, [key], "left_semi"
    )


def deduplicate_by_completeness(df: DataFrame, key: str) -> DataFrame:
    """Return the record with the fewest nulls for each non-null key.

    Ties go to the smallest record in column order, nulls last, so the result is independent of input order.
    """
    unique_df, duplicates_df = _split_duplicate_keys(df, key)
    return unique_df.union(_best_per_key(duplicates_df, key, duplicates_df.columns[1:]))


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Like ``deduplicate_by_completeness``, but add ``row_count`` and ``version_count`` (distinct records) per key."""
    unique_df, duplicates_df = _split_duplicate_keys(df, key)
    versions = duplicates_df.groupBy(*duplicates_df.columns).agg(
        count("*").alias("_copies")
    )
    count_exprs = F.sum("_copies").alias("row_count"), count("*").alias("version_count")
    best = _best_per_key(versions, key, duplicates_df.columns[1:], *count_exprs)
    return unique_df.selectExpr("*", "1L AS row_count", "1L AS version_count").union(
        best
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row, including a null indicator for each column."""
    values = [
        column(name).cast("string") if "map<" in dtype else column(name)
        for name, dtype in df.dtypes
    ]
    return xxhash64(*[part for value in values for part in (value.isNull(), value)])
