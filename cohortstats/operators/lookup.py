"""Skew-tolerant joins to lookup tables of any size that have one or a few rows per key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from cohortstats.functions.columns import sum_columns, column
from cohortstats.session import get_broadcast_threshold, rows_per_task
from cohortstats.sources.workspace import checkpoint

# Per-row broadcast overhead on top of the values: a copy of the key, plus hash table slots.
_ROW_OVERHEAD_BYTES = 104
# Skewed keys are hashed into this many buckets, which caps the bucket table at about 20 MB.
_KEY_BUCKETS = 2**20
# Each key sets one bit in each 64-bit word of one Bloom filter block. The largest filter is about 20 MB.
_FILTER_WORDS = 7
_KEYS_PER_BLOCK = 32
_MOST_BLOCKS = 2**18


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a flat table's measured size is within the session's broadcast threshold."""
    string_bytes = [
        coalesce(octet_length(column(name)), lit(0))
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    row_bytes = sum_columns(string_bytes) + _ROW_OVERHEAD_BYTES + 8 * len(table.columns)
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(
        table.sparkSession
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared columns using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definite non-matches and candidate matches for ``table``, without shuffling them.

    The table's keys are broadcast as a null-safe Bloom filter of bounded size. The false positive rate
    is under 1% at 8 million keys and rises as the filter saturates.
    """
    key_schema = rows.select(*on).union(table.select(*on)).schema
    key_hash = xxhash64(
        *[column(field.name).cast(field.dataType) for field in key_schema]
    )
    num_blocks = min(2 ** (table.count() // _KEYS_PER_BLOCK).bit_length(), _MOST_BLOCKS)
    block_index = expr(f"shiftright(_key_hash, {6 * _FILTER_WORDS}) & {num_blocks - 1}")
    bit_masks = {
        f"_word_{n}": f"shiftleft(1L, int(shiftright(_key_hash, {6 * n}) & 63))"
        for n in range(_FILTER_WORDS)
    }
    words = [expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()]
    bloom_filter = checkpoint(
        table.select(key_hash.alias("_key_hash"))
        .groupBy(block_index.alias("_key_block"))
        .agg(*words)
    )

    probed = rows.withColumn("_key_hash", key_hash).join(
        broadcast(bloom_filter), block_index == col("_key_block"), "left"
    )
    may_match = expr(
        " AND ".join(
            f"(coalesce({word}, 0L) & {mask}) != 0" for word, mask in bit_masks.items()
        )
    )
    unmatched, candidates = (
        probed.filter(condition).drop("_key_hash", *bloom_filter.columns)
        for condition in (~may_match, may_match)
    )
    return unmatched, candidates


@dataclass(frozen=True)
class Lookup:
    """A lookup table of measured size. Uses a broadcast join if ``small``, otherwise a salted shuffle join."""

    table: DataFrame
    small: bool

    @classmethod
    def stored(cls, table: DataFrame) -> "Lookup":
        """Create a lookup from a table that is cheap to re-read."""
        return cls(table, fits_broadcast(table))

    @classmethod
    def computed(cls, table: DataFrame) -> "Lookup":
        """Create a lookup from a derived table, checkpointing it to avoid recomputation."""
        return cls.stored(checkpoint(table))

    def of_variable(self, name: str, column_mapping: Mapping[str, str]) -> "Lookup":
        """Filter a long-format lookup to one ``variable`` and rename the given columns."""
        rows = self.table.filter(col("variable") == name).drop("variable")
        return Lookup(rows.withColumnsRenamed(dict(column_mapping)), self.small)

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        """Join ``rows`` to the lookup table on shared columns using null-safe equality."""
        if self.small:
            return null_safe_join(rows, broadcast(self.table), on, how)
        if rows.isStreaming:
            # Micro-batch size bounds the rows per key, so no salting is needed.
            return null_safe_join(rows, self.table.hint("merge"), on, how)
        return salted_join(rows, self.table, on, how)

    def sparse_join(
        self, rows: DataFrame, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join rows that are cheap to re-read and mostly unmatched, without shuffling definite non-matches."""
        if self.small:
            return self.join(rows, on, how)
        unmatched, candidates = split_by_bloom_filter(rows, self.table, on)
        joined = self.join(candidates, on, how)
        return (
            joined
            if how in ("inner", "left_semi")
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )


@dataclass(frozen=True)
class HeavyKeys:
    """Skewed keys too large for one task, as a bounded table of hash ``buckets`` and the ``_tasks`` each needs.

    Any number of skewed keys is supported. A non-skewed key that shares a bucket is also split, which is harmless.
    """

    bucket: Column
    buckets: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, on: Sequence[str]) -> "HeavyKeys | None":
        """Detect skewed keys by counting rows per key with map-side aggregation. Return None if there are none."""
        keys = [
            column(field.name).try_cast(field.dataType)
            for field in rows.select(*on).schema
        ]
        bucket = pmod(xxhash64(lit(0), *keys), lit(_KEY_BUCKETS))
        task_counts = rows.groupBy(*on).agg(
            ceil(count("*") / rows_per_task(rows.sparkSession)).alias("_tasks")
        )
        skewed_keys = (
            task_counts.filter(col("_tasks") > 1)
            .select(bucket.alias("_bucket"), "_tasks")
            .repartition(1)
        )
        buckets = checkpoint(
            skewed_keys.groupBy("_bucket").agg(F.sum("_tasks").alias("_tasks"))
        )
        return None if buckets.isEmpty() else cls(bucket, buckets)

    def with_tasks(self, frame: DataFrame) -> DataFrame:
        """Add the ``_tasks`` count for each row's key, defaulting to 1 for non-skewed keys, without a shuffle."""
        joined = frame.join(
            broadcast(self.buckets), self.bucket == col("_bucket"), "left"
        )
        return joined.drop("_bucket").withColumn("_tasks", coalesce("_tasks", lit(1)))


def salt_skewed_keys(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    sized_by: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides of a join to spread skewed keys, replicating ``table`` rows per salt value."""
    skewed_keys = HeavyKeys.of(rows if sized_by is None else sized_by, on)
    if skewed_keys is None:
        return rows.withColumn("_salt", lit(0)), table.withColumn("_salt", lit(0))
    # Salting by partition ID also spreads exact duplicates, and is stable across task retries.
    left = skewed_keys.with_tasks(rows).withColumn(
        "_salt", pmod(spark_partition_id(), "_tasks")
    )
    right = skewed_keys.with_tasks(table).withColumn(
        "_salt", expr("explode(sequence(0L, _tasks - 1))")
    )
    return left.drop("_tasks"), right.drop("_tasks")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe sort-merge join on shared columns, salting keys that are skewed in ``rows``.

    Keys are counted first. If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same
    keys as ``sized_by``.
    """
    left, right = salt_skewed_keys(rows, table, on, sized_by)
    return null_safe_join(left, right.hint("merge"), [*on, "_salt"], how).drop("_salt")
