"""Exact deduplication that avoids shuffling large duplicate groups, using only built-in Spark functions.

A Misra-Gries sketch of the text digests finds heavy-hitter candidates, which are then counted exactly.
The canonical id of each confirmed heavy hitter is broadcast, so its duplicates are resolved map-side.
The remaining groups are all small and are shuffled by digest.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space, with
null treated as an empty string. The row with the smallest id is kept, with nulls sorted last. If rows
are fully identical, exactly one is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
)

from cohortstats.functions.columns import column
from cohortstats.llm.texts import text_or_empty
from cohortstats.session import SHUFFLE_PARTITIONS_KEY
from cohortstats.sources.workspace import checkpoint, releasing, stage

# Bounds on the number of sketch counters, which also cap the broadcast size at about 30 MB.
_FEWEST_COUNTERS, _MOST_COUNTERS = 2**12, 2**18
# A digest is guaranteed to be detected if its count is at least this factor * total rows / counters.
_HEAVY_HITTER_FACTOR = 8
# Per-task sketches are first merged in this many groups, so no single task reads them all.
_MERGE_PARTITIONS = 64


def text_digest(text: str = "text") -> Column:
    """Return the SHA-256 of the whitespace-normalised text as lowercase hex."""
    # The regex skips single spaces, which avoids nearly all replacements.
    return sha2(regexp_replace(text_or_empty(text), r"\s(?:\s+|(?<! ))", " "), 256)


def frequent_digests(digests_df: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` candidate frequent ``digest`` values, each with the ``total`` input row count.

    Spark's frequent-items sketch is the mergeable Misra-Gries summary (Anderson et al., "A
    high-performance algorithm for identifying frequent items in data streams", 2017): when full, it
    decrements all counters and evicts those that reach zero. Each task builds its own, so only
    sketches are shuffled. The count error is at most 3.5 / ``counters`` times the total row count.
    """
    sketch = expr(f"approx_top_k_accumulate(digest, {counters})")
    candidates = expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary, {counters}), {counters})"
    )
    return (
        digests_df.withColumn("merger", spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(count("*").alias("rows"), sketch.alias("summary"))
        .groupBy(lit("all"))
        .agg(F.sum("rows").alias("total"), candidates.alias("survivors"))
        .select("total", explode("survivors.item").alias("digest"))
    )


def find_heavy_hitters(
    digests_df: DataFrame, sort_key: Column, counters: int | None = None
) -> DataFrame:
    """Return each frequent ``digest`` with its exact count (``copies``) and minimum ``sort_key`` (``winner``).

    By default, ``counters`` scales with the number of shuffle partitions, so any digest not returned
    has fewer rows than an average partition.
    """
    if counters is None:
        target_counters = _HEAVY_HITTER_FACTOR * int(
            digests_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)
        )
        counters = min(max(target_counters, _FEWEST_COUNTERS), _MOST_COUNTERS)
    return checkpoint(
        digests_df.join(
            broadcast(checkpoint(frequent_digests(digests_df, counters))), "digest"
        )
        .groupBy("digest", "total")
        .agg(count("*").alias("copies"), F.min(sort_key).alias("winner"))
        .filter(col("copies") > greatest(col("total") / counters, lit(1)))
        .drop("total")
    )


def _dedup_rank(*tiebreaker_cols: str) -> Column:
    return struct(col("id").isNull().alias("unnamed"), "id", *tiebreaker_cols)


@releasing
def mark_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Flag duplicates, returning each row's id, canonical ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The texts are scanned once, and only ids and digests are staged or shuffled.
    """
    # Once materialised, this row id distinguishes otherwise identical rows.
    row_id = monotonically_increasing_id().alias("number")
    digests_df = stage(
        docs.select(column(key).alias("id"), text_digest(text).alias("digest"), row_id)
    )
    sort_key = _dedup_rank("number")
    heavy_hitters_df = broadcast(find_heavy_hitters(digests_df, sort_key, counters))
    digest_window = Window.partitionBy("digest")
    infrequent_df = digests_df.join(
        heavy_hitters_df, "digest", "left_anti"
    ).withColumns(
        {
            "copies": count("*").over(digest_window),
            "winner": F.min(sort_key).over(digest_window),
        }
    )
    return (
        digests_df.join(heavy_hitters_df, "digest")
        .unionByName(infrequent_df)
        .select(
            col("id").alias(key),
            col("winner.id").alias("keep_id"),
            col("copies").alias("group_size"),
            (col("number") == col("winner.number")).alias("kept"),
            col("digest").alias("text_sha256"),
        )
    )


@releasing
def drop_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Drop duplicate documents, leaving all columns unchanged. Ties on id keep the raw text that sorts first."""
    hashed_df = docs.select(
        struct("*").alias("row"),
        column(key).alias("id"),
        text_digest(text).alias("digest"),
    )
    heavy_hitters_df = find_heavy_hitters(
        stage(hashed_df.drop("row")), _dedup_rank(), counters
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(asc_nulls_last("id"), col("row")[text])
    )
    return (
        hashed_df.join(broadcast(heavy_hitters_df), "digest", "left")
        .filter(col("winner").isNull() | col("id").eqNullSafe(col("winner.id")))
        # Spark also applies this window group limit before the shuffle, pruning duplicates of a canonical row.
        .withColumn("place", row_number)
        .filter(col("place") == 1)
        .select("row.*")
    )
