"""Near-duplicate detection using SimHash.

A document's fingerprint is the bitwise majority vote of its word shingle hashes. Documents are linked
when their fingerprints are within a small Hamming distance, and each connected component forms a group.
Fingerprints are deduplicated before the search, so exact copies add no search cost.
"""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64

from cohortstats.functions.columns import column
from cohortstats.llm.components import component_roots
from cohortstats.llm.golay import MAX_DISTANCE
from cohortstats.llm.hamming_join import find_near_duplicate_edges
from cohortstats.llm.texts import map_in_batches, text_or_empty
from cohortstats.operators.lookup import Lookup, salted_join
from cohortstats.sources.workspace import releasing, stage

SHINGLE_WORDS = 4

_SEED = 42
# Shingles are hashed and counted in blocks small enough for the per-bit counts to fit in uint16.
_BLOCK_SIZE = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit fingerprint of UTF-8 text.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles, including duplicates, are joined
    with spaces and hashed with XXH64. Text shorter than ``shingle_words`` forms a single shingle, and
    text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_scores = np.zeros(64, np.int64)
    while (block := np.fromiter(islice(hashes, _BLOCK_SIZE), "<u8")).size:
        bit_counts = (
            np.unpackbits(block.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_scores += 2 * bit_counts.astype(np.int64) - len(block)
    return int.from_bytes(
        np.packbits(bit_scores > 0, bitorder="little"), "little", signed=True
    )


def fingerprint(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the ``simhash`` of each full text, or 0 for null text."""
    return map_in_batches(
        text_or_empty(text).cast("binary"),
        "long",
        lambda: lambda texts: [
            simhash(content, shingle_words) for content in texts.to_pylist()
        ],
    )


def _group_near_duplicates(
    fingerprints: DataFrame, rank: Column, distance: int
) -> DataFrame:
    """Map each ``fingerprint`` in a staged table to its group's minimum ``rank`` (``winner``) and size (``rows``)."""
    nodes = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(rank).alias("winner"), count("*").alias("rows")
        )
    )
    roots = component_roots(find_near_duplicate_edges(nodes, distance)).toDF(
        "fingerprint", "root"
    )
    components = stage(
        nodes.join(roots.hint("merge"), "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    group_stats = components.groupBy("root").agg(
        F.min("winner").alias("winner"), F.sum("rows").alias("rows")
    )
    return salted_join(
        components.select("fingerprint", "root"), group_stats, ["root"]
    ).drop("root")


@releasing
def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id`` and ``group_size`` for each input row.

    The component id is the smallest id in the group, and is null only if all its ids are null. Null texts
    and texts with no words have fingerprint 0 and are linked like any other. Duplicate rows are
    returned and counted individually. Texts are read once and never shuffled.
    """
    fingerprints = stage(
        docs.select(
            column(key).alias("id"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    return salted_join(
        fingerprints,
        _group_near_duplicates(fingerprints, col("id"), distance),
        ["fingerprint"],
    ).select(
        col("id").alias(key),
        "fingerprint",
        col("winner").alias("component_id"),
        col("rows").alias("group_size"),
    )


@releasing
def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text, so
    documents with the same id can still be distinguished.
    """
    join_keys = ["id", "text_hash"]
    key_cols = [
        column(key).alias("id"),
        xxhash64(text_or_empty(text)).alias("text_hash"),
    ]
    fingerprints = stage(
        docs.select(*key_cols, fingerprint(text, shingle_words).alias("fingerprint"))
    )
    rank = struct(col("id").isNull().alias("unnamed"), *join_keys)
    duplicate_groups = _group_near_duplicates(fingerprints, rank, distance).filter(
        col("rows") > 1
    )
    # Keys of the rows to drop, plus keys of retained rows that have exact duplicates.
    duplicate_keys = stage(
        salted_join(fingerprints, duplicate_groups, ["fingerprint"], "inner")
        .groupBy(*join_keys, (rank == col("winner")).alias("wins"))
        .count()
        .filter(~col("wins") | (col("count") > 1))
    )
    rows = docs.select(struct("*").alias("row"), *key_cols)
    deduped = Lookup.stored(duplicate_keys.select(*join_keys)).join(
        rows, join_keys, "left_anti"
    )
    keys_to_restore = duplicate_keys.filter("wins").select(*join_keys)
    if not keys_to_restore.isEmpty():
        deduped = deduped.unionByName(
            Lookup.stored(keys_to_restore)
            .join(rows, join_keys, "left_semi")
            .dropDuplicates(join_keys)
        )
    return deduped.select("row.*")
