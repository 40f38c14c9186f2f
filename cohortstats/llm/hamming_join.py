"""Hamming-distance similarity join on 64-bit fingerprints, without materialising all pairs in a group."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64

from cohortstats.functions.columns import nested_literal
from cohortstats.llm.golay import MAX_DISTANCE, bit_patterns, golay_keys
from cohortstats.operators.lookup import Lookup
from cohortstats.session import SHUFFLE_PARTITIONS_KEY
from cohortstats.sources.workspace import stage

# Expected number of sampled rows for a bucket at the size limit. Sets the sampling rate for skew detection.
_SAMPLED_MEMBERS = 32


def _merged(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given pairs and return the smallest index in each item's connected component."""
    while (unmerged := labels[left] != labels[right]).any():
        left_roots = labels[left[unmerged]]
        right_roots = labels[right[unmerged]]
        np.minimum.at(
            labels,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def find_spanning_edges(
    keys: np.ndarray, fingerprints: np.ndarray, distance: int
) -> pa.RecordBatch:
    """Self-join rows on key and verify their Hamming distance. Rows must be sorted by key and fingerprint.

    Rows are compared at increasing offsets until their bucket is exhausted or forms one component.
    Each fingerprint emits at most one edge, to the smallest fingerprint connected to it in its bucket.
    """
    labels = np.arange(len(keys))
    bits = fingerprints.view(np.uint64)
    bucket_ids = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1]), [-1]])
    active = np.flatnonzero(keys[1:] == keys[:-1])
    offset = 1
    while active.size:
        matches = active[
            np.bitwise_count(bits[active] ^ bits[active + offset]) <= distance
        ]
        matches = matches[labels[matches] != labels[matches + offset]]
        if matches.size:
            labels = _merged(labels, matches, matches + offset)
            is_disconnected = np.zeros(len(keys), bool)
            is_disconnected[
                bucket_ids[1:-1][(labels[1:] != labels[:-1]) & (keys[1:] == keys[:-1])]
            ] = True
            active = active[is_disconnected[bucket_ids[active]]]
        offset += 1
        active = active[bucket_ids[active + offset] == bucket_ids[active]]
    non_roots = np.flatnonzero(fingerprints != fingerprints[labels])
    return pa.record_batch(
        [fingerprints[non_roots], fingerprints[labels[non_roots]]], ["node", "parent"]
    )


def _stream_bucket_edges(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Stream edges from a sorted partition, buffering only the last bucket, which may continue in the next batch."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.concatenate(
            [pending, [column.to_numpy() for column in batch.columns]], axis=1
        )
        last_bucket_start = np.searchsorted(rows[0], rows[0, -1])
        pending = rows[:, last_bucket_start:]
        yield find_spanning_edges(*rows[:, :last_bucket_start], distance)
    yield find_spanning_edges(*pending, distance)


def assign_buckets(nodes: DataFrame, distance: int, bucket_limit: int) -> DataFrame:
    """Return ``key`` and ``fingerprint`` rows such that any two fingerprints within ``distance`` share a key.

    Golay keys are used by default. Fingerprints in skewed buckets (over roughly ``bucket_limit`` rows)
    are instead keyed by every 64-bit word within half the distance. Matching fingerprints still share
    a midpoint key, and at most 2,081 fingerprints lie within that radius of any word. Skew is detected
    from a sample, which affects performance but never the result.
    """

    def explode_golay_keys(df: DataFrame) -> DataFrame:
        return df.select(
            explode(golay_keys(col("fingerprint"))).alias("key"), "fingerprint"
        )

    stride = max(bucket_limit // _SAMPLED_MEMBERS, 1)
    sampled = explode_golay_keys(
        nodes.filter(pmod(xxhash64("fingerprint"), lit(stride)) == 0)
    )
    skewed_keys = stage(
        sampled.groupBy("key")
        .count()
        .filter(col("count") * stride > bucket_limit)
        .select("key")
    )
    # Each fingerprint explodes into about 100 keys, so partitions sized by input bytes would be far too large.
    num_partitions = int(nodes.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    keyed = explode_golay_keys(
        nodes.select("fingerprint").repartition(num_partitions, "fingerprint")
    )
    if skewed_keys.isEmpty():
        return keyed

    skew_lookup = Lookup.stored(skewed_keys)
    flip_masks = (
        np.array(bit_patterns(64, (distance + 1) // 2), np.uint64)
        .view(np.int64)
        .tolist()
    )
    midpoints = (
        skew_lookup.join(keyed, ["key"], "left_semi")
        .select("fingerprint")
        .distinct()
        .select(
            "fingerprint",
            explode(nested_literal(flip_masks, "array<long>")).alias("flip"),
        )
        .select(col("fingerprint").bitwiseXOR(col("flip")).alias("key"), "fingerprint")
    )
    return skew_lookup.join(keyed, ["key"], "left_anti").unionByName(midpoints)


def find_near_duplicate_edges(
    nodes: DataFrame, distance: int = MAX_DISTANCE, bucket_limit: int = 4096
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent``, forming the same components as all pairs within ``distance``.

    ``nodes`` must be a materialised table with one row per ``fingerprint``.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {MAX_DISTANCE}")
    return (
        assign_buckets(nodes, distance, bucket_limit)
        .repartition("key")
        .sortWithinPartitions("key", "fingerprint")
        .mapInArrow(
            lambda batches: _stream_bucket_edges(batches, distance),
            "node long, parent long",
        )
    )
