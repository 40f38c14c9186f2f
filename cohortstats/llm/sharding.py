"""Shard records using fixed virtual slots.

Each record's key is hashed to one of thousands of slots, and that assignment never changes. A small
versioned map assigns slots to shards. Rebalancing or changing the shard count updates the map, so only
records in reassigned slots have to move.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from cohortstats.functions.columns import nested_literal
from cohortstats.llm.texts import text_or_empty, unique_column_name
from cohortstats.operators.lookup import Lookup
from cohortstats.operators.running import with_row_index
from cohortstats.session import rows_per_task
from cohortstats.sources import files
from cohortstats.sources.workspace import releasing, stage

NUM_VIRTUAL_SLOTS = 8192

_RECORD_HEADER_BYTES = 8
_VERSION_FILE_RE = re.compile(r"version-(\d+)\.json")


def record_size(text: str = "text") -> Column:
    """Return the record size in bytes: the UTF-8 text length (0 if null) plus a header."""
    return octet_length(text_or_empty(text)).cast("long") + _RECORD_HEADER_BYTES


def virtual_slot(key: Column, slots: int) -> Column:
    """Hash a key to its slot. Null is treated like any other key."""
    return pmod(xxhash64(key), lit(slots)).cast("int")


@dataclass(frozen=True)
class SlotLoads:
    """Row and byte counts per slot."""

    rows: np.ndarray
    bytes: np.ndarray

    @classmethod
    def measure(
        cls,
        records: DataFrame,
        key: Column,
        size: Column,
        slots: int = NUM_VIRTUAL_SLOTS,
    ) -> "SlotLoads":
        """Sum over all records with map-side aggregation, collecting one row per slot. Null sizes count as 0."""
        totals = records.groupBy(virtual_slot(key, slots)).agg(
            count("*"), coalesce(F.sum(size), lit(0))
        )
        loads = np.zeros((2, slots), np.int64)
        for slot, row_count, total_bytes in totals.collect():
            loads[:, slot] = row_count, total_bytes
        return cls(*loads)


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping. ``owners`` holds each slot's shard, from 0 to ``shards`` - 1."""

    version: int
    shards: int
    owners: tuple[int, ...]

    @classmethod
    def balanced(cls, loads: SlotLoads, num_shards: int) -> "SlotMap":
        """Create the initial map, with shards of nearly equal size in bytes."""
        return cls(0, 0, (-1,) * len(loads.bytes)).rebalanced(loads, num_shards)

    def rebalanced(
        self, loads: SlotLoads, num_shards: int | None = None, tolerance: float = 0.005
    ) -> "SlotMap":
        """Return the next version for new loads or a new shard count, moving only as many slots as needed.

        Unassigned slots go to the least-loaded shard, largest first. Slots then move from the most-loaded
        shard to the least-loaded until the gap is within ``tolerance`` times the mean or no move reduces it.
        """
        num_shards = self.shards if num_shards is None else num_shards
        if num_shards < 1 or len(loads.bytes) != len(self.owners):
            raise ValueError(
                "a map needs at least one shard, and its number of slots is fixed"
            )
        owners, sizes = np.array(self.owners), loads.bytes
        assigned = (owners >= 0) & (owners < num_shards)
        shard_bytes = np.bincount(owners[assigned], sizes[assigned], num_shards).astype(
            float
        )
        for slot in sorted(np.flatnonzero(~assigned), key=lambda slot: -sizes[slot]):
            owners[slot] = shard_bytes.argmin() if sizes[slot] else slot % num_shards
            shard_bytes[owners[slot]] += sizes[slot]

        mean = shard_bytes.mean()
        while (gap := np.ptp(shard_bytes)) > tolerance * mean:
            most_loaded = shard_bytes.argmax()
            least_loaded = shard_bytes.argmin()
            candidates = np.flatnonzero(
                (owners == most_loaded) & (sizes > 0) & (sizes < gap)
            )
            if not candidates.size:
                break
            target_bytes = min(
                shard_bytes[most_loaded] - mean, mean - shard_bytes[least_loaded]
            )
            slot = candidates[np.abs(sizes[candidates] - target_bytes).argmin()]
            owners[slot] = least_loaded
            shard_bytes[[most_loaded, least_loaded]] += -sizes[slot], sizes[slot]
        return SlotMap(self.version + 1, num_shards, tuple(owners.tolist()))

    def shard_of(self, key: Column) -> Column:
        """Return the shard assigned to a key."""
        return nested_literal(self.owners, "array<int>")[
            virtual_slot(key, len(self.owners))
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to a folder. Existing versions are kept and never overwritten."""
        path = files.child(folder, f"version-{self.version}.json")
        if files.exists(spark, path):
            raise FileExistsError(path)
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load a saved version. By default, return the latest, or None if the folder has no versions."""
        if version is None:
            matches = map(_VERSION_FILE_RE.fullmatch, files.list_dir(spark, folder))
            versions = [int(match[1]) for match in matches if match]
            return cls.load(spark, folder, max(versions)) if versions else None
        data = files.read_json(spark, files.child(folder, f"version-{version}.json"))
        return cls(data["version"], data["shards"], tuple(data["owners"]))


@releasing
def with_unique_key(records: DataFrame, key: Column, order: Sequence[str]) -> DataFrame:
    """Add a salted ``unique_key`` that spreads any number of records with the same key across slots.

    The first record by ``order`` keeps the original key's slot, because hashing ignores its null salt.
    Only records with duplicate keys are staged and sorted.
    """
    key_col, row_id_col, salt_col = (
        unique_column_name(records, prefix) for prefix in ("_key", "_number", "_repeat")
    )
    keyed = records.withColumn(key_col, key)
    duplicate_keys = Lookup.computed(
        keyed.groupBy(key_col).count().filter(col("count") > 1).select(key_col)
    )
    unique_rows = duplicate_keys.join(keyed, [key_col], "left_anti").withColumn(
        salt_col, lit(0)
    )
    # Once staged, the row id is a stable tiebreaker, so even exact duplicates can be range-partitioned.
    duplicates = stage(
        duplicate_keys.join(keyed, [key_col], "left_semi").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    salted = stage(
        with_row_index(duplicates, [key_col], [*order, row_id_col], salt_col).drop(
            row_id_col
        )
    )
    unique_key = struct(
        col(key_col).alias("key"), nullif(col(salt_col), lit(0)).alias("repeat")
    )
    return (
        unique_rows.union(salted)
        .withColumn("unique_key", unique_key)
        .drop(key_col, salt_col)
    )


def shard_records(
    records: DataFrame,
    key: Column,
    size: Column,
    num_shards: int,
    map_folder: str,
    slots: int = NUM_VIRTUAL_SLOTS,
) -> DataFrame:
    """Add each record's ``virtual_slot``, ``shard`` and ``position`` within the shard, contiguous from 0.

    The latest map in ``map_folder`` is rebalanced for these records, or an initial map is created, and
    any change is saved as a new version. Records within a shard are ordered by slot and key.
    Records with equal keys, including nulls, share a slot and have consecutive positions. If a hot
    key could exceed one shard's share, use ``with_unique_key`` to avoid skew.
    The result is range-partitioned by shard and position.
    """
    spark = records.sparkSession
    saved_map = SlotMap.load(spark, map_folder)
    slots = len(saved_map.owners) if saved_map else slots
    loads = SlotLoads.measure(records, key, size, slots)
    slot_map = (
        saved_map.rebalanced(loads, num_shards)
        if saved_map
        else SlotMap.balanced(loads, num_shards)
    )
    if not saved_map or (saved_map.shards, saved_map.owners) != (
        num_shards,
        slot_map.owners,
    ):
        slot_map.save(spark, map_folder)

    # Precompute each slot's offset in its shard, so slots are indexed independently and no task gets a whole shard.
    shard_row_counts = [0] * num_shards
    slot_offsets = []
    for owner, row_count in zip(slot_map.owners, loads.rows.tolist()):
        slot_offsets.append(shard_row_counts[owner])
        shard_row_counts[owner] += row_count
    payload = records.drop("virtual_slot", "shard", "position")
    slotted = records.select(
        struct(payload["*"]).alias("row"),
        key.alias("key"),
        virtual_slot(key, slots).alias("slot"),
    )
    slotted = slotted.withColumn("shard", slot_map.shard_of(col("key")))
    if loads.rows.max() <= rows_per_task(spark):
        # Row indexing reuses the range partitioning on whole slots, so records are shuffled only once.
        indexed = with_row_index(
            slotted.repartitionByRange("shard", "slot"),
            ["shard", "slot"],
            ["key"],
            "place",
        )
    else:
        indexed = with_row_index(
            slotted, ["slot"], ["key"], "place"
        ).repartitionByRange("shard", "slot", "place")
    return indexed.select(
        "row.*",
        col("slot").alias("virtual_slot"),
        "shard",
        (nested_literal(slot_offsets, "array<long>")[col("slot")] + col("place")).alias(
            "position"
        ),
    )


def records_to_move(
    records: DataFrame, key: Column, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the records whose shard differs between two map versions, with ``from_shard`` and ``to_shard``."""
    moves = records.withColumns(
        {"from_shard": old_map.shard_of(key), "to_shard": new_map.shard_of(key)}
    )
    return moves.filter(col("from_shard") != col("to_shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``shard_records`` output to a new folder as Parquet, in ``shard=<n>`` partitions sorted by position."""
    sharded.sortWithinPartitions("shard", "position").write.parquet(
        path, partitionBy="shard"
    )
