"""The versioned, merge-on-read study table, updated by batches of changes.

Records are hash-partitioned by key. A batch reads only the partitions that contain its keys and writes
a delta of added and removed rows. Every few batches, the deltas are compacted into the affected
partitions, so read and write costs do not grow with the length of the history. Deletes are kept as
tombstones so that older, late-arriving changes are still detected as stale.
"""

import math
from collections.abc import Callable, Collection, Mapping
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cohortstats.operators.bundles import rebalanced
from cohortstats.operators.changes import CHANGE_ORDER, get_latest_changes
from cohortstats.operators.lookup import Lookup, split_by_bloom_filter
from cohortstats.session import rows_per_task, settings
from cohortstats.sources import files
from cohortstats.sources.batches import BatchTable
from cohortstats.sources.workspace import checkpoint, releasing

_PARTITION_COLUMN = "part"
# Maximum number of partitions a task writes concurrently before falling back to sorting rows by partition.
_MAX_OPEN_PARTITIONS = 32
# A compaction that does not shuffle unchanged rows adds a file per partition. At this count, all rows are rebalanced.
_FILES_PER_PARTITION = 8


class StudyTable:
    """A table of raw records, each with the ``change_id`` that wrote it (null for the initial load).

    Version 0 is the initial load, and each batch of changes creates a higher version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        columns: list[str],
        fold_every: int = 8,
    ) -> None:
        self.spark = spark
        self.key = key
        self.columns = columns
        self.fold_every = fold_every
        self._parts = BatchTable(spark, files.child(path, "records"))
        self._differences = BatchTable(spark, files.child(path, "changes"))

    def create(self, records: DataFrame) -> None:
        """Write version 0 in partitions of about ``rows_per_task`` rows. No-op if the table already exists."""
        if self._parts.newest() is None:
            num_partitions = max(
                math.ceil(records.count() / rows_per_task(self.spark)), 1
            )
            # Changes never match a null key, so those records can go in any partition.
            partition_id = when(
                col(self.key).isNull(), spark_partition_id() % num_partitions
            ).otherwise(self._part_of_key(num_partitions))
            change_defaults = (
                "bigint(NULL) AS changed_at",
                "bigint(NULL) AS change_id",
                "false AS is_delete",
            )
            df = records.select(
                *self.columns,
                *map(expr, change_defaults),
                partition_id.alias(_PARTITION_COLUMN),
            )
            with (
                rebalanced(df, _PARTITION_COLUMN)
                if num_partitions > 1
                else nullcontext(df)
            ) as balanced_df:
                self._write_parts(balanced_df, 0, num_partitions, {})

    def version(self, before: float = math.inf) -> int:
        """Return the latest version, optionally limited to versions less than ``before``."""
        return self._differences.newest(before) or 0

    @releasing
    def apply(self, changes: DataFrame, version: int) -> None:
        """Commit a batch of changes as a new version. A change applies only if it is the latest seen for its key.

        Reapplying a batch is a no-op, but passing unapplied changes for an existing version raises ``ValueError``.
        """
        latest_version = self.version()
        if self._differences.has(version):
            if not self.holds(changes, version):
                raise ValueError(
                    f"version {version} exists already, without some of these changes"
                )
        elif version <= latest_version:
            raise ValueError(
                f"version {version} would precede the table's newest version"
            )
        else:
            self._differences.write(self._effect(changes, latest_version), version)
            if len(self._unfolded(version)) >= self.fold_every:
                self.compact()

    def holds(self, changes: DataFrame, version: int) -> bool:
        """Return whether ``version`` already reflects all of ``changes``."""
        return self._effect(changes, version).isEmpty()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        df = self._rows(self.version() if version is None else version)
        return df.filter(~col("is_delete")).select(*self.columns, "change_id")

    def difference(self, version: int) -> DataFrame:
        """Return a version's delta, with ``weight`` 1 for added rows and -1 for removed rows."""
        return (
            self._differences.read([version])
            .filter(~col("is_delete"))
            .select(*self.columns, "change_id", "weight")
        )

    @releasing
    def compact(self) -> None:
        """Rewrite the changed partitions so that reading the latest version is a plain scan."""
        version = self.version()
        if uncompacted_versions := self._unfolded(version):
            layout = self._layout(version)
            compacted = self._folded(
                version, self._differences.read(uncompacted_versions), layout["parts"]
            )
            self._write_parts(compacted, version, layout["parts"], layout["owners"])

    def _folded(
        self, version: int, deltas: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Return the rows and tombstones of the partitions affected by ``deltas``, each colocated in a few tasks."""
        affected_partitions = self._touched(deltas)
        if num_partitions == 1:
            return self._rows(version, affected_partitions)
        stored = self._written(version, affected_partitions)
        is_fragmented = len(stored.inputFiles()) - len(
            deltas.inputFiles()
        ) >= _FILES_PER_PARTITION * len(affected_partitions)
        if is_fragmented or stored.count() <= rows_per_task(self.spark):
            return self._rows(version, affected_partitions).hint(
                "rebalance", _PARTITION_COLUMN
            )
        # Unchanged rows are already colocated, so they need no shuffle.
        unchanged, maybe_changed = split_by_bloom_filter(stored, deltas, [self.key])
        return unchanged.union(
            self._still_there(maybe_changed, version, Lookup.join).hint(
                "rebalance", _PARTITION_COLUMN
            )
        )

    def _effect(self, changes: DataFrame, version: int) -> DataFrame:
        """Compute the rows and tombstones that ``changes`` would add to or remove from a version, with their ``weight``."""
        partition_id = self._part_of_key(self._layout(version)["parts"])
        changed_at_micros = unix_micros(col("changed_at").cast("timestamp"))
        incoming = checkpoint(
            get_latest_changes(changes, self.key, self.columns).withColumns(
                {"changed_at": changed_at_micros, _PARTITION_COLUMN: partition_id}
            )
        )
        incoming_lookup = Lookup.stored(
            incoming.select(
                self.key, *[col(name).alias(f"_{name}") for name in CHANGE_ORDER]
            )
        )
        is_stale = expr(
            "struct(changed_at, change_id) >= struct(_changed_at AS changed_at, _change_id AS change_id)"
        )
        stored = self._written(version, self._touched(incoming))
        matched = incoming_lookup.sparse_join(stored, [self.key], "inner").select(
            *stored.columns, is_stale.alias("_stale")
        )
        # Without the checkpoint, Spark would run the anti-join for removed rows first, against all stored rows.
        live_matches = self._still_there(checkpoint(matched), version, Lookup.join)
        added = incoming.join(
            live_matches.filter("_stale"), self.key, "left_anti"
        ).select(*stored.columns, lit(1))
        return added.union(
            live_matches.filter("NOT _stale").select(*stored.columns, lit(-1))
        ).toDF(*stored.columns, "weight")

    def _rows(
        self, version: int, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Return a version's rows and tombstones in the given partitions (default: all)."""
        return self._still_there(
            self._written(version, partition_ids), version, Lookup.sparse_join
        )

    def _written(
        self, version: int, partition_ids: Collection[int] | None
    ) -> DataFrame:
        """Return the same rows as ``_rows``, plus those removed since the last compaction."""
        layout = self._layout(version)
        partition_paths = [
            files.child(
                self._parts.folder(partition_version),
                f"{_PARTITION_COLUMN}={partition_id}",
            )
            for partition_id, partition_version in layout["owners"].items()
            if partition_ids is None or int(partition_id) in partition_ids
        ]
        schema = StructType.fromJson(layout["schema"])
        reader = self.spark.read.schema(schema).option("basePath", self._parts.path)
        base_df = reader.parquet(*partition_paths).select(schema.names)
        if not (uncompacted_versions := self._unfolded(version)):
            return base_df
        return base_df.union(
            self._differences.read(uncompacted_versions)
            .filter("weight > 0")
            .drop("weight")
        )

    def _still_there(
        self, df: DataFrame, version: int, join_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        """Filter out rows removed since the last compaction, using the ``Lookup`` method ``join_fn`` for the anti-join."""
        if not (uncompacted_versions := self._unfolded(version)):
            return df
        removed = (
            self._differences.read(uncompacted_versions)
            .filter("weight < 0")
            .select(self.key, "change_id")
            .distinct()
        )
        return join_fn(Lookup.stored(removed), df, removed.columns, "left_anti")

    def _write_parts(
        self,
        df: DataFrame,
        version: int,
        num_partitions: int,
        partition_versions: Mapping[str, int],
    ) -> None:
        """Write complete partitions and record which version holds the latest copy of each partition."""
        batch_path = self._parts.folder(version)
        with settings(
            self.spark,
            {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_PARTITIONS)},
        ):
            df.write.parquet(
                batch_path, mode="overwrite", partitionBy=_PARTITION_COLUMN
            )
        written_partitions = [
            name.partition("=")[2]
            for name in files.list_dir(self.spark, batch_path)
            if name.startswith(_PARTITION_COLUMN)
        ]
        self._parts.commit(
            version,
            df.schema,
            parts=num_partitions,
            owners={**partition_versions, **dict.fromkeys(written_partitions, version)},
        )

    def _layout(self, version: int) -> dict:
        return self._parts.notes(self._parts.newest(before=version + 1))

    def _unfolded(self, version: int) -> list[int]:
        return self._differences.batches(
            after=self._parts.newest(before=version + 1), before=version + 1
        )

    def _part_of_key(self, num_partitions: int) -> Column:
        return pmod(xxhash64(col(self.key).cast("string")), lit(num_partitions)).cast(
            "int"
        )

    @staticmethod
    def _touched(df: DataFrame) -> set[int]:
        return {
            partition_id
            for (partition_id,) in df.select(_PARTITION_COLUMN).distinct().collect()
        }
