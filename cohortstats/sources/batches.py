"""Parquet tables written incrementally in numbered batches.

Each batch has its own directory, with a commit file that references the previous batch. A batch is
committed once the table's pointer file references it. As a result, an interrupted job leaves the table
unchanged, replaying a batch is idempotent, and finding recent batches never requires listing old ones.
Superseded batches are retained on disk for active readers.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from cohortstats.sources import files

_BATCH_PREFIX = "batch="
_COMMIT_FILE = "_commit.json"
_POINTER_FILE = "_newest.json"


@dataclass(frozen=True)
class BatchTable:
    """A table stored as batches under ``path``. Requires a single writer at a time and increasing batch ids."""

    spark: SparkSession
    path: str

    def folder(self, batch_id: int) -> str:
        """Return the directory of a batch."""
        return files.child(self.path, f"{_BATCH_PREFIX}{batch_id}")

    def newest(self, before: float = math.inf) -> int | None:
        """Return the latest committed batch id less than ``before``, or None if there is none."""
        return next(
            (batch_id for batch_id in self._backwards() if batch_id < before), None
        )

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return self.newest(before=batch_id + 1) == batch_id

    def batches(self, after: float = -math.inf, before: float = math.inf) -> list[int]:
        """Return the committed batch ids strictly between ``after`` and ``before``, in ascending order."""
        return sorted(
            batch_id
            for batch_id in takewhile(
                lambda batch_id: batch_id > after, self._backwards()
            )
            if batch_id < before
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit a batch, overwriting output from a failed attempt. No-op if already committed."""
        if not self.has(batch_id):
            df.write.parquet(self.folder(batch_id), mode="overwrite")
            self.commit(batch_id, df.schema)

    def commit(self, batch_id: int, schema: StructType, **metadata: object) -> None:
        """Commit the files in a batch's directory, making them visible to readers."""
        previous_id = self.newest()
        if previous_id is not None and batch_id <= previous_id:
            raise ValueError(
                f"batch {batch_id} would precede batch {previous_id} of {self.path}"
            )
        metadata |= {"schema": schema.jsonValue(), "previous": previous_id}
        files.write_json(
            self.spark, files.child(self.folder(batch_id), _COMMIT_FILE), metadata
        )
        files.write_json(self.spark, files.child(self.path, _POINTER_FILE), batch_id)

    def notes(self, batch_id: int) -> dict:
        """Return a batch's commit metadata, including its ``schema`` and the ``previous`` batch id."""
        return files.read_json(
            self.spark, files.child(self.folder(batch_id), _COMMIT_FILE)
        )

    def read(
        self, batch_ids: Sequence[int] | None = None, with_number: bool = False
    ) -> DataFrame:
        """Read the given committed batches (default: all). ``with_number`` adds the ``batch`` column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids:
            raise FileNotFoundError(f"no batch has been committed to {self.path}")
        schema = StructType.fromJson(self.notes(batch_ids[-1])["schema"])
        reader = self.spark.read.schema(schema.add("batch", "long")).option(
            "basePath", self.path
        )
        df = reader.parquet(*map(self.folder, batch_ids))
        return df if with_number else df.drop("batch")

    def latest(self) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full snapshot."""
        latest_id = self.newest()
        return self.read([] if latest_id is None else [latest_id])

    def _backwards(self) -> Iterator[int]:
        pointer_path = files.child(self.path, _POINTER_FILE)
        batch_id = (
            files.read_json(self.spark, pointer_path)
            if files.exists(self.spark, pointer_path)
            else None
        )
        while batch_id is not None:
            yield batch_id
            batch_id = self.notes(batch_id)["previous"]


@dataclass(frozen=True)
class UpsertTable(BatchTable):
    """A merge-on-read table with one row per key, where each batch stores only the changed rows.

    Every ``full_every``-th batch is a full snapshot, so readers merge at most that many batches.
    """

    keys: tuple[str, ...]
    full_every: int = 20

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of ``df``, which must have one row per key."""
        if batch_id % self.full_every == 0 and (live_ids := self._live_batches()):
            df = self._merged(
                self.read(live_ids, with_number=True).unionByName(
                    df.withColumn("batch", lit(batch_id))
                )
            )
        super().write(df, batch_id)

    def latest(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(self.read(self._live_batches(), with_number=True))

    def _live_batches(self) -> list[int]:
        live_ids = []
        for batch_id in self._backwards():
            live_ids.insert(0, batch_id)
            if batch_id % self.full_every == 0:
                break
        return live_ids

    def _merged(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != "batch"]
        latest_values = [
            max_by(name, "batch").alias(name)
            for name in columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*latest_values).select(*columns)
