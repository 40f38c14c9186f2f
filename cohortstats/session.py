"""Spark session defaults and the two thresholds at which operators switch to skew-resistant plans."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ROWS_PER_TASK_KEY = "spark.cohortstats.rowsPerTask"
BROADCAST_BYTES_KEY = "spark.cohortstats.broadcastBytes"

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Approximate size of a narrow row in a file or shuffle, and the smallest file split that justifies a task.
_COMPRESSED_ROW_BYTES = 16
_SMALLEST_SPLIT_BYTES = 2**20

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Study records compress to about ten bytes each, so even small files benefit from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A single export or batch overflows the default codegen cache, which would force recompilation every time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state retains every exam id and would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. All jobs also run on externally created sessions."""
    builder = SparkSession.builder.appName("cohortstats")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(overrides or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core. The default of one per directory adds driver overhead."""
    cores = spark.sparkContext.defaultParallelism
    return settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores)}
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task processes for one key before the key is split."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "500000"))


def size_tasks_by_rows(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily size scan and shuffle tasks to about ``rows_per_task`` for a table of ``row_count`` narrow rows.

    Spark sizes tasks by compressed bytes, so each would get millions of narrow rows and spill when sorting or grouping.
    """
    max_rows = rows_per_task(spark)
    task_bytes = max_rows * _COMPRESSED_ROW_BYTES
    num_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    )
    overrides = {
        "spark.sql.files.maxPartitionBytes": str(
            max(task_bytes, _SMALLEST_SPLIT_BYTES)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        _INITIAL_PARTITIONS_KEY: str(
            max(num_partitions, math.ceil(row_count / max_rows))
        ),
    }
    return settings(spark, overrides if row_count > max_rows else {})


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], threads: int = 6
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    With one thread, actions run sequentially and a failure skips the remaining ones.
    """
    if threads == 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
