"""Repartition full records by key, shuffling far fewer bytes than a plain shuffle.

Records repeat the same few strings, which compress far better in columnar format than row by row. Each
task therefore serializes its rows into compressed Arrow batches per key, and Spark shuffles those batches.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortstats.session import rows_per_task, settings

# Row and byte thresholds for buffering. A task splits its buffer by key once either is reached.
_DEALT_ROWS, _GATHERED_BYTES = 2**18, 2**26
# Every compressed batch repeats a column's dictionary, so only encode when the dictionary is small.
_MAX_DICTIONARY_BYTES = 1024
# Approximate size of one record in a compressed batch.
_BUNDLED_ROW_BYTES = 32


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge a task's batches into batches of about ``target_rows`` rows, so each holds more similar rows."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if sum(map(len, buffered)) >= target_rows or buffered_bytes >= _GATHERED_BYTES:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered, buffered_bytes = [], 0
    if any(map(len, buffered)):
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _maybe_dictionary_encode(values: pa.Array) -> pa.Array:
    if not pa.types.is_string(values.type):
        return values
    encoded = values.dictionary_encode()
    return encoded if encoded.dictionary.nbytes <= _MAX_DICTIONARY_BYTES else values


def _maybe_dictionary_decode(values: pa.Array) -> pa.Array:
    return values.dictionary_decode() if pa.types.is_dictionary(values.type) else values


def _compress_batch(batch: pa.RecordBatch) -> tuple[bytes, int]:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    content = sink.getvalue()
    return pa.compress(content, "zstd", asbytes=True), content.size


def _compress_by_key(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _DEALT_ROWS):
        keys = batch[key].dictionary_encode(null_encoding="encode")
        key_indices = keys.indices.to_numpy()
        rows = pa.record_batch(
            list(map(_maybe_dictionary_encode, batch.columns)), batch.schema.names
        )
        rows, counts = rows.take(np.argsort(key_indices, kind="stable")), np.bincount(
            key_indices
        )
        contents, sizes = zip(
            *[
                _compress_batch(rows.slice(end - count, count))
                for count, end in zip(counts, counts.cumsum())
            ]
        )
        yield pa.record_batch(
            [keys.dictionary, pa.array(contents), pa.array(sizes)],
            ["key", "content", "size"],
        )


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, size in zip(batch["content"], batch["size"]):
            rows = pa.ipc.open_stream(
                pa.decompress(content.as_buffer(), size.as_py(), "zstd")
            ).read_next_batch()
            yield pa.record_batch(
                list(map(_maybe_dictionary_decode, rows.columns)), rows.schema.names
            )


@contextmanager
def rebalanced(frame: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield the rows rebalanced by ``key``, with each small key in one partition and large keys split.

    Write the result inside the ``with`` block. Spark sizes partitions by shuffled bytes, so the advisory
    partition size is lowered within the block to bound the rows per task.
    """
    spark = frame.sparkSession
    schema = (
        StructType()
        .add("key", frame.schema[key].dataType)
        .add("content", "binary")
        .add("size", "long")
    )
    compressed = frame.mapInArrow(partial(_compress_by_key, key), schema).hint(
        "rebalance", "key"
    )
    task_bytes = rows_per_task(spark) * _BUNDLED_ROW_BYTES
    with settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes)}
    ):
        yield compressed.mapInArrow(_decompress_batches, frame.schema)
