"""Helpers for streaming queries that can be stopped at any time and restarted from a checkpoint."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortstats.sources.batches import BatchTable
from cohortstats.sources.files import child


def deduplicate_stream(
    stream_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Select ``key`` and ``columns``, keeping the first record for each non-null key across batches and restarts."""
    return stream_df.select(*dict.fromkeys([key, *columns])).dropDuplicates([key])


def build_stream_writer(
    stream_df: DataFrame, output_path: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Return a stream writer that checkpoints under ``output_path``.

    It triggers at ``trigger_interval``, such as '1 minute'. Without one, it processes the available data and stops.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", child(output_path, "_progress")
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def publish_batches(
    stream_df: DataFrame,
    table: BatchTable,
    output_mode: str,
    trigger_interval: str | None,
    transform: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and write the result to ``table`` exactly once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        try:
            table.write(transform(batch_df, batch_id), batch_id)
        finally:
            batch_df.unpersist()

    return (
        build_stream_writer(stream_df, table.path, trigger_interval)
        .outputMode(output_mode)
        .foreachBatch(write_batch)
        .start()
    )
