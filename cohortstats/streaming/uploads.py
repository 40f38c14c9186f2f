"""Streaming ingestion of the CSV files that sites upload."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cohortstats.sources.csv import CSV_OPTIONS, build_string_schema
from cohortstats.sources.uploads import extract_file_id
from cohortstats.streaming.replay import MAX_BYTES_PER_BATCH
from cohortstats.streaming.runner import build_stream_writer


def ingest_uploads(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str],
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the records of each new file under ``input_dir`` to the Parquet table at ``output_path``, exactly once.

    Fields are stored as strings to preserve the raw values, along with ``file_id`` and ``file_path``.
    Files must arrive atomically. If there are many, run the stream within ``limit_listing_parallelism``.
    """
    file_path = col("_metadata.file_path")
    records_df = (
        spark.readStream.options(
            **CSV_OPTIONS,
            recursiveFileLookup=True,
            maxBytesPerTrigger=MAX_BYTES_PER_BATCH
        )
        # Moved files keep their modification time, and by default Spark ignores files older than a week.
        .option("maxFileAge", "36500d")
        .csv(input_dir, schema=build_string_schema(columns))
        .select(extract_file_id(file_path).alias("file_id"), file_path, *columns)
    )
    return (
        build_stream_writer(records_df, output_path, trigger_interval)
        .format("parquet")
        .start(output_path)
    )
