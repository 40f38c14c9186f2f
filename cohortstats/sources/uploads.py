"""The archive of uploaded CSV files: one row per ``file_id`` and ``line_no``, with its ``line_text``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from cohortstats.session import (
    SHUFFLE_PARTITIONS_KEY,
    limit_listing_parallelism,
    rows_per_task,
)
from cohortstats.sources import files
from cohortstats.sources.workspace import checkpoint, new_scratch_path

HEADER_LINE = 1
# Sort columns that restore the original upload order of the lines from ``read_upload_lines``.
UPLOAD_ORDER = ("uploaded_at", "file_id", "piece", "file_path", "place")

_BLANK_CHARACTERS = "".join(map(chr, range(ord(" ") + 1)))
# These code points are Unicode noncharacters, which should never appear in text.
_NO_SEPARATOR = "\ufdd0\ufdd1\ufdd2"


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and blank lines (no character above U+0020), consistent with ``read_csv``."""
    return lines.filter(
        (col("line_no") != HEADER_LINE)
        & (ltrim("line_text", lit(_BLANK_CHARACTERS)) != "")
    )


def write_upload_files(
    lines: DataFrame, path: str, columns: Sequence[str], folders: Sequence[str] = ()
) -> None:
    """Write each upload's lines, in order, as a CSV file in ``upload=<file_id>_<piece>`` under ``path``.

    Uploads too large for one task are split into chunks. Columns are matched by position, so every chunk
    uses ``columns`` as its header. ``folders`` lists additional columns of ``lines`` to partition by.
    """
    spark = lines.sparkSession
    header = lit(",".join(columns)).alias("line_text")
    chunk_id = concat_ws(
        "_", "file_id", floor(col("line_no") / rows_per_task(spark))
    ).alias("upload")
    headers = (
        lines.select(*folders, chunk_id)
        .distinct()
        .select("*", lit(None).cast("int").alias("line_no"), header)
    )
    body = lines.filter(col("line_no") != HEADER_LINE).select(
        *folders, chunk_id, "line_no", "line_text"
    )
    (
        headers.unionByName(body)
        # Opening files dominates the cost, so set the partition count to stop AQE from coalescing small partitions.
        .repartition(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), "upload")
        .sortWithinPartitions(*folders, "upload", "line_no")
        .drop("line_no")
        .write.partitionBy(*folders, "upload")
        .text(path)
    )
    if lines.isEmpty():
        spark.range(0, 1, 1, 1).select(header).write.text(
            files.child(path, "no_uploads")
        )


def stage_uploads(lines: DataFrame, columns: Sequence[str], dated: bool = False) -> str:
    """Write the uploads to a staging directory and return its URI. If ``dated``, also partition by upload time."""
    spark = lines.sparkSession
    staging_uri = files.as_uri(spark, new_scratch_path(spark, "uploads"))
    if dated:
        lines = lines.withColumn(
            "sent", unix_micros(col("uploaded_at").cast("timestamp"))
        )
    write_upload_files(lines, staging_uri, columns, folders=["sent"] if dated else [])
    return staging_uri


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each record in the CSV files under ``path`` as raw ``line_text``, with the ``UPLOAD_ORDER`` columns.

    If a file's path has no upload timestamp, its modification time is used instead.
    """
    reader = spark.read.options(
        header=True, sep=_NO_SEPARATOR, quote="", recursiveFileLookup=True
    )
    file_path = col("_metadata.file_path")
    upload_time = timestamp_micros(
        regexp_extract(file_path, r"/sent=(-?\d+)/", 1).try_cast("bigint")
    )
    with limit_listing_parallelism(spark):
        lines = reader.csv(path, schema="line_text string")
    return lines.select(
        coalesce(upload_time, "_metadata.file_modification_time").alias("uploaded_at"),
        extract_file_id(file_path).alias("file_id"),
        regexp_extract(file_path, r"/upload=-?\d+_(-?\d+)/", 1)
        .try_cast("bigint")
        .alias("piece"),
        file_path,
        # A task reads each file block sequentially, so the ids preserve line order within a block.
        struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("line")
        ).alias("place"),
        "line_text",
    )


def extract_file_id(file_path: Column) -> Column:
    """Extract the upload's file id from a path written by ``write_upload_files``. Returns null for other paths."""
    return regexp_extract(file_path, r"/upload=(-?\d+)_[^/]*/[^/]*$", 1).try_cast(
        "bigint"
    )


def find_duplicate_uploads(lines: DataFrame) -> DataFrame:
    """Return uploads whose records duplicate an earlier upload line for line, with its id as ``original_file_id``.

    Each upload is aggregated incrementally into a 128-bit fingerprint, so no task has to hold a whole upload.
    """
    fingerprint_columns = ["record_count", "_hash_0", "_hash_1"]
    hashes = [
        bit_xor(xxhash64(lit(seed), "line_no", "line_text")).alias(f"_hash_{seed}")
        for seed in (0, 1)
    ]
    uploads = checkpoint(
        filter_record_lines(lines)
        .groupBy("file_id")
        .agg(
            F.min("uploaded_at").alias("uploaded_at"),
            count("*").alias("record_count"),
            *hashes,
        )
    )
    original_file_id = min_by("file_id", struct("uploaded_at", "file_id")).alias(
        "original_file_id"
    )
    return (
        uploads.join(
            uploads.groupBy(*fingerprint_columns).agg(original_file_id),
            fingerprint_columns,
        )
        .filter(col("file_id") != col("original_file_id"))
        .select("file_id", "uploaded_at", "record_count", "original_file_id")
    )
