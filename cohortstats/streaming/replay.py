"""Backfill a streaming job from an archive.

The archive is staged once, split into a few replay batches. These are moved one at a time into the job's
input directory. After each move, the job resumes from its checkpoint, processes the new files and stops.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor
from pyspark.sql.streaming import StreamingQuery

from cohortstats.operators.lookup import Lookup
from cohortstats.operators.running import with_running_aggregates, total
from cohortstats.session import (
    SHUFFLE_PARTITIONS_KEY,
    limit_listing_parallelism,
    rows_per_task,
    settings,
)
from cohortstats.sources import files
from cohortstats.sources.workspace import new_scratch_path

REPLAY_BATCH_COLUMN = "instalment"
NUM_REPLAY_BATCHES = 3

# Caps the micro-batch size, which limits the work lost on failure.
MAX_BYTES_PER_BATCH = 8 * 2**30

_MIN_ROWS_PER_STATE_STORE = 20_000


def assign_replay_batches(
    archive_df: DataFrame, position: Column, count: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Add the replay batch column (``instalment``) by splitting a numeric position into equal-width buckets."""
    numeric_position = position.cast("double")
    lower, upper = (
        bound or 0
        for bound in archive_df.agg(
            F.min(numeric_position), F.max(numeric_position)
        ).first()
    )
    return archive_df.withColumn(
        REPLAY_BATCH_COLUMN,
        floor((numeric_position - lower) / (upper - lower + 1) * count),
    )


def assign_replay_batches_by_file_order(
    archive_df: DataFrame, count: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Add the replay batch column (``instalment``) to a Parquet table, ordering by file path and then row index."""
    indexed_df = archive_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    if len(archive_df.inputFiles()) > 1:
        offsets_df = with_running_aggregates(
            indexed_df.groupBy("_file").count(),
            [],
            ["_file"],
            before={"_start": total(col("count"))},
        )
        indexed_df = Lookup.computed(offsets_df.drop("count")).join(
            indexed_df, ["_file"]
        )
        indexed_df = indexed_df.withColumn("_row", expr("_start + _row"))
    return assign_replay_batches(indexed_df, col("_row"), count).select(
        *archive_df.columns, REPLAY_BATCH_COLUMN
    )


def replay_staged_batches(
    spark: SparkSession,
    staging_dir: str,
    input_dir: str,
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Move each subdirectory of ``staging_dir`` into ``input_dir`` as a unit, running the query after each move."""
    files.make_dirs(spark, input_dir)
    batch_names = [
        name
        for name in files.list_dir(spark, staging_dir)
        if not name.startswith(("_", "."))
    ]
    for name in sorted(batch_names, key=len):
        files.move(spark, files.child(staging_dir, name), files.child(input_dir, name))
        # A stream lists its entire input directory on every start, using the config of the session that defined it.
        with limit_listing_parallelism(spark):
            start_query().awaitTermination()


def _get_state_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of state partitions for ``row_count`` rows, capped at the session's shuffle partitions.

    Every partition commits files in every micro-batch, even when it has no data.
    """
    useful_parallelism = min(
        row_count // _MIN_ROWS_PER_STATE_STORE + 1,
        spark.sparkContext.defaultParallelism,
    )
    return min(
        max(useful_parallelism, row_count // rows_per_task(spark)),
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )


def replay(
    archive_df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    count: int = NUM_REPLAY_BATCHES,
    stateful: bool = True,
) -> None:
    """Replay a Parquet table, in file order, through the streaming job launched by ``start_query``.

    For a ``stateful`` job, the number of state store partitions is scaled to the size of the archive.
    """
    spark = archive_df.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    staging_dir = files.child(scratch_dir, "staging")
    input_dir = files.child(scratch_dir, "inbox")
    row_count = archive_df.count()
    if not row_count:
        archive_df.write.parquet(files.child(staging_dir, "empty"))
    else:
        assign_replay_batches_by_file_order(archive_df, count).write.parquet(
            staging_dir, partitionBy=REPLAY_BATCH_COLUMN
        )
    reader = spark.readStream.schema(archive_df.schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )

    def start_configured_query() -> StreamingQuery:
        # A streaming query copies the session config when it starts.
        with settings(
            spark,
            (
                {
                    SHUFFLE_PARTITIONS_KEY: str(
                        _get_state_partition_count(spark, row_count)
                    )
                }
                if stateful
                else {}
            ),
        ):
            return start_query(reader.parquet(input_dir, recursiveFileLookup=True))

    replay_staged_batches(spark, staging_dir, input_dir, start_configured_query)
