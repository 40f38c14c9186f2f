"""CSV extracts partitioned by site."""

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    lit,
    regexp_replace,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from cohortstats.functions.columns import column
from cohortstats.operators.bundles import rebalanced
from cohortstats.operators.lookup import Lookup
from cohortstats.session import rows_per_task
from cohortstats.sources.csv import read_written_csv, write_csv
from cohortstats.sources.files import child
from cohortstats.sources.workspace import checkpoint

_PARTITION_COLUMN = "extract"


def _site_partition_value(site: Column) -> Column:
    """Build an ASCII slug with a hash suffix that distinguishes names differing in case, accents or punctuation."""
    name = coalesce(site, lit(""))
    slug = substring(regexp_replace(name, "[^A-Za-z0-9]+", "_"), 1, 60)
    return concat_ws("-", slug, F.hex(xxhash64(name)))


def write_site_extracts(df: DataFrame, site_col: str, path: str) -> None:
    """Write CSV files with headers, partitioned by site, overwriting ``path``. Null and empty names share a partition."""
    site_counts = checkpoint(
        df.groupBy(site_col).agg(
            count("*").alias("_rows"),
            _site_partition_value(column(site_col)).alias(_PARTITION_COLUMN),
        )
    )
    keyed_df = Lookup.stored(site_counts.drop("_rows")).join(df, [site_col])
    is_large = (site_counts.agg(F.sum("_rows")).first()[0] or 0) > rows_per_task(
        df.sparkSession
    )
    # Rebalancing coalesces a small site into one file and splits a large one across several tasks.
    with (
        rebalanced(keyed_df, _PARTITION_COLUMN)
        if is_large
        else nullcontext(keyed_df.hint("rebalance", _PARTITION_COLUMN))
    ) as balanced_df:
        write_csv(balanced_df, path, folder_by=_PARTITION_COLUMN)


def read_site_extract(
    spark: SparkSession, path: str, site: str | None, schema: StructType | None = None
) -> DataFrame:
    """Read one site's partition without opening any other site's files."""
    partition_value = (
        spark.range(0, 1, 1, 1)
        .select(_site_partition_value(lit(site).cast("string")))
        .first()[0]
    )
    return read_written_csv(
        spark, child(path, f"{_PARTITION_COLUMN}={partition_value}"), schema
    )
