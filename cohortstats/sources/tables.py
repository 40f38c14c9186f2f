"""Parquet I/O for the study's input tables and for routing rows to multiple output tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cohortstats.session import settings
from cohortstats.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory in ``data_dir``."""
    return spark.read.parquet(files.child(data_dir, f"{name}.parquet"))


def write_routed_tables(
    df: DataFrame,
    path: str,
    route: Column,
    columns_by_table: Mapping[str, Sequence[str]],
) -> dict[str, DataFrame]:
    """Write each row to the table named by ``route``, and return the written tables by name.

    ``columns_by_table`` lists the columns to read back from each table. Tables are written as ``table=<name>``
    partitions in one pass and one commit, so no row appears in two tables and a rerun overwrites them all.
    """
    spark = df.sparkSession
    # Allowing one concurrent writer per table avoids sorting each task's rows by table.
    with settings(
        spark,
        {"spark.sql.maxConcurrentOutputFileWriters": str(len(columns_by_table) + 1)},
    ):
        df.withColumn("table", route).write.parquet(
            path, mode="overwrite", partitionBy="table"
        )
    tables = {}
    for name, columns in columns_by_table.items():
        table_path = files.child(path, f"table={name}")
        schema = df.select(*columns).schema
        if not files.exists(spark, table_path):
            df.select(*columns).limit(0).write.parquet(table_path)
        tables[name] = spark.read.schema(schema).parquet(table_path)
    return tables
