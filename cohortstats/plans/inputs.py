"""Loaders for the heart study's input tables at each processing stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from cohortstats.heart import HEART
from cohortstats.sources.tables import read_table


def load_raw_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw study table."""
    return read_table(spark, data_dir, "patients")


def load_keyed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the study table with a ``row_key`` hashed from file metadata and row index to distinguish duplicates."""
    row_key = xxhash64(
        "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )
    return load_raw_patients(spark, data_dir).withColumn("row_key", row_key)


def observed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, parse and trim the study table without imputing missing values."""
    return HEART.observe(load_raw_patients(spark, data_dir))


def load_scored_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, clean and stratify the study table."""
    return HEART.score(load_raw_patients(spark, data_dir))


def load_observed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, parse and trim the exam feed, including redeliveries."""
    return HEART.observe(read_table(spark, data_dir, "exam_feed"))


def load_scored_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and score the exam feed, including redeliveries, using fill values fitted on the study table."""
    return HEART.score(
        read_table(spark, data_dir, "exam_feed"),
        HEART.fit(load_raw_patients(spark, data_dir)),
    )
