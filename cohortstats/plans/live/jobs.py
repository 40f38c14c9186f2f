"""Backfills of the streaming jobs.

Each job replays its archive in batches, restarts the stream from its checkpoint for every batch, and
returns the sink table. ``output`` must be a new directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cohortstats.heart import EXAMS, HEART
from cohortstats.plans.inputs import load_raw_patients
from cohortstats.sources.batches import BatchTable, UpsertTable
from cohortstats.sources.files import child
from cohortstats.sources.study_table import StudyTable
from cohortstats.sources.tables import read_table
from cohortstats.sources.uploads import write_upload_files
from cohortstats.sources.workspace import new_output_path, releasing, new_scratch_path
from cohortstats.streaming import exams
from cohortstats.streaming.replay import (
    REPLAY_BATCH_COLUMN,
    replay_staged_batches,
    replay,
    assign_replay_batches,
)
from cohortstats.streaming.uploads import ingest_uploads
from cohortstats.streaming.views import SiteTotals, apply_changes


@releasing
def stream_ingest_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the records of each uploaded file to the raw table exactly once, and count them per file."""
    output, scratch_dir = output or new_output_path(
        spark, "raw-uploads"
    ), new_scratch_path(spark, "replay")
    staging_dir = child(scratch_dir, "staging")
    landing_dir = child(scratch_dir, "inbox")
    lines = assign_replay_batches(
        read_table(spark, data_dir, "upload_lines"), col("file_id")
    )
    write_upload_files(lines, staging_dir, HEART.columns, folders=[REPLAY_BATCH_COLUMN])
    replay_staged_batches(
        spark,
        staging_dir,
        landing_dir,
        lambda: ingest_uploads(spark, landing_dir, HEART.columns, output),
    )
    return (
        HEART.observe(spark.read.parquet(output))
        .groupBy("file_id")
        .agg(
            count("*").alias("record_count"),
            F.sum(HEART.outcome).alias("disease_count"),
            count_if(col("chol").isNull()).alias("missing_chol_count"),
        )
    )


@releasing
def stream_score_exams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean, score and route each incoming exam, writing it exactly once across redeliveries and restarts."""
    output = output or new_output_path(spark, "scored-exams")
    fill_values = HEART.fit(load_raw_patients(spark, data_dir))
    sites = read_table(spark, data_dir, "sites")
    replay(
        read_table(spark, data_dir, "exam_feed"),
        lambda feed: exams.score_and_route(feed, HEART, fill_values, sites, output),
    )
    return spark.read.parquet(output).select(
        EXAMS.visit,
        EXAMS.person,
        HEART.site,
        "health_region",
        "risk_score",
        "risk_level",
        "severity",
    )


@releasing
def stream_daily_risk_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily disease rates per risk level, quarantining exams that are undated or over a week late."""
    output = output or new_output_path(spark, "daily-rates")
    daily_rates = BatchTable(spark, child(output, "daily"))
    quarantine = BatchTable(spark, child(output, "set_aside"))
    fill_values = HEART.fit(load_raw_patients(spark, data_dir))
    replay(
        read_table(spark, data_dir, "exam_feed"),
        lambda feed: exams.daily_risk_rates(
            feed, HEART, fill_values, daily_rates, quarantine
        ),
    )
    return daily_rates.latest()


@releasing
def stream_running_ttests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the healthy-versus-diseased t-tests without rereading earlier exams."""
    results = BatchTable(spark, output or new_output_path(spark, "running-tests"))
    replay(
        read_table(spark, data_dir, "exam_feed"),
        lambda feed: exams.stream_t_tests(feed, HEART, results),
    )
    return results.latest()


@releasing
def stream_patient_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each patient's current and peak risk from exams that arrive out of order."""
    patients = UpsertTable(
        spark, output or new_output_path(spark, "patient-state"), keys=(EXAMS.person,)
    )
    fill_values = HEART.fit(load_raw_patients(spark, data_dir))
    replay(
        read_table(spark, data_dir, "exam_feed"),
        lambda feed: exams.patient_state(feed, HEART, fill_values, patients),
    )
    return patients.latest()


@releasing
def stream_quality_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count missing measurements per site and week, and alert when blood pressure readings stop arriving."""
    alerts = UpsertTable(
        spark,
        output or new_output_path(spark, "quality-alerts"),
        keys=(HEART.site, "week_start"),
    )
    replay(
        read_table(spark, data_dir, "exam_feed"),
        lambda feed: exams.quality_alerts(feed, HEART, "trestbps", alerts),
    )
    return alerts.latest()


@releasing
def stream_apply_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the CDC stream to the stored study table, keeping per-site totals in sync."""
    output = output or new_output_path(spark, "live-study")
    table = StudyTable(spark, child(output, "study_table"), HEART.key, HEART.columns)
    totals = SiteTotals(spark, child(output, "site_totals"), HEART, "chol")
    table.create(load_raw_patients(spark, data_dir))
    archive = read_table(spark, data_dir, "patient_changes")
    replay(
        archive,
        lambda changes: apply_changes(changes, table, totals, output),
        stateful=False,
    )
    return totals.published.latest()
