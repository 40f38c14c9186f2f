"""Tests for stream recovery from a crash after a batch is written but before its progress is checkpointed."""

import pytest
from pyspark.errors import StreamingQueryException

from cohortstats.heart import HEART
from cohortstats.plans.catalog import load_sql
from cohortstats.plans.inputs import load_raw_patients
from cohortstats.sources.batches import BatchTable, UpsertTable
from cohortstats.sources.study_table import StudyTable
from cohortstats.sources.tables import read_table
from cohortstats.streaming import exams
from cohortstats.streaming.replay import assign_replay_batches_by_file_order, replay
from cohortstats.streaming.views import SiteTotals, apply_changes
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def replay_with_crash(monkeypatch):
    """Replay an archive, crashing once right after batch 1 of a given table is committed."""

    def run(archive_df, table, start_query):
        original_write = BatchTable.write
        crashed_batches = []

        def write_then_crash(self, frame, batch):
            original_write(self, frame, batch)
            if self == table and batch == 1 and not crashed_batches:
                crashed_batches.append(batch)
                raise RuntimeError("stopped by the test")

        def start_with_retry(stream_df):
            try:
                query = start_query(stream_df)
                query.awaitTermination()
                return query
            except StreamingQueryException:
                return start_query(stream_df)

        monkeypatch.setattr(BatchTable, "write", write_then_crash)
        replay(archive_df, start_with_retry)
        assert crashed_batches

    return run


def test_patient_state_is_correct_after_batch_replay(
    spark, odd_dir, tmp_path, replay_with_crash
):
    patients = UpsertTable(spark, str(tmp_path), keys=("id",))
    fill_values = HEART.fit(load_raw_patients(spark, odd_dir))
    feed_df = read_table(spark, odd_dir, "exam_feed")
    replay_with_crash(
        feed_df,
        patients,
        lambda stream_df: exams.patient_state(stream_df, HEART, fill_values, patients),
    )

    assert patients.batches() == [0, 1, 2]
    assert patients.read([2]).count() < patients.latest().count()
    assert_same_rows(
        patients.latest(), run_sql(load_sql("stream_patient_state"), odd_dir)
    )


def test_daily_rates_and_side_output_recover_from_crash_between_writes(
    spark, odd_dir, tmp_path, replay_with_crash
):
    daily_rates = BatchTable(spark, str(tmp_path / "daily"))
    side_output = BatchTable(spark, str(tmp_path / "aside"))
    feed_df = read_table(spark, odd_dir, "exam_feed")
    fill_values = HEART.fit(load_raw_patients(spark, odd_dir))
    replay_with_crash(
        feed_df,
        side_output,
        lambda stream_df: exams.daily_risk_rates(
            stream_df, HEART, fill_values, daily_rates, side_output
        ),
    )

    assert_same_rows(
        daily_rates.latest(), run_sql(load_sql("stream_daily_risk_rates"), odd_dir)
    )
    side_output_sql = """SELECT DISTINCT exam_id, IF(exam_time IS NULL, 'undated', 'late') AS reason FROM exam_feed
        WHERE (epoch(received_at) - epoch(exam_time) > 168 * 3600) IS NOT FALSE"""
    assert_same_rows(
        side_output.read().select("exam_id", "reason"),
        run_sql(side_output_sql, odd_dir),
    )


def test_study_table_and_totals_recover_from_crash_between_writes(
    spark, odd_dir, tmp_path, replay_with_crash
):
    table = StudyTable(spark, str(tmp_path / "table"), HEART.key, HEART.columns)
    totals = SiteTotals(spark, str(tmp_path / "totals"), HEART, "chol")
    table.create(load_raw_patients(spark, odd_dir))
    replay_with_crash(
        read_table(spark, odd_dir, "patient_changes"),
        BatchTable(spark, str(tmp_path / "table" / "changes")),
        lambda stream_df: apply_changes(stream_df, table, totals, str(tmp_path)),
    )

    assert totals.published.batches() == [1, 2, 3]
    assert_same_rows(table.read(), run_sql(load_sql("merge_patient_changes"), odd_dir))
    assert_same_rows(
        totals.published.latest(), run_sql(load_sql("stream_apply_changes"), odd_dir)
    )


def test_multi_file_archive_is_replayed_in_file_order(spark, tmp_path):
    spark.range(0, 90, 1, 4).write.parquet(str(tmp_path / "archive"))
    batch_by_row_id = dict(
        assign_replay_batches_by_file_order(
            spark.read.parquet(str(tmp_path / "archive"))
        ).collect()
    )
    assert batch_by_row_id == {row_id: row_id // 30 for row_id in range(90)}
