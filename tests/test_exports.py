"""Tests for ingestion and export jobs: record counts, resumable exports and scratch directory cleanup."""

import shutil
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cohortstats.cli import main
from cohortstats.heart import HEART
from cohortstats.operators.reshape import create_literal_df
from cohortstats.plans.catalog import jobs
from cohortstats.plans.dashboard.export import Report, run_study
from cohortstats.plans.inputs import load_raw_patients
from cohortstats.session import ROWS_PER_TASK_KEY, settings
from cohortstats.sources import workspace
from cohortstats.sources.report_folder import read_manifest
from cohortstats.sources.uploads import UPLOAD_ORDER, read_upload_lines, stage_uploads
from tests.support import read_csv_folder, run_reference_sql, values
from tests.test_study import TEN_PATIENTS_CSV


def upload(spark, lines: list[str]):
    rows = [
        (1, line_no, "2024-01-01", text)
        for line_no, text in enumerate([",".join(HEART.columns), *lines], start=1)
    ]
    return create_literal_df(
        spark,
        rows,
        "file_id long, line_no int, uploaded_at timestamp, line_text string",
    )


def test_upload_jobs_agree_on_record_count_and_preserve_leading_zeros_in_site_codes(
    spark, tmp_path
):
    lines = [
        "1,50,Male,007",
        "\t",
        "2,50,Male,07",
        " \x01\t\x1f",
        "",
        "3,50,Male,7",
        "\t,\t",
        " ",
    ]
    upload(spark, lines).write.parquet(str(tmp_path / "upload_lines.parquet"))
    loaded, profiled, validated, streamed, cleaned = (
        jobs()[name](spark, str(tmp_path)).toPandas()
        for name in (
            "load_csv_uploads",
            "profile_csv_uploads",
            "ingest_uploads_validated",
            "stream_ingest_uploads",
            "study_end_to_end",
        )
    )
    assert {
        *loaded.row_count,
        *profiled.row_count,
        len(validated),
        *streamed.record_count,
        len(cleaned),
    } == {5}
    assert set(cleaned.dataset.dropna()) == {"007", "07", "7"}


def test_line_order_and_text_are_preserved_across_part_files_and_splits(spark):
    lines = [f'#{i}, "a ""b"" \\' for i in range(120)]
    with settings(
        spark, {ROWS_PER_TASK_KEY: "10", "spark.sql.files.maxPartitionBytes": "150"}
    ):
        lines_df = read_upload_lines(
            spark, stage_uploads(upload(spark, lines), HEART.columns, dated=True)
        )
        assert values(lines_df.orderBy(*UPLOAD_ORDER), "line_text") == lines


def test_report_fingerprint_depends_on_input_values_but_not_row_order(spark, odd_dir):
    raw_df = load_raw_patients(spark, odd_dir)
    null_key_df = raw_df.where("id IS NULL")
    nulled_dfs = [
        raw_df.withColumn(name, lit(None).cast(raw_df.schema[name].dataType))
        for name in ("num", "sex", "note")
    ]
    inputs = (
        raw_df,
        raw_df.repartition(5),
        raw_df.union(null_key_df.union(null_key_df)),
        *nulled_dfs,
    )
    fingerprints = [Report.of(df, HEART).source for df in inputs]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 5


def test_resume_reuses_tables_only_when_input_is_unchanged(spark, odd_dir, tmp_path):
    raw_df = load_raw_patients(spark, odd_dir)
    path = str(tmp_path)
    report = Report.of(raw_df, HEART)
    partial_tables = {name: report.tables[name] for name in list(report.tables)[:7]}
    Report(report.cleaned, report.fill_means, partial_tables, report.source).export(
        path
    )
    changed_dir = shutil.copytree(tmp_path, tmp_path / "changed")

    Report.of(raw_df, HEART).export(path, resume=True)
    assert [run for _, run in sorted(read_manifest(spark, path).finished.items())] == [
        1
    ] * 7 + [2] * 6
    Report.of(raw_df.withColumn("num", lit(0)), HEART).export(
        str(changed_dir), resume=True
    )
    assert list(read_csv_folder(changed_dir / "07_group_summary").group) == [
        "No Disease"
    ]
    assert (
        read_csv_folder(changed_dir / "10_risk_level_distribution").disease_count.sum()
        == 0
    )
    assert read_manifest(spark, str(changed_dir)).complete


def test_study_and_profile_accept_uris(spark, tmp_path, capsys):
    source = tmp_path / "patients.csv"
    source.write_text(TEN_PATIENTS_CSV)
    main(["profile", source.as_uri()])
    assert "reversible defect" in capsys.readouterr().out and list(
        tmp_path.iterdir()
    ) == [source]

    report = run_study(spark, source.as_uri(), (tmp_path / "report").as_uri(), HEART)
    assert read_manifest(spark, (tmp_path / "report").as_uri()).complete
    assert {
        (row.row_count, row.column_count) for row in report.profile["schema"].collect()
    } == {(10, 16)}


def test_consolidation_quarantines_rejected_lines_and_null_key_records(
    spark, odd_dir, tmp_path
):
    row_count = jobs()["consolidate_study"](spark, odd_dir, str(tmp_path)).count()
    rejected_counts = (
        run_reference_sql("ingest_uploads_validated", odd_dir)
        .status.value_counts()
        .drop("accepted")
    )

    assert (
        pd.read_parquet(tmp_path / "quarantine" / "lines")
        .reason.value_counts()
        .to_dict()
        == rejected_counts.to_dict()
    )
    null_key_records = pd.read_parquet(tmp_path / "quarantine" / "records")
    assert (
        len(null_key_records)
        == run_reference_sql("clean_patients", odd_dir).id.isna().sum()
    )
    assert len(pd.read_parquet(tmp_path / "consolidated")) == row_count
    assert read_csv_folder(tmp_path / "09_risk_by_sex").total_count.sum() == row_count


def test_deidentified_extract_satisfies_k_anonymity(spark, sample_dir, tmp_path):
    released = jobs()["export_deidentified_extract"](
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    written = read_csv_folder(tmp_path / "records")
    summary = read_csv_folder(tmp_path / "summary").set_index("level")

    assert (
        released.groupby(["level", "place", "age_group", "sex"], dropna=False)
        .size()
        .min()
        >= 10
    )
    assert len(written) == len(released) and {
        "id",
        "age",
        "note",
        "dataset",
    }.isdisjoint(written.columns)
    assert (
        summary.patient_count.drop("withheld").to_dict()
        == released.level.value_counts().to_dict()
    )
    assert summary.patient_count.sum() == len(
        run_reference_sql("deduplicate_patients", sample_dir)
    )


def list_scratch_dirs(spark) -> set[Path]:
    shared_dir = Path(workspace.get_shared_dir(spark).removeprefix("file:"))
    return {
        *shared_dir.glob("*"),
        *Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("*"),
    }


@pytest.mark.parametrize(
    "name, left",
    [
        ("study_end_to_end", ["stage", "study"]),
        ("learned_imputation", ["heart"]),
        ("stream_apply_changes", ["live"]),
    ],
)
def test_cleanup_retains_only_job_output_and_result_dependencies(
    spark, odd_dir, name, left
):
    dirs_before = list_scratch_dirs(spark)
    result = jobs()[name](spark, odd_dir)
    assert (
        sorted(
            path.name.split("-")[0] for path in list_scratch_dirs(spark) - dirs_before
        )
        == left
    )
    assert result.collect()


def test_cleanup_retains_subquery_tables_and_releases_all_on_failure(spark):
    @workspace.releasing
    def job(divisor: int):
        workspace.stage(spark.range(5))
        max_id = workspace.checkpoint(spark.range(7)).select(F.max("id")).scalar()
        return spark.range(1 // divisor).select(max_id)

    dirs_before = list_scratch_dirs(spark)
    with pytest.raises(ZeroDivisionError):
        job(0)
    assert list_scratch_dirs(spark) <= dirs_before
    result = job(1)
    assert result.first()[0] == 6 and len(list_scratch_dirs(spark) - dirs_before) == 1
