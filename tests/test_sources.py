"""Tests for sources, sinks and persisted tables."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import expr, lit, raise_error

from cohortstats.heart import HEART
from cohortstats.operators.reshape import create_literal_df
from cohortstats.plans.catalog import load_sql
from cohortstats.plans.corrections.jobs import (
    merge_patient_changes,
    refresh_report_incrementally,
)
from cohortstats.plans.preparation.jobs import (
    ingest_uploads_validated,
    validate_patients,
)
from cohortstats.session import ROWS_PER_TASK_KEY, settings
from cohortstats.sources import csv, extracts, report_folder, workspace
from cohortstats.sources.batches import BatchTable, UpsertTable
from cohortstats.sources.study_table import StudyTable
from cohortstats.sources.uploads import write_upload_files
from tests.odd_tables import NOTES, SITES
from tests.support import assert_same_rows, collect_by_key, run_sql, values


def with_write_failure(df):
    """Return a DataFrame that raises an error on evaluation, to simulate a failed write."""
    return df.filter(raise_error("stopped by the test").isNull())


def get_file_mtimes(directory: Path) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_types_are_inferred_from_all_files(spark, tmp_path):
    header = "small,large,huge,padded,flag,one.na,day,blank,mixed\n"
    (tmp_path / "a.csv").write_text(
        header + "+1,1,1,1,TRUE,1,2024-01-01,,1\n\n   \n7\n"
    )
    (tmp_path / "b.csv").write_text(
        header
        + f'-2147483648,2147483648,{2**63}, 2,false,NA,2024-01-02,"",true,surplus\n'
    )
    loaded = csv.load_csv(spark, str(tmp_path))

    expected_types = [
        "int",
        "bigint",
        "double",
        "double",
        "boolean",
        "string",
        "string",
        "string",
        "string",
    ]
    assert (
        values(loaded.columns, "inferred_type")
        == [dtype for _, dtype in loaded.typed().dtypes]
        == expected_types
    )
    assert values(loaded.columns, "null_count") == [0, 1, 1, 1, 1, 1, 1, 3, 1]
    assert collect_by_key(loaded.typed(), "small")[-(2**31)][1:6] == (
        2**31,
        2.0**63,
        2.0,
        False,
        "NA",
    )


def test_nan_infinity_and_suffixed_numbers_are_parsed_as_doubles(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b,c,d,e,f\nNaN,Inf,-Infinity,1d,Info,NaNa\n")
    row = csv.load_csv(spark, str(tmp_path)).typed().first()
    assert list(map(repr, row)) == ["nan", "inf", "-inf", "1.0", "'Info'", "'NaNa'"]


def test_upload_files_are_written_in_line_order(spark, tmp_path):
    rows = [(7, 3, ' "b" '), (7, 1, "x"), (7, 10, ""), (7, 2, "a")]
    lines_df = create_literal_df(
        spark, rows, "file_id long, line_no int, line_text string"
    )
    write_upload_files(lines_df, str(tmp_path / "files"), ["x"])
    assert [path.read_text() for path in tmp_path.glob("files/upload=7_0/part-*")] == [
        'x\na\n "b" \n\n'
    ]


def test_extracts_are_partitioned_by_site_and_preserve_text(spark, tmp_path):
    sites = [*SITES, "é" * 400]
    df = create_literal_df(
        spark,
        [(site, note, 1) for site in sites for note in NOTES],
        "site string, note string, n int",
    )
    extracts.write_site_extracts(
        df.withColumn("site", lit("left the study")), "site", str(tmp_path)
    )
    extracts.write_site_extracts(df, "site", str(tmp_path))

    assert len(list(tmp_path.glob("extract=*"))) == len(sites) - 1
    assert_same_rows(
        csv.read_written_csv(spark, str(tmp_path), df.schema), df.replace("", None)
    )
    for site in ("NORTH", "Ward 2/B", "Zör, East"):
        assert values(
            extracts.read_site_extract(spark, str(tmp_path), site), "site"
        ) == [site] * len(NOTES)


def test_failed_report_is_incomplete_until_resumed(spark, tmp_path):
    tables = {
        name: spark.range(row_count) for row_count, name in enumerate("abc", start=1)
    }
    path = str(tmp_path)
    report_folder.write_report(spark, dict.fromkeys(tables, spark.range(9)), path)
    with pytest.raises(Exception, match="stopped by the test"):
        report_folder.write_report(
            spark, tables | {"b": with_write_failure(tables["b"])}, path, threads=1
        )
    with pytest.raises(ValueError, match="incomplete"):
        report_folder.summarize_report(spark, path)

    completed_table_mtimes = get_file_mtimes(tmp_path / "a")
    report_folder.write_report(spark, tables, path, resume=True)
    summary_df = report_folder.summarize_report(spark, path)
    assert sorted(map(tuple, summary_df.collect())) == [
        ("a", 1, "id", 1),
        ("b", 2, "id", 2),
        ("c", 3, "id", 2),
    ]
    assert get_file_mtimes(tmp_path / "a") == completed_table_mtimes

    report_mtimes = get_file_mtimes(tmp_path)
    report_folder.write_report(spark, tables, path, resume=True)
    assert get_file_mtimes(tmp_path) == report_mtimes
    report_folder.write_report(spark, tables, path, resume=True, source="another input")
    assert get_file_mtimes(tmp_path / "a") != completed_table_mtimes


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.write(spark.range(1), 0)
    with pytest.raises(Exception, match="stopped by the test"):
        table.write(with_write_failure(spark.range(5)), 1)
    assert table.batches() == [0] and table.latest().count() == 1

    table.write(spark.range(2), 1)
    table.write(spark.range(99), 1)
    assert (table.latest().count(), table.read().count()) == (2, 3)


def test_upserts_are_preserved_across_full_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), keys=("key",), full_every=2)
    expected = {}
    for batch_id, updates in enumerate(
        [{"a": 1, None: 2}, {"a": None}, {"b": 3}, {None: 4}]
    ):
        table.write(
            create_literal_df(spark, updates.items(), "key string, value int"), batch_id
        )
        expected |= updates
        assert dict(table.latest().collect()) == expected


def test_study_table_ignores_stale_changes_after_compaction(spark, tmp_path):
    def create_changes_df(*rows):
        return create_literal_df(
            spark,
            rows,
            "change_id long, changed_at int, is_delete boolean, id long, text string",
        )

    def collect_sorted_texts(df):
        return sorted(values(df, "text"))

    table = StudyTable(spark, str(tmp_path), "id", ["id", "text"])
    table.create(
        create_literal_df(
            spark,
            [(1, "one"), (1, "one"), (2, "two"), (None, "nobody")],
            "id long, text string",
        )
    )
    table.apply(
        create_changes_df(
            (10, 5, False, 1, "uno"), (11, 5, True, 2, None), (12, 5, True, 3, None)
        ),
        1,
    )
    table.compact()
    table.apply(
        create_changes_df(
            (9, 5, False, 2, "tied"),
            (13, 4, False, 3, "stale"),
            (14, 6, False, 1, "eins"),
        ),
        5,
    )
    table.apply(create_changes_df((14, 6, False, 1, "eins")), 5)
    with pytest.raises(ValueError, match="exists already"):
        table.apply(create_changes_df((15, 9, True, 1, None)), 5)
    table.apply(
        create_changes_df((16, 7, False, 2, "back"), (14, 6, False, 1, "eins")), 6
    )

    assert collect_sorted_texts(table.read(0)) == ["nobody", "one", "one", "two"]
    assert collect_sorted_texts(table.read(5)) == ["eins", "nobody"]
    assert collect_sorted_texts(table.read()) == ["back", "eins", "nobody"]
    assert dict(table.difference(5).select("text", "weight").collect()) == {
        "uno": -1,
        "eins": 1,
    }
    with pytest.raises(ValueError, match="precede"):
        table.apply(create_changes_df(), 3)


def test_batch_reads_only_affected_partitions_as_history_grows(
    spark, tmp_path, monkeypatch
):
    table = StudyTable(spark, str(tmp_path), "id", ["id", "text"], fold_every=5)
    scanned_files = set()
    read_parquet = DataFrameReader.parquet
    with settings(spark, {ROWS_PER_TASK_KEY: "100"}):
        table.create(spark.range(4000).selectExpr("id", "'original' AS text"))

    def read_parquet_spy(reader, *paths):
        scanned_files.update(
            file for path in paths for file in Path(path).rglob("*.parquet")
        )
        return read_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", read_parquet_spy)
    rows_read, files_read = [], []
    for version in range(1, 31):
        scanned_files.clear()
        change_sql = f"{version}L AS change_id, {version} AS changed_at, false AS is_delete, {version % 20}L AS id"
        table.apply(spark.sql(f"SELECT {change_sql}, 'changed' AS text"), version)
        rows_read.append(sum(pq.read_metadata(file).num_rows for file in scanned_files))
        files_read.append(len(scanned_files))

    assert np.median(rows_read) < 150 and max(rows_read) < 650
    assert sum(rows_read[20:]) < 1.2 * sum(rows_read[:10]) and sum(
        files_read[20:]
    ) < 1.5 * sum(files_read[:10])
    assert dict(table.read().groupBy("text").count().collect()) == {
        "original": 3980,
        "changed": 20,
    }


def test_refresh_updates_latest_quarter_and_rejects_changes_to_earlier_quarters(
    spark, odd_dir, tmp_path
):
    changes_df = spark.read.parquet(f"{odd_dir}/patient_changes.parquet")
    dated_df = changes_df.withColumn(
        "received_at", expr("timestamp(IF(change_id < 70, '2024-02-01', '2024-05-01'))")
    )
    spark.read.parquet(f"{odd_dir}/patients.parquet").write.parquet(
        str(tmp_path / "patients.parquet")
    )

    def refresh(predicate: str):
        dated_df.filter(predicate).write.parquet(
            str(tmp_path / "patient_changes.parquet"), mode="overwrite"
        )
        return refresh_report_incrementally(
            spark, str(tmp_path), str(tmp_path / "report")
        )

    refresh("change_id BETWEEN 30 AND 100")
    refreshed_df = refresh("change_id >= 30")
    assert_same_rows(
        refreshed_df, run_sql(load_sql("refresh_report_incrementally"), str(tmp_path))
    )
    with pytest.raises(ValueError, match="2024-01-01 has new changes"):
        refresh("true")


@pytest.mark.parametrize(
    "job",
    [
        merge_patient_changes,
        refresh_report_incrementally,
        ingest_uploads_validated,
        validate_patients,
    ],
)
def test_rerun_into_same_directory_is_idempotent(spark, job, odd_dir, tmp_path):
    job(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        job(spark, odd_dir, str(tmp_path)), run_sql(load_sql(job.__name__), odd_dir)
    )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, odd_dir, tmp_path):
    validate_patients(spark, odd_dir, str(tmp_path))
    output_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(
        output_df.select(*HEART.columns),
        spark.read.parquet(f"{odd_dir}/patients.parquet"),
    )
    assert output_df.filter(
        "(table = 'quarantine') != (size(violations) > 0 IS TRUE)"
    ).isEmpty()


def test_quarantined_lines_preserve_raw_text(spark, odd_dir, tmp_path):
    status_df = ingest_uploads_validated(spark, odd_dir, str(tmp_path))
    rejected_df = status_df.filter("status != 'accepted'").select("file_id", "line_no")
    lines_df = rejected_df.join(
        spark.read.parquet(f"{odd_dir}/upload_lines.parquet"), rejected_df.columns
    ).drop("uploaded_at")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "table=quarantine")).select(
            *lines_df.columns
        ),
        lines_df,
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
