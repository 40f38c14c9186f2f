"""Merge a study's sources into one current record per patient, and publish the dashboard from the result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cohortstats.functions.parsing import parse_whole_number
from cohortstats.operators.changes import get_latest_changes
from cohortstats.operators.cleaning import coerce_numeric
from cohortstats.operators.lookup import Lookup
from cohortstats.operators.records import deduplicate_by_completeness
from cohortstats.operators.validation import validate_csv_lines
from cohortstats.plans.dashboard.export import Report
from cohortstats.session import run_concurrently
from cohortstats.sources.files import child
from cohortstats.sources.uploads import UPLOAD_ORDER, read_upload_lines
from cohortstats.sources.workspace import stage, store
from cohortstats.study import Study


def merge_current_records(
    base_df: DataFrame, uploads_df: DataFrame, changes_df: DataFrame, study: Study
) -> DataFrame:
    """Return at most one record per key, taken in full from the highest-priority ``source`` that has the key.

    The priority is: the latest 'change' (a withdrawal deletes the record), the last 'upload' in
    ``UPLOAD_ORDER``, then the most complete 'study' record. Only numeric columns are parsed.
    """
    payload_cols = [name for name in study.columns if name != study.key]
    latest_upload = F.max(struct(*UPLOAD_ORDER, *payload_cols)).alias("_last")
    delete_flag = lit(False).alias("is_delete")
    sources = {
        "change": get_latest_changes(changes_df, study.key, payload_cols),
        "upload": uploads_df.groupBy(study.key)
        .agg(latest_upload)
        .select(study.key, "_last.*", delete_flag),
        "study": deduplicate_by_completeness(
            base_df.select(*study.columns), study.key
        ).select("*", delete_flag),
    }
    columns = [study.key, "source", *payload_cols, "is_delete"]
    changed_df, uploaded_df, original_df = (
        coerce_numeric(df, study.cleaning.numbers)
        .withColumn("source", lit(name))
        .select(*columns)
        for name, df in sources.items()
    )
    # Force a sort-merge join: Spark estimates size from the compressed file and would broadcast millions of keys.
    updates_df = stage(
        changed_df.union(
            uploaded_df.join(changed_df.hint("merge"), study.key, "left_anti")
        )
    )
    unchanged_df = Lookup.stored(updates_df.select(study.key)).sparse_join(
        original_df, [study.key], "left_anti"
    )
    return updates_df.union(unchanged_df).filter(~col("is_delete")).drop("is_delete")


def consolidate(
    base_df: DataFrame,
    uploads_dir: str,
    changes_df: DataFrame,
    output: str,
    study: Study,
) -> Report:
    """Merge the study table, the CSV files under ``uploads_dir`` and the changes, and export to ``output``.

    Along with the dashboard, this writes the ``consolidated`` table and a ``quarantine`` directory with rejected
    ``lines`` and null-key ``records``, each with a ``reason``. A rerun overwrites all outputs.
    """
    spark = base_df.sparkSession
    is_valid = col("status") == "accepted"
    raw_lines_df = read_upload_lines(spark, uploads_dir)
    validated_df = validate_csv_lines(
        raw_lines_df, "line_text", study.columns, study.key, study.cleaning.numbers
    )
    lines_df = stage(
        validated_df.withColumn("line_text", when(~is_valid, col("line_text")))
    )
    uploads_df = lines_df.filter(is_valid).withColumn(
        study.key, parse_whole_number(col(study.key))
    )
    rejected_df = lines_df.filter(~is_valid).selectExpr(
        "file_id", "file_path", "line_text", "status AS reason", "bad_field"
    )
    null_key_df = base_df.filter(col(study.key).isNull()).withColumn(
        "reason", lit("missing_id")
    )
    consolidated_df, *_ = run_concurrently(
        spark,
        [
            lambda: store(
                merge_current_records(base_df, uploads_df, changes_df, study),
                child(output, "consolidated"),
            ),
            lambda: store(rejected_df, child(output, "quarantine", "lines")),
            lambda: store(null_key_df, child(output, "quarantine", "records")),
        ],
    )
    return Report.of(consolidated_df, study).export(output)
