"""Jobs that process changes made after the study table snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from cohortstats.functions.dates import utc_period_start
from cohortstats.heart import EXAMS, HEART
from cohortstats.operators.changes import (
    get_latest_changes,
    version_history,
    with_record_as_of,
)
from cohortstats.operators.cleaning import fill_missing_values, fit_means
from cohortstats.operators.lookup import Lookup
from cohortstats.operators.records import (
    drop_exact_duplicates,
    deduplicate_by_completeness,
)
from cohortstats.operators.stratification import stratify
from cohortstats.plans.inputs import load_raw_patients
from cohortstats.sources.files import child
from cohortstats.sources.study_table import StudyTable
from cohortstats.sources.tables import read_table
from cohortstats.sources.workspace import new_output_path, releasing, stage, store
from cohortstats.streaming.views import RiskLevels

# Quarterly table versions are encoded as YYYYMM followed by a six-digit revision number within the quarter.
_REVISIONS = 10**6


@releasing
def merge_patient_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all changes into the stored study table, regardless of arrival order, and return the table.

    The table is created on the first run. Later runs apply only new changes.
    """
    table = StudyTable(
        spark, output or new_output_path(spark, "study-table"), HEART.key, HEART.columns
    )
    table.create(load_raw_patients(spark, data_dir))
    table.apply(read_table(spark, data_dir, "patient_changes"), table.version() + 1)
    table.compact()
    return table.read()


@releasing
def patient_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the version history of the corrected records, and return each version's validity period."""
    history_df = version_history(
        read_table(spark, data_dir, "patient_changes"), HEART.key, HEART.columns
    )
    return store(history_df, output or new_output_path(spark, "history")).select(
        "change_id",
        HEART.key,
        "version",
        "valid_from",
        "valid_to",
        "ended_by",
        HEART.site,
        HEART.risk.grade,
    )


@releasing
def refresh_report_incrementally(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the risk level table after each quarter's changes, refitting the fill values from stored counts.

    A rerun skips quarters that are already up to date. New changes in the latest published quarter
    revise its report. New changes in an earlier quarter raise an error, because later reports depend on it.
    """
    output = output or new_output_path(spark, "quarterly-report")
    table = StudyTable(spark, child(output, "study_table"), HEART.key, HEART.columns)
    view = RiskLevels(spark, child(output, "risk_levels"), HEART, "chol")
    table.create(load_raw_patients(spark, data_dir))
    view.refresh(table, 0)

    changes_df = read_table(spark, data_dir, "patient_changes")
    quarter = utc_period_start("received_at", "quarter")
    versions = []
    for (start,) in sorted(changes_df.select(quarter).distinct().collect()):
        batch_df = changes_df.filter(quarter == start)
        base_version = (start.year * 100 + start.month) * _REVISIONS
        version = table.version(before=base_version + _REVISIONS)
        if version < base_version or not table.holds(batch_df, version):
            if version != table.version():
                raise ValueError(
                    f"the quarter from {start} has new changes, but a later one is published already"
                )
            version = max(version + 1, base_version)
            table.apply(batch_df, version)
        view.refresh(table, version)
        versions.append(version)

    reports_df = view.published.read([0, *versions], with_number=True).filter(
        "batch > 0"
    )
    start = f"make_date(batch DIV {100 * _REVISIONS}, batch DIV {_REVISIONS} % 100, 1) AS quarter_start"
    return reports_df.selectExpr(start, "* EXCEPT (batch)")


@releasing
def risk_level_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by risk level before and after the changes, including enrolments and withdrawals.

    Each snapshot is imputed with its own fill values. A patient's level is based on their highest score.
    """
    latest_df = stage(
        get_latest_changes(
            read_table(spark, data_dir, "patient_changes"), HEART.key, HEART.fields
        )
    )
    changed_keys = Lookup.stored(
        latest_df.select(HEART.key, lit(True).alias("changed"))
    )
    originals_df = changed_keys.sparse_join(
        load_raw_patients(spark, data_dir), [HEART.key]
    ).selectExpr(
        HEART.key,
        *HEART.fields,
        "IF(changed, array('before'), array('before', 'after')) AS sides",
    )
    upserts_df = latest_df.filter("NOT is_delete").selectExpr(
        HEART.key, *HEART.fields, "array('after') AS sides"
    )
    union_df = HEART.observe(originals_df.union(upserts_df)).withColumn(
        "side", explode("sides")
    )

    is_before = col("side") == "before"
    means = {
        (row.side, row.variable): row.fill_value
        for row in fit_means(union_df, HEART.cleaning, ["side"]).collect()
    }
    fill_values = {
        name: when(is_before, means.get(("before", name))).otherwise(
            means.get(("after", name))
        )
        for name in HEART.cleaning.mean_filled
    }
    scored_df = stratify(
        fill_missing_values(union_df, HEART.cleaning, fill_values), HEART.risk
    )
    level_aggs = [
        coalesce(
            HEART.risk.levels.label(F.max(when(condition, col("risk_score")))),
            lit("Absent"),
        ).alias(name)
        for name, condition in (
            ("level_before", is_before),
            ("level_after", ~is_before),
        )
    ]
    patient_levels_df = (
        scored_df.dropna(subset=HEART.key).groupBy(HEART.key).agg(*level_aggs)
    )
    return patient_levels_df.groupBy("level_before", "level_after").agg(
        count("*").alias("patient_count")
    )


@releasing
def link_exams_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each follow-up exam to the patient's study record as of the exam time, and compare them.

    ``status`` is 'unlinkable' if the patient ID or timestamp is null. Otherwise it is 'withdrawn' or
    'changed' if a change was in effect, 'original' if the patient is in the study table, or 'unknown'.
    ``newly_diseased`` is true if the record was graded healthy and the exam diseased. Both it and
    ``record_risk_score`` are null if there is no active record.
    """
    raw_df = load_raw_patients(spark, data_dir)
    grade_col = HEART.risk.grade
    fill_values = HEART.fit(raw_df)
    exams_df, changes_df, base_df = (
        HEART.score(df, fill_values)
        for df in (
            read_table(spark, data_dir, "exam_feed"),
            read_table(spark, data_dir, "patient_changes"),
            deduplicate_by_completeness(raw_df, HEART.key),
        )
    )
    deduped_df = drop_exact_duplicates(
        exams_df, EXAMS.visit, [EXAMS.person, EXAMS.time, "risk_score", grade_col]
    )
    record = col("record")
    status = (
        when(~EXAMS.placed(), "unlinkable")
        .when(record["is_delete"], "withdrawn")
        .when(record["change_id"].isNotNull(), "changed")
        .when(record.isNotNull(), "original")
        .otherwise("unknown")
    )
    newly_diseased = coalesce(
        (record[grade_col] == 0) & (col(grade_col) > 0), lit(False)
    )
    return with_record_as_of(
        deduped_df,
        EXAMS.time,
        base_df,
        changes_df,
        HEART.key,
        ["risk_score", grade_col],
    ).select(
        EXAMS.visit,
        HEART.key,
        status.alias("status"),
        "record.change_id",
        "risk_score",
        when(~record["is_delete"], record["risk_score"]).alias("record_risk_score"),
        when(~record["is_delete"], newly_diseased).alias("newly_diseased"),
    )
