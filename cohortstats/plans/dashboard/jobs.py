"""Jobs that produce the dashboard. All of them include duplicate records and imputed values."""

from pyspark.sql import DataFrame, SparkSession

from cohortstats.heart import HEART
from cohortstats.plans.dashboard.consolidation import consolidate
from cohortstats.plans.dashboard.export import Report, run_study
from cohortstats.plans.dashboard.tables import RECORDS_TABLE, Dashboard
from cohortstats.plans.inputs import load_raw_patients, load_scored_patients
from cohortstats.sources.files import as_uri
from cohortstats.sources.report_folder import summarize_report
from cohortstats.sources.tables import read_table
from cohortstats.sources.uploads import stage_uploads
from cohortstats.sources.workspace import new_output_path, releasing


def _build_dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    return Dashboard(load_scored_patients(spark, data_dir), HEART)


@releasing
def study_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the study end to end on the uploaded CSV files, and return the cleaned records."""
    source_path = stage_uploads(
        read_table(spark, data_dir, "upload_lines"), HEART.columns
    )
    return run_study(
        spark, source_path, output or new_output_path(spark, "study"), HEART
    ).cleaned


@releasing
def consolidate_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the dashboard from one current record per patient, and return the scored records with their source.

    A patient's latest change takes precedence, followed by their last valid upload, then the study table.
    """
    uploads_dir = stage_uploads(
        read_table(spark, data_dir, "upload_lines"), HEART.columns, dated=True
    )
    base_df = load_raw_patients(spark, data_dir)
    changes_df = read_table(spark, data_dir, "patient_changes")
    output = as_uri(spark, output or new_output_path(spark, "consolidated-study"))
    return consolidate(base_df, uploads_dir, changes_df, output, HEART).tables[
        RECORDS_TABLE
    ]


@releasing
def export_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all thirteen tables as CSV directories, then read back and return each table's row count and header."""
    output = output or new_output_path(spark, "report")
    Report.of(load_raw_patients(spark, data_dir), HEART).export(output)
    return summarize_report(spark, output).select("table_name", "row_count", "header")


@releasing
def resume_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume an interrupted export, and return each table's row count and the run that wrote it."""
    output = output or new_output_path(spark, "report")
    Report.of(load_raw_patients(spark, data_dir), HEART).export(output, resume=True)
    return summarize_report(spark, output).select(
        "table_name", "row_count", "written_in_run"
    )


@releasing
def descriptive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 01: mean, standard deviation, variance and range of the five measurements."""
    return _build_dashboard(spark, data_dir).descriptive_stats()


@releasing
def categorical_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 02: count and percentage of each value in the six categorical columns, including nulls."""
    return _build_dashboard(spark, data_dir).categorical_frequencies()


@releasing
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 03: Pearson correlations among the measurements and the outcome. A missing age is treated as 0."""
    return _build_dashboard(spark, data_dir).correlation_matrix()


@releasing
def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 04: strength and direction of each measurement's correlation with disease."""
    return _build_dashboard(spark, data_dir).target_correlations()


@releasing
def ttest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 05: t-tests comparing each measurement's mean between the healthy and diseased groups."""
    return _build_dashboard(spark, data_dir).ttest_results()


@releasing
def chi_square_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 06: chi-square tests of independence between each clinical category and disease, with effect sizes."""
    return _build_dashboard(spark, data_dir).chi_square_results()


@releasing
def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 07: size and mean measurements of the healthy and diseased groups. Ungraded records count as healthy."""
    return _build_dashboard(spark, data_dir).group_summary()


@releasing
def risk_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 08: disease rate and mean risk score by age group. A missing age falls in the oldest group."""
    return _build_dashboard(spark, data_dir).risk_by_age_group()


@releasing
def risk_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 09: disease rate and mean risk score by sex."""
    return _build_dashboard(spark, data_dir).risk_by_sex()


@releasing
def risk_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 10: disease rate by risk level."""
    return _build_dashboard(spark, data_dir).risk_level_distribution()


@releasing
def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 11: record count and mean age, blood pressure and cholesterol by severity."""
    return _build_dashboard(spark, data_dir).severity_distribution()


@releasing
def age_sex_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table 12: disease rate for each observed combination of age group and sex."""
    return _build_dashboard(spark, data_dir).age_sex_crosstab()
