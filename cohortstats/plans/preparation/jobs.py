"""Jobs that load, profile, validate, clean and score records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, trim, when

from cohortstats.functions.parsing import parse_whole_number
from cohortstats.heart import HEART
from cohortstats.operators import cleaning, profiling
from cohortstats.operators.records import drop_exact_duplicates, deduplicate_with_counts
from cohortstats.operators.validation import validate_csv_lines, with_violations
from cohortstats.plans.dashboard.export import profile_csv
from cohortstats.plans.inputs import (
    observed_patients,
    load_raw_patients,
    load_scored_patients,
)
from cohortstats.sources.csv import load_csv
from cohortstats.sources.tables import read_table, write_routed_tables
from cohortstats.sources.uploads import (
    find_duplicate_uploads,
    filter_record_lines,
    stage_uploads,
)
from cohortstats.sources.workspace import new_output_path, releasing, store


@releasing
def load_csv_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the uploaded CSV files as a table with an inferred schema, and report each column's type and counts."""
    loaded = load_csv(
        spark, stage_uploads(read_table(spark, data_dir, "upload_lines"), HEART.columns)
    )
    store(loaded.typed(), output or new_output_path(spark, "loaded-uploads"))
    return loaded.columns


@releasing
def profile_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the uploaded CSV files using their inferred schema, without cleaning or exporting them."""
    source = stage_uploads(read_table(spark, data_dir, "upload_lines"), HEART.columns)
    return profile_csv(spark, source, HEART.categories)["columns"]


@releasing
def ingest_uploads_validated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate uploaded lines against the schema, storing valid ones as typed records and quarantining the rest.

    Returns each line's validation status, read back from the two tables.
    """
    numeric_cols = HEART.cleaning.numbers
    is_accepted = col("status") == "accepted"
    lines = filter_record_lines(read_table(spark, data_dir, "upload_lines")).select(
        "file_id", "line_no", "line_text"
    )
    validated = validate_csv_lines(
        lines, "line_text", HEART.columns, HEART.key, numeric_cols
    )
    typed = cleaning.coerce_numeric(validated, numeric_cols).withColumns(
        {
            HEART.key: parse_whole_number(col(HEART.key)),
            "line_text": when(~is_accepted, col("line_text")),
        }
    )
    tables = write_routed_tables(
        typed,
        output or new_output_path(spark, "ingest"),
        when(is_accepted, "accepted").otherwise("quarantine"),
        {
            "accepted": ["file_id", "line_no", "status", *HEART.columns],
            "quarantine": ["file_id", "line_no", "status", "bad_field", "line_text"],
        },
    )
    validation_results = tables["accepted"].unionByName(
        tables["quarantine"], allowMissingColumns=True
    )
    return validation_results.select(
        "file_id", "line_no", "status", "bad_field", HEART.key
    )


@releasing
def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that a site re-uploaded under a new id, which would be double-counted on load."""
    return find_duplicate_uploads(read_table(spark, data_dir, "upload_lines"))


@releasing
def profile_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw study table: each column's type, missing values and numeric summary."""
    return profiling.profile(load_raw_patients(spark, data_dir))


@releasing
def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent raw values of each categorical field."""
    return profiling.top_values(load_raw_patients(spark, data_dir), HEART.categories)


@releasing
def validate_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate raw records against the data dictionary, and count violations per site and field.

    Valid rows are written to the ``valid`` table. Each invalid row is quarantined once with all its violations.
    """
    raw = load_raw_patients(spark, data_dir)
    validated = with_violations(
        raw, read_table(spark, data_dir, "field_rules"), HEART.fields
    )
    tables = write_routed_tables(
        validated,
        output or new_output_path(spark, "validation"),
        when(col("violations").isNull(), "valid").otherwise("quarantine"),
        {"valid": raw.columns, "quarantine": validated.columns},
    )
    violations = tables["quarantine"].select(
        trim(HEART.site).alias(HEART.site), inline("violations")
    )
    return violations.groupBy(*violations.columns).agg(count("*").alias("row_count"))


@releasing
def deduplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each patient's most complete raw record, with counts of source rows and distinct versions."""
    return deduplicate_with_counts(load_raw_patients(spark, data_dir), HEART.key)


@releasing
def imputation_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the four imputation means so that later batches are cleaned consistently."""
    means = cleaning.fit_means(observed_patients(spark, data_dir), HEART.cleaning)
    return store(means, output or new_output_path(spark, "fill-means"))


@releasing
def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse flags and numbers, replace invalid zeros with null, trim categorical values and impute missing values."""
    return HEART.clean(load_raw_patients(spark, data_dir))


@releasing
def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per field, the values that cleaning dropped, trimmed, imputed and left null."""
    return cleaning.audit_cleaning(
        load_raw_patients(spark, data_dir), HEART.cleaning, HEART.fields
    )


@releasing
def stratify_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned record with its outcome, age band, risk score, risk level and severity (Table 13)."""
    return load_scored_patients(spark, data_dir)


@releasing
def score_exams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate, clean and score follow-up exams. Fill values are fitted on the study table and saved."""
    fill_values = cleaning.collect_fill_values(
        imputation_means(spark, data_dir, output)
    )
    feed = read_table(spark, data_dir, "exam_feed")
    return HEART.score(
        drop_exact_duplicates(feed, "exam_id", feed.columns), fill_values
    )
