"""Jobs that describe distributions. Except for the sample, they use observed values, never imputed ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from cohortstats.functions.dates import utc_period_start
from cohortstats.heart import BIN_WIDTHS, EXAMS, HEART
from cohortstats.operators import quantiles, sampling, sketches
from cohortstats.operators.drift import population_stability
from cohortstats.operators.ranks import with_percentiles
from cohortstats.operators.records import drop_exact_duplicates
from cohortstats.plans.inputs import (
    load_keyed_patients,
    load_observed_deliveries,
    observed_patients,
)
from cohortstats.sources.csv import write_csv
from cohortstats.sources.tables import read_table
from cohortstats.sources.workspace import new_output_path, releasing, stage, store


@releasing
def measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians, quartiles and tail quantiles of each measurement by outcome, for box plots."""
    observed_df = observed_patients(spark, data_dir)
    quantiles_df = quantiles.exact_quantiles(
        observed_df, HEART.measured, quantiles.BOX_PLOT, [HEART.outcome]
    )
    return quantiles_df.select("variable", HEART.outcome, "n", *quantiles.BOX_PLOT)


@releasing
def measurement_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each measurement, with disease counts and the cumulative distribution."""
    return quantiles.histograms(
        observed_patients(spark, data_dir), BIN_WIDTHS, HEART.outcome
    )


@releasing
def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's blood pressure, cholesterol and heart rate percentiles within its age group and sex."""
    group_cols = ["age_group", HEART.sex]
    percentile_cols = {name: f"{name}_pct" for name in ("trestbps", "chol", "thalch")}
    ranked_df = with_percentiles(
        observed_patients(spark, data_dir), percentile_cols, group_cols
    )
    return ranked_df.select(HEART.key, *group_cols, *percentile_cols.values())


@releasing
def monthly_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each month's exams from the study table used to fit the fill values."""
    timestamped_df = load_observed_deliveries(spark, data_dir).dropna(subset=EXAMS.time)
    exams_df = drop_exact_duplicates(
        timestamped_df, EXAMS.visit, [EXAMS.time, *HEART.measured]
    )
    monthly_df = exams_df.withColumn(
        "month_start", utc_period_start(EXAMS.time, "month")
    )
    return population_stability(
        observed_patients(spark, data_dir), monthly_df, HEART.measured, "month_start"
    )


@releasing
def approx_site_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each measurement by site, with a rank error well within 1%."""
    observed_df = observed_patients(spark, data_dir)
    return sketches.compute_approx_quantiles(
        observed_df, HEART.measured, quantiles.BOX_PLOT, [HEART.site]
    )


@releasing
def approx_distinct_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct patients examined per site, month and overall, from stored mergeable HLL sketches."""
    site, month = HEART.site, "month_start"
    exams_df = read_table(spark, data_dir, "exam_feed").filter(EXAMS.placed())
    keyed_df = exams_df.withColumns(
        {site: trim(site), month: utc_period_start(EXAMS.time, "month")}
    )
    sketches_df = sketches.build_hll_sketches(keyed_df, EXAMS.person, [site, month])
    stored_df = store(sketches_df, output or new_output_path(spark, "patient-sketches"))
    return sketches.estimate_distinct_counts(
        stored_df, {"site_month": [site, month], "site": [site], "month": [month]}
    )


@releasing
def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: raw values that make up 1% or more of a feed column, such as placeholder IDs and zeros."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "exam_feed"), [EXAMS.person, *HEART.fields]
    )


@releasing
def stratified_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Draw and export a weighted 5% stratified sample of the scored records, covering every site and risk level."""
    raw_df = load_keyed_patients(spark, data_dir)
    strata = [HEART.site, "risk_level"]
    sample_df = sampling.stratified_sample(
        HEART.score(raw_df, HEART.fit(raw_df)), strata, one_in=20, row_key="row_key"
    )
    staged_df = stage(sample_df.drop("row_key"))
    write_csv(staged_df, output or new_output_path(spark, "sample"))
    return staged_df.select(HEART.key, *strata, "risk_score", HEART.outcome, "weight")
