"""Site-level jobs. Sites are matched exactly on trimmed name; records with no site are grouped as a separate site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, inline, lit

from cohortstats.functions.bands import significance_label
from cohortstats.functions.columns import labelled_struct_array
from cohortstats.heart import HEART
from cohortstats.models.random_effects import shrink_rates
from cohortstats.operators import sites
from cohortstats.operators.anonymity import with_k_anonymous_location
from cohortstats.operators.contingency import category_counts, chi_square_tests
from cohortstats.operators.drift import ks_distance_from_rest
from cohortstats.operators.mean_tests import with_q_values, t_tests
from cohortstats.operators.moments import cohort_moments
from cohortstats.operators.quantiles import find_iqr_outliers
from cohortstats.operators.records import deduplicate_by_completeness
from cohortstats.operators.reshape import round_columns
from cohortstats.operators.strata import with_rates_and_means, totals
from cohortstats.plans.inputs import (
    observed_patients,
    load_raw_patients,
    load_scored_patients,
)
from cohortstats.sources.csv import read_written_csv, write_csv
from cohortstats.sources.extracts import write_site_extracts
from cohortstats.sources.files import child
from cohortstats.sources.tables import read_table
from cohortstats.sources.workspace import new_output_path, releasing, stage


@releasing
def site_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run t-tests per site, controlling the false discovery rate across all tests."""
    keys = [HEART.site, "variable"]
    moments = cohort_moments(
        load_scored_patients(spark, data_dir),
        HEART.measured,
        HEART.outcome,
        [HEART.site],
    )
    tests = t_tests(moments).select(
        *keys, "n_no_disease", "n_disease", "t_statistic", "p_value"
    )
    results = with_q_values(tests, keys).withColumn(
        "significant", significance_label(col("q_value"), HEART.alpha)
    )
    return round_columns(results, {4: ["t_statistic"], 6: ["p_value", "q_value"]})


@releasing
def site_chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests per site, reporting the minimum expected count to flag sparse contingency tables."""
    counts = category_counts(
        load_scored_patients(spark, data_dir),
        HEART.tested_categories,
        HEART.outcome,
        [HEART.site],
    )
    tests = round_columns(
        chi_square_tests(counts, [HEART.site]),
        {4: ["chi2_statistic", "cramers_v"], 6: ["p_value"]},
    )
    return tests.select(
        HEART.site,
        "variable",
        "n",
        "chi2_statistic",
        "degrees_of_freedom",
        "p_value",
        "cramers_v",
        "min_expected",
    )


@releasing
def site_standardized_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare disease counts across sites, standardized by age group and sex."""
    patients = observed_patients(spark, data_dir)
    rates = sites.standardized_rates(
        patients, HEART.site, ["age_group", HEART.sex], HEART.outcome
    )
    return round_columns(rates, {4: ["z_score"]})


@releasing
def pooled_site_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stabilize small sites' disease rates by shrinking them toward the study rate with a random-effects model."""
    return shrink_rates(
        totals(observed_patients(spark, data_dir), [HEART.site], HEART.outcome)
    )


@releasing
def site_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's Kolmogorov-Smirnov distance from the rest to detect distribution shift before pooling."""
    return ks_distance_from_rest(
        observed_patients(spark, data_dir), HEART.measured, HEART.site
    )


@releasing
def site_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements more than three interquartile ranges outside their site's quartiles, for site review."""
    outliers = find_iqr_outliers(
        observed_patients(spark, data_dir), HEART.measured, [HEART.site], HEART.key
    )
    return outliers.select(
        HEART.key, HEART.site, "variable", "value", "q1", "q3", "side"
    )


@releasing
def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up risk metrics along the site registry hierarchy: site, network, region and study."""
    counts = (
        load_scored_patients(spark, data_dir)
        .groupBy(HEART.site)
        .agg(
            count("*").alias("total_count"),
            F.sum(HEART.outcome).alias("disease_count"),
            count_if(col("risk_level") == HEART.risk.levels.labels[-1]).alias(
                "high_risk_count"
            ),
        )
    )
    return with_rates_and_means(
        sites.roll_up(counts, read_table(spark, data_dir, "sites"), HEART.site)
    )


@releasing
def unregistered_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site names that map to no region, each with its most likely match in the site registry."""
    counts = totals(observed_patients(spark, data_dir), [HEART.site], HEART.outcome)
    return sites.unregistered(counts, read_table(spark, data_dir, "sites"), HEART.site)


@releasing
def top_risk_per_site(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return each site's recall list: the top ``k`` patients by risk score among those graded healthy."""
    healthy = load_scored_patients(spark, data_dir).filter(col(HEART.risk.grade) == 0)
    top_patients = sites.top_k_per_site(
        healthy, HEART.site, HEART.key, "risk_score", k, HEART.risk.top_score + 1
    )
    return top_patients.withColumn(
        "risk_level", HEART.risk.levels.label(col("risk_score"))
    )


@releasing
def export_site_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the scored records as one CSV extract per site, then read them back and return the main columns."""
    output = output or new_output_path(spark, "extracts")
    scored = load_scored_patients(spark, data_dir)
    write_site_extracts(scored, HEART.site, output)
    return read_written_csv(spark, output, scored.schema).select(
        HEART.key, HEART.site, "cp", "restecg", "chol", "risk_score", "severity", "note"
    )


@releasing
def export_deidentified_extract(
    spark: SparkSession, data_dir: str, output: str | None = None, group_size: int = 10
) -> DataFrame:
    """Export one scored row per patient without id, exact age or note, k-anonymized with k = ``group_size``.

    When a site, age band and sex group is too small, its location is generalized to region, then to study;
    any remaining rows are suppressed. Writes the rows to ``records`` and patient counts per level to ``summary``.
    """
    output = output or new_output_path(spark, "deidentified")
    raw = load_raw_patients(spark, data_dir)
    location_levels = {"site": HEART.site, "region": "health_region", "study": None}
    quasi_identifiers = ["age_group", HEART.sex]
    clinical_columns = HEART.fields_without(
        HEART.risk.age, HEART.sex, HEART.site, HEART.risk.grade
    )
    columns = [
        *quasi_identifiers,
        *clinical_columns,
        HEART.outcome,
        "risk_score",
        "risk_level",
        "severity",
    ]
    scored = HEART.score(
        deduplicate_by_completeness(raw, HEART.key), HEART.fit(raw)
    ).select(HEART.site, *columns)
    patients = stage(
        sites.with_region(scored, read_table(spark, data_dir, "sites"), HEART.site)
    )
    generalized = with_k_anonymous_location(
        patients, location_levels, quasi_identifiers, group_size
    )

    deidentified = generalized.dropna(subset="level").select("level", "place", *columns)
    write_csv(deidentified, child(output, "records"))
    level = coalesce("level", lit("withheld"))
    counts = {
        name: [count_if(level == name).alias("patient_count")]
        for name in [*location_levels, "withheld"]
    }
    summary = generalized.agg(
        labelled_struct_array("level", counts).alias("levels")
    ).select(inline("levels"))
    write_csv(summary, child(output, "summary"), single_file=True)
    return deidentified
