"""Dashboard tables for any study.

Computed separately, tables 01 to 12 each scan a few columns once. In shared mode, a single scan serves them all.
"""

from collections.abc import Iterator, Mapping, Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from cohortstats.functions.bands import grade_label, significance_label
from cohortstats.functions.columns import column
from cohortstats.operators import contingency, correlation, strata
from cohortstats.operators.mean_tests import T_TEST, t_tests
from cohortstats.operators.moments import cohort_moments, with_summary_stats
from cohortstats.operators.reshape import round_columns
from cohortstats.operators.summary import Summary
from cohortstats.study import Study

RECORDS_TABLE = "13_full_transformed_data"


def _sort_single_partition(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort a small aggregate table in a single partition, so the exported file preserves the row order."""
    return df.coalesce(1).sortWithinPartitions(*keys)


def _sort_columns(df: DataFrame) -> DataFrame:
    return df.select(*sorted(df.columns))


class Dashboard(Mapping[str, DataFrame]):
    """Tables built from a study's scored records, available as methods or as a mapping keyed by export name.

    With ``shared``, one summary is computed on first use and reused across tables and threads.
    Otherwise each table is an independent query that reads only the columns it needs.
    """

    def __init__(
        self, scored_df: DataFrame, study: Study, shared: bool = False
    ) -> None:
        self.scored = scored_df
        self.study = study
        self.shared = shared
        self._shared_summary: Summary | None = None
        self._lock = Lock()
        # The dashboard expects the columns of tables 03 to 06 in alphabetical order.
        self._tables = {
            "01_descriptive_stats": self.descriptive_stats,
            "02_categorical_frequencies": self.categorical_frequencies,
            "03_correlation_matrix": lambda: _sort_columns(self.correlation_matrix()),
            "04_target_correlations": lambda: _sort_columns(self.target_correlations()),
            "05_ttest_results": lambda: _sort_columns(self.ttest_results()),
            "06_chi_square_results": lambda: _sort_columns(self.chi_square_results()),
            "07_group_summary": self.group_summary,
            "08_risk_by_age_group": self.risk_by_age_group,
            "09_risk_by_sex": self.risk_by_sex,
            "10_risk_level_distribution": self.risk_level_distribution,
            "11_severity_distribution": self.severity_distribution,
            "12_age_sex_crosstab": self.age_sex_crosstab,
            RECORDS_TABLE: lambda: self.scored,
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def descriptive_stats(self) -> DataFrame:
        """Return the mean, sample standard deviation, sample variance and range of each measurement."""
        metric_cols = ["mean", "std_dev", "variance", "min", "max"]
        return round_columns(
            with_summary_stats(self._moments()), {2: metric_cols}
        ).select("variable", *metric_cols)

    def categorical_frequencies(self) -> DataFrame:
        """Return the count and percentage of each value in each categorical column."""
        return round_columns(
            contingency.frequencies(self._categories()), {2: ["percentage"]}
        )

    def correlation_matrix(self) -> DataFrame:
        """Return Pearson correlations among the measurements and the outcome, treating nulls as 0."""
        variables = [*self.study.measured, self.study.outcome]
        matrix_df = round_columns(
            correlation.to_symmetric_matrix(self._correlations(), variables),
            {4: variables},
        )
        return _sort_single_partition(
            matrix_df, array_position(lit(variables), col("variable"))
        )

    def target_correlations(self) -> DataFrame:
        """Return each measurement's correlation with the outcome, with its strength and direction."""
        correlations_df = correlation.select_outcome_correlations(
            self._correlations(), self.study.outcome
        )
        return round_columns(correlations_df, {4: ["correlation", "abs_correlation"]})

    def ttest_results(self) -> DataFrame:
        """Run a pooled t-test of each measurement between the healthy and diseased groups."""
        mean_cols = ["mean_no_disease", "mean_disease", "mean_difference"]
        results_df = t_tests(self._moments()).select(
            "variable",
            lit(T_TEST).alias("test_type"),
            *mean_cols,
            "t_statistic",
            "p_value",
            self._significant(),
            lit(self.study.alpha).alias("significance_level"),
        )
        return round_columns(
            results_df, {2: mean_cols, 4: ["t_statistic"], 6: ["p_value"]}
        )

    def chi_square_results(self) -> DataFrame:
        """Run a chi-square test of each of the study's ``tested_categories`` against the outcome, with effect sizes."""
        counts_df = self._categories().filter(
            col("variable").isin(*self.study.tested_categories)
        )
        results_df = contingency.chi_square_tests(counts_df).select(
            "variable",
            lit(contingency.CHI_SQUARE_TEST).alias("test_type"),
            "chi2_statistic",
            "degrees_of_freedom",
            "p_value",
            "cramers_v",
            "effect_size",
            self._significant(),
        )
        return round_columns(
            results_df, {4: ["chi2_statistic", "cramers_v"], 6: ["p_value"]}
        )

    def group_summary(self) -> DataFrame:
        """Return the record count and mean measurements of the healthy and diseased groups."""
        outcome_col = self.study.outcome
        means_df = self._means_by(outcome_col, self.study.measured)
        return means_df.withColumn(
            "group", grade_label(column(outcome_col), self.study.outcome_labels)
        )

    def risk_by_age_group(self) -> DataFrame:
        """Return the disease rate and mean risk score by age group, sorted lexicographically."""
        return _sort_single_partition(self._risk_by("age_group"), "age_group")

    def risk_by_sex(self) -> DataFrame:
        """Return the disease rate and mean risk score by sex."""
        return self._risk_by(self.study.sex)

    def risk_level_distribution(self) -> DataFrame:
        """Return the disease rate by risk level, sorted from lowest to highest level."""
        rates_df = self._risk_by("risk_level").drop("avg_risk_score")
        return _sort_single_partition(
            rates_df, self.study.risk.levels.position(col("risk_level"))
        )

    def severity_distribution(self) -> DataFrame:
        """Return the record count and mean measurements by severity."""
        return self._means_by("severity", self.study.severity_measurements)

    def age_sex_crosstab(self) -> DataFrame:
        """Return the disease rate by age group and sex, sorted lexicographically."""
        keys = ["age_group", self.study.sex]
        rates_df = self._risk_by(*keys).select(
            *keys, col("total_count").alias("count"), "disease_rate_pct"
        )
        return _sort_single_partition(rates_df, *keys)

    def _summary(self) -> Summary:
        with self._lock:
            if self._shared_summary is None:
                study = self.study
                strata_cols = ["age_group", self.study.sex, "risk_level", "severity"]
                self._shared_summary = Summary.of(
                    self.scored,
                    study.categories,
                    strata_cols,
                    study.outcome,
                    study.measured,
                    ["risk_score"],
                )
            return self._shared_summary

    def _moments(self) -> DataFrame:
        if self.shared:
            return self._summary().cohort_moments()
        return cohort_moments(self.scored, self.study.measured, self.study.outcome)

    def _categories(self) -> DataFrame:
        if self.shared:
            return self._summary().category_counts()
        return contingency.category_counts(
            self.scored, self.study.categories, self.study.outcome
        )

    def _correlations(self) -> DataFrame:
        if self.shared:
            return self._summary().upper_triangle()
        return correlation.upper_triangle(
            self.scored, [*self.study.measured, self.study.outcome], nulls="zero"
        )

    def _strata(self, *keys: str) -> DataFrame:
        if self.shared:
            return self._summary().totals(keys)
        return strata.totals(
            self.scored, keys, self.study.outcome, [*self.study.measured, "risk_score"]
        )

    def _significant(self) -> Column:
        return significance_label(col("p_value"), self.study.alpha).alias("significant")

    def _risk_by(self, *keys: str) -> DataFrame:
        metric_cols = ["disease_rate_pct", "avg_risk_score"]
        rates_df = strata.with_rates_and_means(
            self._strata(*keys), {"risk_score": "avg_risk_score"}
        )
        return round_columns(rates_df, {2: metric_cols}).select(
            *keys, "total_count", "disease_count", *metric_cols
        )

    def _means_by(self, key: str, measure_cols: Sequence[str]) -> DataFrame:
        aliases = {name: self.study.measurements[name] for name in measure_cols}
        means_df = round_columns(
            strata.with_rates_and_means(self._strata(key), aliases),
            {2: list(aliases.values())},
        )
        return means_df.select(
            key, col("total_count").alias("count"), *aliases.values()
        )
