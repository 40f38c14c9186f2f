"""Study configuration: column roles, cleaning rules and risk rules."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortstats.operators import cleaning, stratification
from cohortstats.operators.cleaning import CleaningRules, FillValues
from cohortstats.operators.stratification import RiskRules


@dataclass(frozen=True)
class Study:
    """A study's column roles and rules, and the three row-preserving transformations that they define.

    Attributes:
        key: The column that identifies a person.
        site: The column that identifies a record's source site.
        sex: The column that the dashboard groups risk by, in addition to age.
        fields: The clinical columns, in table order.
        free_text: Free-text columns, which pass through cleaning unchanged.
        measurements: Maps each continuous field to the name of its mean column in the dashboard.
        severity_measurements: The measurements whose means are also reported per severity.
        categories: The categorical fields that get frequency counts.
        tested_categories: The categorical fields that are tested against the outcome.
        outcome_labels: The labels of the healthy and diseased groups.
        alpha: The significance level of all tests.
    """

    key: str
    site: str
    sex: str
    fields: tuple[str, ...]
    free_text: tuple[str, ...]
    measurements: Mapping[str, str]
    severity_measurements: tuple[str, ...]
    categories: tuple[str, ...]
    tested_categories: tuple[str, ...]
    outcome_labels: tuple[str, str]
    cleaning: CleaningRules
    risk: RiskRules
    alpha: float = 0.05

    @property
    def columns(self) -> list[str]:
        """The columns of a raw record, in order."""
        return [self.key, *self.fields, *self.free_text]

    @property
    def measured(self) -> list[str]:
        """The names of the continuous fields."""
        return list(self.measurements)

    @property
    def outcome(self) -> str:
        """The name of the 0/1 outcome column."""
        return self.risk.outcome

    def fields_without(self, *excluded: str) -> list[str]:
        """Return the fields in table order, omitting those in ``excluded``."""
        return [name for name in self.fields if name not in excluded]

    def fit(self, raw_df: DataFrame) -> FillValues:
        """Compute the column means used to impute missing values."""
        return cleaning.fit_fill_values(raw_df, self.cleaning)

    def observe(self, raw_df: DataFrame) -> DataFrame:
        """Parse and trim values without imputing, and add the outcome and age band."""
        return stratification.with_outcome(
            cleaning.observe(raw_df, self.cleaning), self.risk
        )

    def clean(
        self, raw_df: DataFrame, fill_values: FillValues | None = None
    ) -> DataFrame:
        """Parse, trim and impute values. If ``fill_values`` is omitted, the means are computed from ``raw_df``."""
        return cleaning.clean(raw_df, self.cleaning, fill_values)

    def score(
        self, raw_df: DataFrame, fill_values: FillValues | None = None
    ) -> DataFrame:
        """Clean the records and add their outcome, age band, risk score, risk level and severity."""
        return stratification.stratify(self.clean(raw_df, fill_values), self.risk)
