"""Derive the outcome, age band, risk score, risk level and severity of each cleaned record."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cohortstats.functions.bands import Bands, grade_label
from cohortstats.functions.columns import sum_columns, column


@dataclass(frozen=True)
class RiskFactor:
    """A rule that adds ``points`` when ``field`` is ``at_least`` a threshold or ``equals`` a value."""

    field: str
    at_least: float | None = None
    equals: str | bool | None = None
    points: int = 1

    def __post_init__(self) -> None:
        if (self.at_least is None) == (self.equals is None):
            raise ValueError(
                f"risk factor {self.field} needs either at_least or equals"
            )

    def present(self) -> Column:
        """Return 1 if the record has this risk factor, else 0. Nulls never match."""
        value = column(self.field)
        condition = (
            value == self.equals if self.at_least is None else value >= self.at_least
        )
        return when(condition, 1).otherwise(0)


@dataclass(frozen=True)
class RiskRules:
    """Risk stratification settings.

    ``grade`` names the diagnosis column (0 for healthy), and ``outcome`` names the 0/1 column derived from it.
    """

    grade: str
    outcome: str
    severities: tuple[str, ...]
    age: str
    age_bands: Bands
    factors: tuple[RiskFactor, ...]
    levels: Bands

    @property
    def top_score(self) -> int:
        """The maximum possible risk score."""
        return sum(max(factor.points, 0) for factor in self.factors)


def binary_outcome(grade: Column, threshold: float = 0) -> Column:
    """Return 1 if ``grade`` exceeds ``threshold``, else 0. Nulls map to 0."""
    return when(grade > threshold, 1).otherwise(0)


def risk_score(factors: Iterable[RiskFactor]) -> Column:
    """Sum the points of all risk factors present in the record."""
    return sum_columns(factor.present() * factor.points for factor in factors)


def with_outcome(df: DataFrame, rules: RiskRules) -> DataFrame:
    """Add the outcome and ``age_group``, which do not depend on missing-value imputation."""
    return df.withColumns(
        {
            rules.outcome: binary_outcome(column(rules.grade)),
            "age_group": rules.age_bands.label(column(rules.age)),
        }
    )


def stratify(cleaned_df: DataFrame, rules: RiskRules) -> DataFrame:
    """Add the outcome, ``age_group``, ``risk_score``, ``risk_level`` and ``severity``."""
    return (
        with_outcome(cleaned_df, rules)
        .withColumn("risk_score", risk_score(rules.factors))
        .withColumns(
            {
                "risk_level": rules.levels.label(col("risk_score")),
                "severity": grade_label(column(rules.grade), rules.severities),
            }
        )
    )
