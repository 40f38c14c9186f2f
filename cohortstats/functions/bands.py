"""Column expressions that bin numeric values into labelled categories."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit, when


@dataclass(frozen=True)
class Bands:
    """Contiguous labelled bins defined by ascending ``edges``, with one more label than edges.

    A value equal to an edge falls in the upper band, or in the lower one if ``upper_inclusive``.
    Nulls map to ``null_label``.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    upper_inclusive: bool = False
    null_label: str | None = None

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError("bands need exactly one more label than edges")
        if list(self.edges) != sorted(set(self.edges)):
            raise ValueError("band edges must be strictly ascending")

    def label(self, value: Column) -> Column:
        """Return the label of the band containing ``value``."""
        case_expr = when(value.isNull(), lit(self.null_label))
        for edge, label in zip(self.edges, self.labels):
            case_expr = case_expr.when(
                value <= edge if self.upper_inclusive else value < edge, label
            )
        return case_expr.otherwise(self.labels[-1])

    def position(self, label: Column) -> Column:
        """Return the 1-based index of a band label, for use as a sort key."""
        return array_position(lit(list(self.labels)), label)


def grade_label(grade: Column, labels: tuple[str, ...]) -> Column:
    """Map a grade of exactly i to ``labels[i]``. Any other grade, including null, maps to the last label."""
    exact_matches = [
        when(grade == index, label) for index, label in enumerate(labels[:-1])
    ]
    return coalesce(*exact_matches, lit(labels[-1]))


def significance_label(p_value: Column, alpha: float) -> Column:
    """Return 'Yes' if p < alpha, otherwise 'No' (including when the test could not be run)."""
    return when(p_value < alpha, "Yes").otherwise("No")


def direction(correlation: Column) -> Column:
    """Return 'Positive' if the correlation is above zero, otherwise 'Negative'."""
    return when(correlation > 0, "Positive").otherwise("Negative")


# Cohen's conventional thresholds for absolute correlation and Cramer's V.
CORRELATION_STRENGTH = Bands(
    (0.1, 0.3, 0.5), ("Very Weak", "Weak", "Moderate", "Strong"), null_label="Very Weak"
)
EFFECT_SIZE = Bands(
    (0.1, 0.3, 0.5), ("Negligible", "Small", "Medium", "Large"), null_label="Negligible"
)
