"""Z-score standardisation of numeric columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from cohortstats.functions.columns import column
from cohortstats.operators.moments import column_moments, with_summary_stats


@dataclass(frozen=True)
class Scaling:
    """Per-column means and sample standard deviations used for standardisation."""

    means: Mapping[str, float | None]
    std_devs: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute each column's mean and standard deviation in a single scan."""
        rows = with_summary_stats(column_moments(df, columns)).collect()
        return cls(
            {row.variable: row.mean for row in rows},
            {row.variable: row.std_dev for row in rows},
        )

    def scaled(self) -> dict[str, Column]:
        """Return a z-score expression per column, keyed by ``scaled_<column>``. Constant columns map to 0."""
        return {
            f"scaled_{name}": (
                (column(name) - self.means[name]) / std_dev if std_dev else lit(0.0)
            )
            for name, std_dev in self.std_devs.items()
        }
