"""Outcome rates and means per stratum.

Each stratum is first aggregated to additive totals, which can be rolled up to any coarser grain
without another scan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, try_divide

from cohortstats.functions.columns import column, percent


def totals(
    df: DataFrame, keys: Sequence[str], outcome: str, measures: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total_count``, ``disease_count``, and each measure's sum and count per stratum."""
    return df.groupBy(*keys).agg(
        count("*").alias("total_count"),
        count_if(column(outcome) == 1).alias("disease_count"),
        *[F.sum(column(name)).alias(f"sum_of_{name}") for name in measures],
        *[count(column(name)).alias(f"count_of_{name}") for name in measures],
    )


def roll_up_totals(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up ``totals`` output to a subset of its grouping keys."""
    metric_cols = totals_df.columns[totals_df.columns.index("total_count") :]
    return totals_df.groupBy(*keys).agg(
        *[F.sum(column(name)).alias(name) for name in metric_cols]
    )


def with_rates_and_means(
    totals_df: DataFrame, mean_aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``disease_rate_pct`` and means to ``totals`` output. ``mean_aliases`` maps measures to output names."""
    mean_exprs = {
        alias: try_divide(column(f"sum_of_{name}"), column(f"count_of_{name}"))
        for name, alias in (mean_aliases or {}).items()
    }
    return totals_df.withColumns(
        {"disease_rate_pct": percent("disease_count", "total_count"), **mean_exprs}
    )
