"""Compare sites and map them to networks and regions using the site register."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    expr,
    lit,
    lower,
    row_number,
    try_divide,
)

from cohortstats.operators.lookup import Lookup, null_safe_join
from cohortstats.operators.reshape import with_grand_total
from cohortstats.operators.strata import roll_up_totals, totals
from cohortstats.sources.workspace import checkpoint

UNREGISTERED = "unregistered"


def with_region(df: DataFrame, register_df: DataFrame, site_col: str) -> DataFrame:
    """Look up each record's ``health_region`` in the site register. ``df`` may be a streaming DataFrame."""
    region_lookup = Lookup.stored(
        register_df.select(site_col, "health_region").dropna(subset=site_col)
    )
    return region_lookup.join(df, [site_col]).fillna(UNREGISTERED, ["health_region"])


def unregistered(
    site_counts: DataFrame, register_df: DataFrame, site_col: str
) -> DataFrame:
    """Return sites missing from the register, with any case-insensitive match as ``registered_name``."""
    names_df = register_df.groupBy(lower(site_col).alias("_folded")).agg(
        F.min(site_col).alias("registered_name")
    )
    unmatched_df = site_counts.join(register_df, site_col, "left_anti").withColumn(
        "_folded", lower(site_col)
    )
    return unmatched_df.join(names_df, "_folded", "left").drop("_folded")


def roll_up(site_counts: DataFrame, register_df: DataFrame, site_col: str) -> DataFrame:
    """Roll up site counts to network, region and grand totals. Registered sites without records count as 0."""
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in site_counts.columns
        if name != site_col
    ]
    joined_df = checkpoint(
        site_counts.join(register_df, site_col, "full").fillna(
            UNREGISTERED, ["health_region"]
        )
    )
    grouping_sets = {
        "site": ["health_region", "network", site_col],
        "network": ["health_region", "network"],
        "region": ["health_region"],
    }
    return with_grand_total(joined_df, grouping_sets, *sums)


def standardized_rates(
    df: DataFrame, site_col: str, strata: Sequence[str], outcome: str
) -> DataFrame:
    """Compare each site's observed and expected cases using indirect standardisation over ``strata``."""
    totals_df = checkpoint(totals(df, [site_col, *strata], outcome))
    pooled_rates = roll_up_totals(totals_df, strata).selectExpr(
        *strata, "disease_count / total_count AS rate"
    )
    return (
        null_safe_join(totals_df, pooled_rates, strata)
        .groupBy(site_col)
        .agg(
            expr("sum(total_count) AS total_count"),
            expr("sum(disease_count) AS disease_count"),
            expr("sum(total_count * rate) AS expected_count"),
            expr("sum(total_count * rate * (1 - rate)) AS variance"),
        )
        .withColumns(
            {
                "standardized_ratio": try_divide("disease_count", "expected_count"),
                "z_score": expr(
                    "try_divide(disease_count - expected_count, sqrt(variance))"
                ),
            }
        )
        .drop("variance")
    )


def top_k_per_site(
    df: DataFrame,
    site_col: str,
    key_col: str,
    score_col: str,
    k: int,
    max_distinct_scores: int,
) -> DataFrame:
    """Rank the top ``k`` patients per site by their highest score, breaking ties by ascending key.

    A patient has at most ``max_distinct_scores`` different scores, so the top k patients are among the first
    ``k * max_distinct_scores`` (score, key) pairs. Spark applies that limit in each task before the shuffle.
    """
    window = Window.partitionBy(site_col).orderBy(desc(score_col), key_col)
    return (
        df.dropna(subset=key_col)
        .select(site_col, key_col, score_col, dense_rank().over(window).alias("_place"))
        .filter(col("_place") <= k * max_distinct_scores)
        .groupBy(site_col, key_col)
        .agg(F.max(score_col).alias(score_col))
        .select(site_col, row_number().over(window).alias("rank"), key_col, score_col)
        .filter(col("rank") <= k)
    )
