"""Exposure effect estimation by propensity score matching."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    lit,
    sqrt,
    stddev,
    try_divide,
    xxhash64,
)

from cohortstats.functions.columns import column, nested_literal
from cohortstats.functions.tails import Z_95, chi_square_p_value
from cohortstats.models.encoding import Encoding
from cohortstats.models.predictors import fit_classifier
from cohortstats.operators.matching import match_by_rank
from cohortstats.operators.moments import cohort_moments

# Conventional threshold on the standardised mean difference (SMD), below which a covariate counts as balanced.
SMD_THRESHOLD = 0.1


def match_on_propensity(
    cohort_df: DataFrame,
    encoding: Encoding,
    exposure: str,
    key: str,
    caliper: float = 0.05,
) -> DataFrame:
    """Match exposed to unexposed subjects 1:1 without replacement, as full-row ``case`` and ``control`` structs.

    The fitted log odds of the 0/1 exposure, ``propensity_logit``, are split into bins ``caliper``
    standard deviations wide, and subjects are matched at random within each bin.
    """
    model = fit_classifier(cohort_df, encoding, exposure)
    scored_df = model.with_scores(cohort_df, ["_unexposed", "propensity_logit"]).drop(
        "_unexposed"
    )
    bin_width = caliper * (scored_df.agg(stddev("propensity_logit")).first()[0] or 1.0)
    binned_df = scored_df.withColumns(
        {"band": floor(col("propensity_logit") / bin_width), "_turn": xxhash64(key)}
    )
    return match_by_rank(
        binned_df, ["band"], column(exposure) == 1, ["_turn", key], scored_df.columns
    ).drop("band")


def estimate_paired_effect(pairs_df: DataFrame, outcome: str) -> DataFrame:
    """Return one row with the risk difference among the matched exposed, its 95% CI, and McNemar's test and odds ratio."""
    case = col("case")[outcome]
    control = col("control")[outcome]
    difference = col("risk_difference")
    margin = Z_95 * col("std_error")
    return pairs_df.agg(
        count("*").alias("pair_count"),
        count_if(case > control).alias("b"),
        count_if(case < control).alias("c"),
        avg(case - control).alias("risk_difference"),
        try_divide(stddev(case - control), sqrt(count("*"))).alias("std_error"),
    ).select(
        "pair_count",
        difference,
        (difference - margin).alias("ci_low"),
        (difference + margin).alias("ci_high"),
        try_divide("b", "c").alias("odds_ratio"),
        chi_square_p_value(expr("try_divide(pow(b - c, 2), b + c)"), lit(1)).alias(
            "p_value"
        ),
    )


def covariate_balance(
    cohort_df: DataFrame,
    pairs_df: DataFrame,
    encoding: Encoding,
    exposure: str,
    outcome: str,
) -> DataFrame:
    """Compute both groups' means and the SMD for the outcome and every feature, before and after matching."""
    measures = {outcome: column(outcome)} | {
        feature.name: feature.value for feature in encoding.features()
    }
    names_by_alias = {f"_measure_{i}": name for i, name in enumerate(measures)}
    matched_df = pairs_df.select(inline(array("case", "control"))).select(
        *cohort_df.columns
    )

    def compute_balance(df: DataFrame, stage: str) -> DataFrame:
        measures_df = df.withColumns(
            {alias: measures[name] for alias, name in names_by_alias.items()}
        )
        pooled_std_dev = "sqrt((diseased.variance_pop + healthy.variance_pop) / 2)"
        return cohort_moments(measures_df, list(names_by_alias), exposure).selectExpr(
            "variable",
            f"diseased.mean AS exposed_mean_{stage}",
            f"healthy.mean AS unexposed_mean_{stage}",
            f"IF(diseased.mean = healthy.mean, 0D, try_divide(diseased.mean - healthy.mean, {pooled_std_dev})) AS smd_{stage}",
        )

    return (
        compute_balance(cohort_df, "before")
        .join(compute_balance(matched_df, "after"), "variable")
        .withColumn(
            "variable",
            nested_literal(names_by_alias, "map<string, string>")[col("variable")],
        )
    )
