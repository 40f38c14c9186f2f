"""Random-effects shrinkage of small-group rates toward the pooled rate, on the log-odds scale."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from cohortstats.sources.workspace import checkpoint

log = logging.getLogger(__name__)


def paule_mandel(
    effects_df: DataFrame, tolerance: float = 1e-12, max_steps: int = 100
) -> tuple[float, float]:
    """Estimate the between-group variance and pooled mean from each group's ``effect`` and ``variance``.

    Solves for the variance at which the weighted sum of squares Q equals its degrees of freedom. 1/Q
    is concave and nearly linear in that variance, so Newton's method converges from below in a few
    aggregations. Logs a warning if it does not converge within ``max_steps``.
    """
    tau2, mean = 0.0, 0.0
    for _ in range(max_steps):
        weighted_df = effects_df.select(
            (1 / (col("variance") + tau2)).alias("w"), (col("effect") - mean).alias("e")
        )
        num_groups, w, we, wee, ww, wwe, wwee = weighted_df.selectExpr(
            "count(*)",
            "sum(w)",
            "sum(w * e)",
            "sum(w * e * e)",
            "sum(w * w)",
            "sum(w * w * e)",
            "sum(w * w * e * e)",
        ).first()
        if not num_groups:
            break
        shift = we / w
        mean += shift
        q_statistic = wee - shift * we
        dof = num_groups - 1
        if dof == 0 or q_statistic <= dof * (1 + tolerance):
            break
        tau2 += (
            q_statistic
            / dof
            * (q_statistic - dof)
            / (wwee - 2 * shift * wwe + shift**2 * ww)
        )
    else:
        log.warning(
            "the variance between groups had not converged after %d steps", max_steps
        )
    return tau2, mean


def shrink_rates(group_totals_df: DataFrame) -> DataFrame:
    """Add ``tau2`` and each group's ``shrunk_rate``, computed from ``total_count`` and ``disease_count``."""
    cases = col("disease_count") + 0.5
    non_cases = col("total_count") - col("disease_count") + 0.5
    estimates = {
        "effect": F.log(cases / non_cases),
        "variance": 1 / cases + 1 / non_cases,
    }
    effects_df = checkpoint(group_totals_df.withColumns(estimates))
    tau2, mean = paule_mandel(effects_df)
    log_odds = mean + tau2 / (col("variance") + tau2) * (col("effect") - mean)
    return effects_df.select(
        *group_totals_df.columns,
        lit(tau2).alias("tau2"),
        (1 / (1 + exp(-log_odds))).alias("shrunk_rate")
    )
