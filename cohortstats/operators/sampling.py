"""Stratified random sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, sqrt

from cohortstats.functions.columns import column
from cohortstats.functions.draws import uniform_draw
from cohortstats.operators.lookup import Lookup
from cohortstats.operators.running import with_row_index
from cohortstats.sources.workspace import stage


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    one_in: int,
    row_key: str,
    seed: int = 0,
    slack: float = 25.0,
) -> DataFrame:
    """Sample ceil(n / one_in) of each stratum's n rows without replacement, and add a sampling ``weight``.

    Selects the rows with the smallest random draws. Each draw is determined by ``seed`` and ``row_key``,
    which must be unique per row, even for duplicate records.

    Only rows whose draw is below a threshold are shuffled and ranked (Meng, "Scalable Simple Random
    Sampling and Stratified Sampling", 2013). A stratum has too few candidates with probability below
    exp(-slack), in which case sampling falls back to ranking all rows.
    """
    quotas = Lookup.computed(
        df.groupBy(*strata).agg(
            expr("count(*) AS _size"),
            expr(f"(count(*) - 1) DIV {one_in} + 1 AS _quota"),
        )
    )
    stratum_size = col("_size")
    quota = col("_quota")
    draws_df = quotas.join(df, strata).withColumn(
        "_draw", uniform_draw(column(row_key), lit(seed))
    )

    threshold = (quota + slack + sqrt(slack**2 + 2 * slack * quota)) / stratum_size
    candidates_df = stage(draws_df.filter(col("_draw") < threshold))
    strata_meeting_quota = (
        candidates_df.groupBy(*strata, "_quota").count().filter(col("count") >= quota)
    )
    if strata_meeting_quota.count() < quotas.table.count():
        candidates_df = draws_df

    ranked_df = with_row_index(candidates_df, strata, ["_draw", row_key], "_place")
    return ranked_df.filter(col("_place") < quota).select(
        *df.columns, (stratum_size / quota).alias("weight")
    )
