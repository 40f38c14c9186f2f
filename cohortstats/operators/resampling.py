"""Bootstrap confidence intervals and permutation tests.

Rows with the same value and outcome are interchangeable, so resampling only needs a count for each
combination. The table is scanned once to compute value counts, which are then resampled in blocks.
Each block seeds its own RNG, so results are deterministic across reruns and task retries.
"""

import hashlib
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    percentile,
    pmod,
    when,
    xxhash64,
)

from cohortstats.operators.quantiles import value_counts
from cohortstats.operators.reshape import add_missing_variables
from cohortstats.sources.workspace import checkpoint

# A block of this many distinct values takes about 16 MB for a thousand resamples.
BLOCK_VALUES = 2048

# Population size limit of NumPy's hypergeometric samplers.
_MAX_HYPERGEOMETRIC_POPULATION = 10**9


def _make_rng(*keys: object) -> np.random.Generator:
    digest = hashlib.sha256("/".join(map(str, keys)).encode()).digest()
    return np.random.default_rng(int.from_bytes(digest, "big"))


def _centred_counts(
    df: DataFrame, columns: Sequence[str], outcome: str
) -> tuple[DataFrame, int]:
    """Return value counts with each value's ``offset`` from the mean, and the maximum variable cardinality."""
    counts = checkpoint(value_counts(df, columns, outcome=outcome))
    stats = (
        counts.groupBy("variable")
        .agg(count("*"), expr("sum(value * count) / sum(count)"))
        .collect()
    )
    means = [when(col("variable") == name, mean) for name, _, mean in stats]
    offset = col("value") - coalesce(*means, lit(0.0))
    return counts.withColumn("offset", offset), max(
        (cardinality for _, cardinality, _ in stats), default=1
    )


def _block(num_blocks: int) -> Column:
    return pmod(xxhash64("value"), lit(num_blocks))


def bootstrap_correlations(
    df: DataFrame,
    columns: Sequence[str],
    outcome: str,
    resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 0,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Compute each variable's ``correlation`` with the 0/1 outcome and its percentile bootstrap interval.

    Uses the Poisson bootstrap, which gives each row a Poisson(1) weight per resample. Nulls and
    resamples with an undefined correlation are ignored.
    """

    def resample_block(key: tuple, block_pdf: pd.DataFrame) -> pd.DataFrame:
        block_pdf = block_pdf.sort_values("value")
        values = block_pdf["value"].to_numpy()
        offsets = block_pdf["offset"].to_numpy()
        observed = np.stack(
            [
                block_pdf["count"] - block_pdf["disease_count"],
                block_pdf["disease_count"],
            ]
        )
        # Resample 0 holds the observed counts.
        weights = np.concatenate(
            [
                observed[None],
                _make_rng(seed, *key).poisson(observed, (resamples, *observed.shape)),
            ]
        )
        row_counts = weights.sum(axis=1)
        case_counts = weights[:, 1]
        return pd.DataFrame(
            {
                "variable": key[0],
                "resample": np.arange(resamples + 1),
                "n": row_counts.sum(axis=1),
                "y": case_counts.sum(axis=1),
                "x": row_counts @ offsets,
                "xx": row_counts @ offsets**2,
                "xy": case_counts @ offsets,
                "low": np.where(row_counts > 0, values, np.inf).min(axis=1),
                "high": np.where(row_counts > 0, values, -np.inf).max(axis=1),
            }
        )

    counts, max_cardinality = _centred_counts(df, columns, outcome)
    schema = "variable string, resample long, n long, y long, x double, xx double, xy double, low double, high double"
    pearson_sql = "try_divide(xy - x * y / n, sqrt((xx - x * x / n) * y * (1 - y / n)))"
    tail_prob = (1 - confidence) / 2
    observed_corr = F.max(when(col("resample") == 0, col("r")))
    bounds = percentile(when(col("resample") > 0, col("r")), [tail_prob, 1 - tail_prob])
    intervals = (
        counts.groupBy("variable", _block(math.ceil(max_cardinality / block_values)))
        .applyInPandas(resample_block, schema)
        .groupBy("variable", "resample")
        .agg(
            *[F.sum(name).alias(name) for name in ("n", "y", "x", "xx", "xy")],
            expr("min(low) < max(high) AS varies"),
        )
        .selectExpr("variable", "resample", f"IF(varies, {pearson_sql}, NULL) AS r")
        .groupBy("variable")
        .agg(
            observed_corr.alias("correlation"),
            get(bounds, 0).alias("ci_low"),
            get(bounds, 1).alias("ci_high"),
        )
    )
    return add_missing_variables(intervals, columns, counts=[]).select(
        "variable",
        "correlation",
        lit(resamples).alias("resample_count"),
        "ci_low",
        "ci_high",
    )


def sample_hypergeometric(
    rng: np.random.Generator, group_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return the per-group counts of ``sample_size`` rows sampled without replacement.

    A population too large for NumPy is split by assigning each row to either half with equal probability.
    By symmetry, the sample can then come from the first half, or take all of it and the rest from the second.
    """
    sampled = np.zeros_like(group_sizes)
    while group_sizes.sum() >= _MAX_HYPERGEOMETRIC_POPULATION:
        half = rng.binomial(group_sizes, 0.5)
        if half.sum() >= sample_size:
            group_sizes = half
        else:
            sampled = sampled + half
            group_sizes = group_sizes - half
            sample_size = sample_size - half.sum()
    # When nearly every value is unique, sampling rows is much faster than drawing a count per value.
    method = "count" if group_sizes.sum() < 20 * len(group_sizes) else "marginals"
    return sampled + rng.multivariate_hypergeometric(
        group_sizes, sample_size, method=method
    )


def permutation_tests(
    df: DataFrame,
    columns: Sequence[str],
    outcome: str,
    permutations: int = 999,
    seed: int = 0,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each variable's ``n``, mean difference (diseased - healthy) and two-sided permutation ``p_value``.

    Each permutation preserves both group sizes exactly. If a variable's cardinality exceeds the block
    size, its cases are allocated top-down through a tree of blocks, so a task handles one node at a time.
    """

    def allocate_cases(
        key: tuple, counts_pdf: pd.DataFrame, node_pdf: pd.DataFrame
    ) -> np.ndarray:
        rng = _make_rng(seed, node_pdf["depth"].iloc[0], *key)
        return np.stack(
            [
                sample_hypergeometric(rng, counts_pdf["count"].to_numpy(), cases)
                for cases in node_pdf["cases"].iloc[0]
            ]
        )

    def allocate_to_blocks(
        key: tuple, blocks_pdf: pd.DataFrame, node_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        blocks_pdf = blocks_pdf.sort_values("child")
        case_counts = list(allocate_cases(key, blocks_pdf, node_pdf).T)
        depth = node_pdf["depth"].iloc[0] + 1
        return pd.DataFrame(
            {
                "variable": key[0],
                "node": blocks_pdf["child"],
                "depth": depth,
                "cases": case_counts,
            }
        )

    def sum_permuted_offsets(
        key: tuple, values_pdf: pd.DataFrame, node_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        values_pdf = values_pdf.sort_values("value")
        offset_sums = (
            allocate_cases(key, values_pdf, node_pdf) @ values_pdf["offset"].to_numpy()
        )
        return pd.DataFrame(
            {
                "variable": key[0],
                "permutation": np.arange(permutations),
                "excess": offset_sums,
            }
        )

    counts, max_cardinality = _centred_counts(df, columns, outcome)
    # The difference in means is proportional to "excess", the sum of the cases' offsets.
    observed_df = checkpoint(
        counts.groupBy("variable").agg(
            expr("sum(count) AS n"),
            expr("sum(disease_count) AS cases"),
            expr("sum(disease_count * offset) AS real_excess"),
            # Sums that differ only by floating-point error must count as equally extreme.
            expr("1e-14 * sum(count * abs(value)) AS tolerance"),
        )
    )
    nodes = observed_df.selectExpr(
        "variable",
        "0L AS node",
        "0L AS depth",
        f"array_repeat(cases, {permutations}) AS cases",
    )
    node_key, num_nodes = ("variable", "node"), 1
    while max_cardinality > num_nodes * block_values:
        fan_out = min(
            block_values, math.ceil(max_cardinality / (num_nodes * block_values))
        )
        blocks = counts.groupBy(
            "variable",
            _block(num_nodes).alias("node"),
            _block(num_nodes * fan_out).alias("child"),
        )
        nodes = (
            blocks.agg(F.sum("count").alias("count"))
            .groupBy(*node_key)
            .cogroup(nodes.groupBy(*node_key))
            .applyInPandas(
                allocate_to_blocks,
                "variable string, node long, depth long, cases array<long>",
            )
        )
        num_nodes *= fan_out

    results_df = (
        counts.withColumn("node", _block(num_nodes))
        .groupBy(*node_key)
        .cogroup(nodes.groupBy(*node_key))
        .applyInPandas(
            sum_permuted_offsets, "variable string, permutation long, excess double"
        )
        .groupBy("variable", "permutation")
        .agg(F.sum("excess").alias("excess"))
        .join(observed_df, "variable")
        .groupBy("variable", "n", "cases", "real_excess")
        .agg(expr("count_if(abs(excess) >= abs(real_excess) - tolerance) AS extreme"))
        .withColumn(
            "mean_difference",
            expr("try_divide(real_excess * n, double(cases) * (n - cases))"),
        )
        .withColumn(
            "p_value",
            expr(
                f"IF(mean_difference IS NULL, NULL, (1 + extreme) / {permutations + 1})"
            ),
        )
    )
    return add_missing_variables(results_df, columns, counts=["n"]).select(
        "variable", "n", "mean_difference", "p_value"
    )
