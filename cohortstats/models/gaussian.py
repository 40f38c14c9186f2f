"""Fit a multivariate normal distribution to incomplete data by expectation-maximization (EM).

For rows with the same missingness pattern, the count, mean and covariance are sufficient statistics.
One scan computes them for at most 2^k patterns, so the EM iterations never rescan the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

from cohortstats.functions.columns import quote_identifier

MAX_VARIABLES = 12


@dataclass(frozen=True)
class MissingnessPattern:
    """Statistics for rows with exactly the ``present`` variables. Missing variables have zero mean and covariance."""

    present: np.ndarray
    rows: float
    mean: np.ndarray
    covariance: np.ndarray
    fold: int = 0


@dataclass(frozen=True)
class Gaussian:
    """A fitted mean vector and covariance matrix."""

    mean: np.ndarray
    covariance: np.ndarray
    converged: bool = True
    iterations: int = 0

    def precision(self, present: np.ndarray) -> np.ndarray:
        """Return the inverse covariance of the ``present`` variables, with zeros for the others."""
        std_dev = np.sqrt(np.diag(self.covariance).clip(0))
        # Invert the correlation matrix, since very different scales can make the covariance numerically singular.
        scale = np.divide(
            1, std_dev, out=np.zeros_like(std_dev), where=present & (std_dev > 0)
        )
        scale_matrix = np.outer(scale, scale)
        return (
            np.linalg.pinv(self.covariance * scale_matrix, hermitian=True)
            * scale_matrix
        )

    def given(self, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the regression slopes of all variables on the ``present`` ones, and the conditional covariance."""
        slopes = self.covariance @ self.precision(present)
        slopes[present] = np.eye(len(present))[present]
        return slopes, (self.covariance - slopes @ self.covariance) * np.outer(
            ~present, ~present
        )


def pattern_code(columns: Sequence[str]) -> Column:
    """Return a bitmask in which bit i is set if column i is non-null."""
    return expr(
        " + ".join(
            f"IF({quote_identifier(name)} IS NULL, 0, {1 << i})"
            for i, name in enumerate(columns)
        )
    )


def decode_pattern_mask(code: int, num_vars: int) -> np.ndarray:
    """Decode a ``pattern_code`` bitmask into a boolean array."""
    return (code >> np.arange(num_vars) & 1).astype(bool)


def pattern_statistics(
    df: DataFrame, columns: Sequence[str], fold: Column | None = None
) -> list[MissingnessPattern]:
    """Compute statistics per missingness pattern and optional low-cardinality ``fold``, excluding all-null rows."""
    if len(columns) > MAX_VARIABLES:
        raise ValueError(f"at most {MAX_VARIABLES} variables can be fitted jointly")
    values = [f"coalesce(double({quote_identifier(name)}), 0D)" for name in columns]
    upper_idx = np.triu_indices(len(columns))

    def build_array_expr(template: str, name: str) -> Column:
        return expr(
            f"array({', '.join(template.format(value) for value in values)}) AS {name}"
        )

    keys = pattern_code(columns).alias("code"), lit(0 if fold is None else fold).alias(
        "fold"
    )
    summary_df = df.groupBy(*keys).agg(
        count("*").alias("rows"),
        build_array_expr("IF(min({0}) = max({0}), min({0}), avg({0}))", "mean"),
        build_array_expr("min({0}) < max({0})", "varies"),
        expr(
            f"array({', '.join(f'covar_pop({values[a]}, {values[b]})' for a, b in zip(*upper_idx))}) AS covariance"
        ),
    )
    patterns = []
    for row in sorted(summary_df.collect()):
        covariance = np.zeros((len(columns), len(columns)))
        covariance[upper_idx] = covariance.T[upper_idx] = row.covariance
        covariance *= np.outer(row.varies, row.varies)
        patterns.append(
            MissingnessPattern(
                decode_pattern_mask(row.code, len(columns)),
                row.rows,
                np.array(row.mean),
                covariance,
                row.fold,
            )
        )
    return [pattern for pattern in patterns if pattern.present.any()]


def pool_moments(
    counts: np.ndarray, means: np.ndarray, covariances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Combine per-group moments into an overall mean and covariance."""
    weights = counts / counts.sum()
    mean = means[0] + weights @ (means - means[0])
    deviations = means - mean
    covariance = (
        np.tensordot(weights, covariances, 1) + (deviations.T * weights) @ deviations
    )
    return mean, (covariance + covariance.T) / 2


def fit_gaussian(
    patterns: Sequence[MissingnessPattern],
    num_vars: int,
    tolerance: float = 1e-12,
    max_steps: int = 2000,
) -> Gaussian:
    """Fit the maximum-likelihood Gaussian by EM. Variables that are never observed get zero mean and variance."""
    if not patterns:
        return Gaussian(
            np.zeros(num_vars), np.zeros((num_vars, num_vars)), converged=False
        )
    counts = np.array([pattern.rows for pattern in patterns], dtype=float)
    present = np.array([pattern.present for pattern in patterns])
    means = np.array([pattern.mean for pattern in patterns])
    covariances = np.array([pattern.covariance for pattern in patterns])

    initial_mean = np.zeros(num_vars)
    initial_variance = np.zeros(num_vars)
    for i in np.flatnonzero(present.any(axis=0)):
        is_observed = present[:, i]
        mean, covariance = pool_moments(
            counts[is_observed], means[is_observed], covariances[is_observed]
        )
        initial_mean[i], initial_variance[i] = mean[i], covariance[i, i]
    fit = Gaussian(initial_mean, np.diag(initial_variance))
    scale = np.where(initial_variance > 0, np.sqrt(initial_variance), 1)

    for step in range(1, max_steps + 1):
        slopes, conditional_covs = map(np.array, zip(*map(fit.given, present)))
        conditional_means = fit.mean + np.einsum(
            "pij,pj->pi", slopes, (means - fit.mean) * present
        )
        mean, covariance = pool_moments(
            counts,
            conditional_means,
            slopes @ covariances @ slopes.transpose(0, 2, 1) + conditional_covs,
        )
        max_change = np.abs(
            np.vstack([mean - fit.mean, (covariance - fit.covariance) / scale[:, None]])
            / scale
        ).max()
        fit = Gaussian(
            mean,
            covariance,
            bool(max_change < tolerance and present.any(axis=0).all()),
            step,
        )
        if max_change < tolerance:
            break
    return fit
