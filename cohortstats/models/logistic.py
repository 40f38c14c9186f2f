"""Logistic regression on binary factors, fitted to the full data, with standard errors.

k binary factors have at most 2^k combinations. One scan counts them, and Newton's method runs on the counts.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from cohortstats.operators.strata import totals

MAX_FACTORS = 16


@dataclass(frozen=True)
class LogisticFit:
    """Coefficients and standard errors per term, intercept first. Estimates are unreliable unless ``converged``."""

    terms: tuple[str, ...]
    rows: int
    coefficients: np.ndarray
    std_errors: np.ndarray
    converged: bool
    iterations: int


def fit_logistic(
    df: DataFrame,
    factors: Mapping[str, Column],
    outcome: str,
    tolerance: float = 1e-10,
    max_steps: int = 30,
) -> LogisticFit:
    """Fit an unregularized model by maximum likelihood. It does not converge without a unique finite optimum."""
    if len(factors) > MAX_FACTORS:
        raise ValueError(f"at most {MAX_FACTORS} factors can be fitted from counts")
    factor_cols = {f"_factor_{i}": factor for i, factor in enumerate(factors.values())}
    counts = totals(df.withColumns(factor_cols), list(factor_cols), outcome).collect()
    table = np.array(sorted(counts), dtype=float).reshape(-1, len(factor_cols) + 2)
    design = np.column_stack([np.ones(len(table)), table[:, :-2]])
    row_counts = table[:, -2]
    cases = table[:, -1]

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return cases @ np.logaddexp(0, -logits) + (row_counts - cases) @ np.logaddexp(
            0, logits
        )

    coefficients = np.zeros(design.shape[1])
    for step in range(1, max_steps + 1):
        probs = np.exp(-np.logaddexp(0, -design @ coefficients))
        fisher_information = (design.T * (row_counts * probs * (1 - probs))) @ design
        covariance = np.linalg.pinv(fisher_information, hermitian=True)
        newton_step = covariance @ design.T @ (cases - row_counts * probs)
        within_tolerance = np.abs(newton_step).max() < tolerance
        if within_tolerance:
            break
        while compute_loss(coefficients + newton_step) > compute_loss(coefficients) * (
            1 + 1e-12
        ):
            newton_step /= 2
        coefficients = coefficients + newton_step

    converged = bool(
        within_tolerance
        and np.linalg.matrix_rank(fisher_information) == len(coefficients)
    )
    std_errors = np.sqrt(np.diag(covariance).clip(0))
    return LogisticFit(
        ("intercept", *factors),
        int(row_counts.sum()),
        coefficients,
        std_errors,
        converged,
        step,
    )
