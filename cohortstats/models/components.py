"""Principal component analysis (PCA) of the correlation matrix."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from cohortstats.functions.columns import sum_columns, column
from cohortstats.models.gaussian import pattern_statistics


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model.

    The rows of ``loadings`` are unit eigenvectors, sorted by descending eigenvalue and signed so that
    the entry with the largest magnitude is positive.
    """

    columns: tuple[str, ...]
    mean: np.ndarray
    std_dev: np.ndarray
    eigenvalues: np.ndarray
    loadings: np.ndarray

    def score(self, component: int) -> Column:
        """Project each row onto a component (zero-indexed). The scores' sample variance equals the eigenvalue."""
        weights = self.loadings[component] / self.std_dev
        terms = zip(self.columns, self.mean.tolist(), weights.tolist())
        return sum_columns(
            (column(name) - mean) * weight for name, mean, weight in terms
        )


def fit_pca(df: DataFrame, columns: Sequence[str]) -> PrincipalComponents | None:
    """Fit PCA to the complete cases in one scan. Return None if there are none or a column is constant."""
    patterns = pattern_statistics(df, columns)
    complete = next((pattern for pattern in patterns if pattern.present.all()), None)
    if complete is None or not np.diag(complete.covariance).all():
        return None
    population_std = np.sqrt(np.diag(complete.covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(
        complete.covariance / np.outer(population_std, population_std)
    )
    loadings = eigenvectors.T[::-1]
    largest_loadings = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1
    )
    std_dev = population_std * np.sqrt(complete.rows / (complete.rows - 1))
    return PrincipalComponents(
        tuple(columns),
        complete.mean,
        std_dev,
        eigenvalues[::-1].clip(0),
        loadings * np.sign(largest_loadings),
    )
