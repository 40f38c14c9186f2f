"""Deterministic k-means in a few passes over the data.

Lloyd's algorithm first converges on a coarse, fixed-size grid summary of the standardized rows.
Full passes then refine the centroids until almost no rows change cluster.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, struct

log = logging.getLogger(__name__)

# Grid extent in standard deviations on each side of the mean, and the maximum number of cells.
_GRID_REACH, _GRID_CELLS = 3.0, 2**15


def _squared_distances(feature_cols: Sequence[str], centroids: np.ndarray) -> list[str]:
    return [
        " + ".join(
            f"({col} - {coord!r}D) * ({col} - {coord!r}D)"
            for col, coord in zip(feature_cols, centroid)
        )
        for centroid in centroids.tolist()
    ]


def with_nearest_centre(
    df: DataFrame, feature_cols: Sequence[str], centroids: np.ndarray, output_col: str
) -> DataFrame:
    """Add the index of the nearest centroid as ``output_col``. Ties go to the lowest index."""
    distances = expr(
        f"array({', '.join(_squared_distances(feature_cols, centroids))})"
    ).cast("array<double>")
    nearest_idx = expr("int(array_position(_distances, array_min(_distances))) - 1")
    return (
        df.withColumn("_distances", distances)
        .withColumn(output_col, nearest_idx)
        .drop("_distances")
    )


def _weighted_centroids(
    labels: np.ndarray, weights: np.ndarray, points: np.ndarray
) -> np.ndarray:
    clusters = np.unique(labels)
    return np.array(
        [
            np.average(
                points[labels == label], axis=0, weights=weights[labels == label]
            )
            for label in clusters
        ]
    )


def _summarise_groups(
    df: DataFrame, feature_cols: Sequence[str], keys: Sequence[Column | str]
) -> tuple[np.ndarray, ...]:
    """Collect each group's keys, row count and feature means. The number of groups must be bounded."""
    groups = (
        df.groupBy(*keys).agg(count("*"), *[avg(col) for col in feature_cols]).collect()
    )
    stats = np.array(sorted(groups), dtype=float).reshape(
        -1, len(keys) + 1 + len(feature_cols)
    )
    return stats[:, : len(keys)], stats[:, len(keys)], stats[:, len(keys) + 1 :]


def _fit_grid_centres(
    df: DataFrame, feature_cols: Sequence[str], start: Column, max_steps: int
) -> np.ndarray:
    bins_per_side = max(int(_GRID_CELLS ** (1 / len(feature_cols)) / 2), 1)
    bin_exprs = [
        expr(
            f"least(greatest(floor({col} * {bins_per_side / _GRID_REACH}D), {-bins_per_side}), {bins_per_side - 1})"
        )
        for col in feature_cols
    ]
    keys, weights, means = _summarise_groups(df, feature_cols, [start, *bin_exprs])
    if not len(means):
        return means
    labels = keys[:, 0]
    for _ in range(max_steps):
        centroids = _weighted_centroids(labels, weights, means)
        prev_labels = labels
        labels = ((means[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
    return centroids


def fit_centres(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    start: Column,
    min_stable_fraction: float = 0.99,
    max_steps: int = 200,
) -> np.ndarray:
    """Fit k centroids to standardized points, or fewer if there are fewer than k distinct points.

    ``start`` assigns rows to at most k initial clusters; the within-cluster sum of squares never exceeds
    that of this assignment. The fit converges when at least ``min_stable_fraction`` of the rows are nearest
    to their own cluster's mean. A warning is logged if it does not converge within ``max_steps``.
    """
    if 2 ** len(feature_cols) > _GRID_CELLS:
        raise ValueError("too many axes for the starting grid")
    prev_centroids = centroids = _fit_grid_centres(df, feature_cols, start, max_steps)
    if not len(centroids):
        return centroids
    is_lloyd_update = False
    for _ in range(max_steps):
        assigned_df = with_nearest_centre(
            with_nearest_centre(df, feature_cols, prev_centroids, "_was"),
            feature_cols,
            centroids,
            "_is",
        )
        transitions, weights, means = _summarise_groups(
            assigned_df, feature_cols, ["_was", "_is"]
        )
        if (
            is_lloyd_update
            and weights[transitions[:, 0] == transitions[:, 1]].sum()
            >= min_stable_fraction * weights.sum()
        ):
            return prev_centroids
        prev_centroids = centroids
        centroids = _weighted_centroids(transitions[:, 1], weights, means)
        is_lloyd_update = True
        if len(centroids) < k:
            # Reseed an empty cluster at the point farthest from its nearest centroid.
            min_distance = expr(
                f"array_min(array({', '.join(_squared_distances(feature_cols, centroids))}))"
            )
            distance, *farthest_point = df.agg(
                F.max(struct(min_distance, *feature_cols))
            ).first()[0]
            if distance < 1e-24:
                break
            centroids = np.vstack([centroids, farthest_point])
            is_lloyd_update = False
    else:
        log.warning("the clusters had not settled after %d steps", max_steps)
    return centroids
