"""Exact k-nearest-neighbour search for low-dimensional data, implemented as a spatial join.

A k-d tree partitions the candidates until each leaf (``_box``) fits in one task. Each query first
searches its own leaf. The k-th distance found there is an upper bound on the true one, so the query then
searches only the other leaves within that radius. Duplicate points are collapsed beforehand on both sides.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from cohortstats.functions.columns import nested_literal
from cohortstats.functions.draws import uniform_draw
from cohortstats.operators.lookup import Lookup, split_by_bloom_filter
from cohortstats.operators.reshape import create_literal_df
from cohortstats.sources.workspace import checkpoint, stage

MAX_LEAF_SIZE = 20_000

# Approximate sample size per splitting iteration, and target sample size per new leaf.
_SAMPLE_POINTS, _SAMPLE_PER_BOX = 500_000, 128

# Maximum number of points and queries per batch of distance computations within a task.
_LEAF_POINTS, _QUERY_CHUNK = 256, 4096


@dataclass(frozen=True)
class Cut:
    """An internal k-d tree node. Each child is another ``Cut`` or a leaf ID."""

    axis: int
    at: float
    low: "Cut | int"
    high: "Cut | int"


def build_kd_tree(
    points: np.ndarray, max_leaf_size: int, leaf_ids: Iterator[int] | None = None
) -> Cut | int:
    """Split the points at the median of their widest axis until no leaf exceeds ``max_leaf_size``."""
    leaf_ids = leaf_ids or itertools.count()
    if len(points) <= max_leaf_size:
        return next(leaf_ids)
    median = np.median(points, axis=0)
    # Many points may equal the median; assign them to whichever side gives the more balanced split.
    thresholds = np.stack([median, np.nextafter(median, np.inf)])
    low_fraction = (points[:, None, :] < thresholds).mean(axis=0)
    scores = np.minimum(low_fraction, 1 - low_fraction) * np.abs(points - median).mean(
        axis=0
    )
    if not scores.any():
        return next(leaf_ids)
    threshold_index, axis = np.unravel_index(scores.argmax(), scores.shape)
    is_low = points[:, axis] < thresholds[threshold_index, axis]
    return Cut(
        int(axis),
        float(thresholds[threshold_index, axis]),
        build_kd_tree(points[is_low], max_leaf_size, leaf_ids),
        build_kd_tree(points[~is_low], max_leaf_size, leaf_ids),
    )


def find_leaves(
    tree: Cut | int, points: np.ndarray, radius: np.ndarray | None = None
) -> Iterator[tuple]:
    """Yield the ID of each non-empty leaf with the indices of the points it contains.

    Given a ``radius`` per point, yield instead the points outside the leaf but within that distance of it.
    """
    stack = [(tree, np.arange(len(points)), np.zeros_like(points))]
    while stack:
        node, rows, offsets = stack.pop()
        if not isinstance(node, Cut):
            rows = rows if radius is None else rows[offsets.any(axis=1)]
            if len(rows):
                yield node, rows
            continue
        signed_distance = points[rows, node.axis] - node.at
        for child, inside in (
            (node.low, signed_distance < 0),
            (node.high, signed_distance >= 0),
        ):
            in_range, child_offsets = inside, offsets
            if radius is not None:
                child_offsets = offsets.copy()
                child_offsets[~inside, node.axis] = (
                    np.abs(signed_distance[~inside]) + np.finfo(float).tiny
                )
                in_range = np.linalg.norm(child_offsets, axis=1) < radius[rows]
            if in_range.any():
                stack.append((child, rows[in_range], child_offsets[in_range]))


def _nearest_in_leaf(
    queries: np.ndarray, radius: np.ndarray, points: np.ndarray, k: int
) -> tuple:
    """Return distances and indices of each query's k nearest points within its radius; index -1 means no match."""
    tree = build_kd_tree(points, _LEAF_POINTS)
    indices_by_leaf = dict(find_leaves(tree, points))
    distances = np.repeat(radius[:, None], k, axis=1)
    neighbour_indices = np.full((len(queries), k), -1)

    def update_neighbours(assignments: Iterator[tuple]) -> None:
        for leaf_id, query_indices in assignments:
            for rows in np.array_split(
                query_indices, len(query_indices) // _QUERY_CHUNK + 1
            ):
                deltas = queries[rows, None] - points[indices_by_leaf[leaf_id]]
                merged_distances = np.hstack(
                    [distances[rows], np.sqrt(np.einsum("qpd,qpd->qp", deltas, deltas))]
                )
                merged_indices = np.hstack(
                    [
                        neighbour_indices[rows],
                        np.broadcast_to(indices_by_leaf[leaf_id], deltas.shape[:2]),
                    ]
                )
                top_k = np.argpartition(merged_distances, k - 1, axis=1)[:, :k]
                distances[rows], neighbour_indices[rows] = np.take_along_axis(
                    merged_distances, top_k, 1
                ), np.take_along_axis(merged_indices, top_k, 1)

    update_neighbours(find_leaves(tree, queries))
    update_neighbours(find_leaves(tree, queries, distances.max(axis=1)))
    return distances, neighbour_indices


def assign_leaf(tree: Cut | int, axes: Sequence[str]) -> Column:
    """Return each row's leaf ID by traversing a flattened copy of the tree."""
    nodes, depths, flat_nodes = [tree], [0], []
    for i, node in enumerate(nodes):
        if isinstance(node, Cut):
            flat_nodes.append({"axis": node.axis, "at": node.at, "low": len(nodes)})
            nodes += [node.low, node.high]
            depths += [depths[i] + 1] * 2
        else:
            flat_nodes.append({"box": node})
    node_array = nested_literal(
        flat_nodes, "array<struct<axis: int, at: double, low: int, box: long>>"
    )

    def descend(node: Column, _: Column) -> Column:
        is_high = array(*axes)[node["axis"]] >= node["at"]
        return coalesce(node_array[node["low"] + is_high.cast("int")], node)

    return aggregate(array_repeat(lit(0), depths[-1]), node_array[0], descend)["box"]


def _replace_leaves(tree: Cut | int, subtrees: Mapping[int, Cut | int]) -> Cut | int:
    if isinstance(tree, Cut):
        return Cut(
            tree.axis,
            tree.at,
            _replace_leaves(tree.low, subtrees),
            _replace_leaves(tree.high, subtrees),
        )
    return subtrees.get(tree, tree)


def fit_kd_tree(
    points: DataFrame,
    axes: Sequence[str],
    max_leaf_size: int,
    sample_points: int = _SAMPLE_POINTS,
) -> Cut | int:
    """Fit a k-d tree with at most ``max_leaf_size`` rows per leaf. No point may occur more often than that.

    Each iteration counts the rows per leaf and splits the largest leaves using a sample of bounded size.
    """
    tree, leaf_ids = 0, itertools.count(1)
    for iteration in itertools.count():
        assigned = points.select(*axes, assign_leaf(tree, axes).alias("_box"))
        oversized = (
            assigned.groupBy("_box")
            .count()
            .where(col("count") > max_leaf_size)
            .orderBy(desc("count"), "_box")
        )
        leaf_sizes = dict(
            oversized.take(max(sample_points // (2 * _SAMPLE_PER_BOX), 1))
        )
        if not leaf_sizes:
            return tree
        # Target at most 75% of the leaf capacity to allow for sampling error.
        target_size = 0.75 * max_leaf_size
        fraction = min(
            _SAMPLE_PER_BOX / target_size, sample_points / sum(leaf_sizes.values()), 1.0
        )
        leaves_to_split = broadcast(
            create_literal_df(points.sparkSession, zip(leaf_sizes), "_box long")
        )
        sample = (
            assigned.where(uniform_draw(lit(iteration), *map(col, axes)) < fraction)
            .join(leaves_to_split, "_box")
            .toPandas()
        )
        samples_per_leaf = max(int(target_size * fraction), 1)
        subtrees = {
            leaf_id: build_kd_tree(
                rows[list(axes)].to_numpy(), samples_per_leaf, leaf_ids
            )
            for leaf_id, rows in sample.groupby("_box")
        }
        tree = _replace_leaves(tree, subtrees)


class _KdTreeIndex:
    """A spatial index that partitions candidates by k-d tree leaf for distributed search."""

    def __init__(
        self,
        candidates: DataFrame,
        axes: Sequence[str],
        key: str,
        k: int,
        max_leaf_size: int,
    ) -> None:
        self.axes = list(axes)
        self.key = key
        self.k = k
        self.box_points = max_leaf_size
        self.carried = [name for name in candidates.columns if name not in axes]
        self.tree = fit_kd_tree(candidates, axes, max(max_leaf_size, k))
        self.boxed = self.at_home(candidates)

    def at_home(self, df: DataFrame) -> DataFrame:
        """Add ``_box``, the ID of the leaf containing each row."""
        return df.withColumn("_box", assign_leaf(self.tree, self.axes))

    def elsewhere(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and leaf (``_box``) within its ``_radius``, excluding its own leaf."""
        tree, axes = self.tree, self.axes

        def assign_nearby_leaves(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                assignments = dict(
                    find_leaves(
                        tree, batch[axes].to_numpy(), batch["_radius"].to_numpy()
                    )
                )
                if assignments:
                    leaf_ids = np.repeat(
                        list(assignments), [len(rows) for rows in assignments.values()]
                    )
                    yield batch.iloc[np.concatenate(list(assignments.values()))].assign(
                        _box=leaf_ids
                    )

        return queries.mapInPandas(
            assign_nearby_leaves, queries.withColumn("_box", lit(0).cast("long")).schema
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Find each query's k nearest candidates within its assigned leaf and search radius."""
        axes = self.axes
        output_cols = self.carried
        key = self.key
        k = self.k

        def search_leaf(
            query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            if query_pdf.empty or candidate_pdf.empty:
                return pd.DataFrame()
            # Sort so that tie-breaking between equidistant candidates does not depend on input order.
            candidate_pdf = candidate_pdf.sort_values([*axes, key])
            distances, indices = _nearest_in_leaf(
                query_pdf[axes].to_numpy(),
                query_pdf["_radius"].to_numpy(),
                candidate_pdf[axes].to_numpy(),
                k,
            )
            is_match = indices >= 0
            parts = (
                query_pdf[axes].iloc[is_match.nonzero()[0]],
                candidate_pdf[output_cols].iloc[indices[is_match]],
            )
            return pd.concat(
                [part.reset_index(drop=True) for part in parts], axis=1
            ).assign(distance=distances[is_match])

        schema = self.boxed.select(
            *axes, *output_cols, lit(0.0).alias("distance")
        ).schema
        query_groups, candidate_groups = self._in_shifts(stage(queries))
        return query_groups.cogroup(candidate_groups).applyInPandas(search_leaf, schema)

    def _in_shifts(self, queries: DataFrame) -> tuple[GroupedData, GroupedData]:
        """Group both sides by leaf. Leaves with many queries are salted, with candidates replicated per salt."""
        num_salts = ceil(count("*") / self.box_points).alias("_shifts")
        salt_counts = Lookup.computed(queries.groupBy("_box").agg(num_salts))

        def group_by_salted_key(df: DataFrame, salt: Column) -> GroupedData:
            joined = salt_counts.join(df, ["_box"], "inner")
            return joined.select(*df.columns, salt.alias("_shift")).groupBy(
                "_box", "_shift"
            )

        return (
            group_by_salted_key(queries, pmod(xxhash64(*self.axes), "_shifts")),
            group_by_salted_key(self.boxed, expr("explode(sequence(0L, _shifts - 1))")),
        )


def _limit_duplicates(
    candidates: DataFrame, axes: Sequence[str], key: str, k: int
) -> DataFrame:
    """Keep at most k candidates per point. Counting hashes first lets infrequent points skip the sort and shuffle."""
    hashed = candidates.withColumn("_point", F.hash(*axes))
    frequent_hashes = checkpoint(
        hashed.groupBy("_point").count().where(col("count") > k).select("_point")
    )
    within_limit, maybe_over_limit = split_by_bloom_filter(
        hashed, frequent_hashes, ["_point"]
    )
    # Spark applies this limit before the shuffle.
    row_number = F.row_number().over(Window.partitionBy(*axes).orderBy(key))
    capped = (
        maybe_over_limit.withColumn("_copy", row_number)
        .where(col("_copy") <= k)
        .drop("_copy")
    )
    return within_limit.union(capped).drop("_point")


def nearest_neighbours(
    query_df: DataFrame,
    candidates: DataFrame,
    axes: Sequence[str],
    key: str,
    k: int,
    max_leaf_size: int = MAX_LEAF_SIZE,
) -> DataFrame:
    """Join each query row to its ``k`` nearest candidates, with their ``rank`` and Euclidean ``distance``.

    Both inputs must have the non-null double columns ``axes`` and no other column in common. ``key``
    identifies a candidate.
    """
    index = _KdTreeIndex(
        stage(_limit_duplicates(candidates, axes, key, k)), axes, key, k, max_leaf_size
    )

    queries = query_df.select(*axes).distinct().withColumn("_radius", lit(float("inf")))
    same_leaf_matches = stage(index.search(index.at_home(queries)))
    kth_distance = when(count("distance") == k, F.max("distance")).otherwise(
        float("inf")
    )
    bounded_queries = (
        queries.unionByName(same_leaf_matches, allowMissingColumns=True)
        .groupBy(*axes)
        .agg(kth_distance.alias("_radius"))
    )
    other_leaf_matches = index.search(index.elsewhere(bounded_queries))

    rank = F.row_number().over(Window.partitionBy(*axes).orderBy("distance", key))
    nearest = (
        same_leaf_matches.unionByName(other_leaf_matches)
        .withColumn("rank", rank)
        .where(col("rank") <= k)
    )
    return Lookup.computed(nearest).join(query_df, axes, "inner")
