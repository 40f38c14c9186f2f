"""Exact per-field attribution of random forest predictions (TreeSHAP).

Contributions are Shapley values weighted by each node's training cover (Lundberg, Erion and Lee,
"Consistent Individualized Feature Attribution for Tree Ensembles", 2018). A leaf's contribution depends only
on which fields on its decision path a row satisfies, so it is precomputed once and looked up for each row.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, avg, col, count_if, lit, struct

from cohortstats.functions.columns import sum_columns, labelled_struct_array
from cohortstats.models.encoding import Encoding
from cohortstats.operators.bundles import coalesce_batches
from cohortstats.sources.files import child, read_json, write_json

# MLlib exposes tree nodes only in the saved model, whose format is known for these Spark versions.
_SUPPORTED_SPARK_VERSIONS = ("3.", "4.0.", "4.1.")
# Rows per attribution batch, and split conditions bit-packed per pass when deduplicating rows.
_EXPLAINED_ROWS, _CONDITION_BITS = 2**16, 32


@dataclass(frozen=True)
class Leaf:
    """Leaf node. ``table[i]`` holds the contributions of ``fields[i]``, indexed by the bitmask of failed path fields."""

    fields: tuple[int, ...]
    table: np.ndarray


@dataclass(frozen=True)
class Split:
    """Internal node. Rows go ``left`` if ``feature`` is at most ``threshold``; ``bit`` flags its field in the mask."""

    feature: int
    threshold: float
    bit: int
    left: "Split | Leaf"
    right: "Split | Leaf"


def _build_leaf(value: float, covers: Mapping[int, float]) -> Leaf:
    """Precompute a leaf's contributions from the fraction of training rows passing each path field's splits.

    A field's Shapley value is the integral, over t from 0 to 1, of its marginal effect when every other
    field is known with probability t. The integrand is a polynomial, so Gaussian quadrature is exact.
    """
    cover = np.array(list(covers.values()))
    indices = np.arange(len(covers))
    effects = 1 - (np.arange(2 ** len(covers))[:, None] >> indices & 1) - cover
    nodes, weights = np.polynomial.legendre.leggauss(len(covers) // 2 + 1)
    pass_probs = cover + (nodes[:, None, None] + 1) / 2 * effects
    table = [
        value
        * effects[:, i]
        * (weights / 2 @ np.delete(pass_probs, i, axis=2).prod(axis=2))
        for i in indices
    ]
    return Leaf(tuple(covers), np.array(table))


def _build_tree(
    nodes: Mapping[int, Row],
    feature_to_field: Sequence[int],
    at: int,
    covers: Mapping[int, float],
) -> Split | Leaf:
    node = nodes[at]
    if node.left < 0:
        return _build_leaf(node.prediction, covers)
    field = feature_to_field[node.feature]
    left, right = (
        _build_tree(
            nodes,
            feature_to_field,
            child_id,
            {
                **covers,
                field: covers.get(field, 1.0) * nodes[child_id].rows / node.rows,
            },
        )
        for child_id in (node.left, node.right)
    )
    return Split(
        node.feature, node.threshold, 1 << [*covers, field].index(field), left, right
    )


def _add_contributions(
    node: Split | Leaf,
    feature: Callable[[int], np.ndarray],
    failed_mask: np.ndarray,
    totals: np.ndarray,
) -> None:
    if isinstance(node, Leaf):
        for field, contributions in zip(node.fields, node.table):
            totals[field] += contributions.take(failed_mask)
        return
    goes_left = feature(node.feature) <= node.threshold
    _add_contributions(node.left, feature, failed_mask | ~goes_left * node.bit, totals)
    _add_contributions(node.right, feature, failed_mask | goes_left * node.bit, totals)


def _collect_split_conditions(node: Split | Leaf) -> set[tuple[int, float]]:
    if isinstance(node, Leaf):
        return set()
    return (
        {(node.feature, node.threshold)}
        | _collect_split_conditions(node.left)
        | _collect_split_conditions(node.right)
    )


def _tree_shap_values(
    tree: Split | Leaf, feature: Callable[[int], np.ndarray], fields: int, rows: int
) -> np.ndarray:
    """Compute a tree's SHAP values by field and row. Rows with identical split outcomes are evaluated once."""
    group_ids = np.zeros(rows, dtype=np.int64)
    conditions = sorted(_collect_split_conditions(tree))
    for start in range(0, len(conditions), _CONDITION_BITS):
        for idx, threshold in conditions[start : start + _CONDITION_BITS]:
            group_ids <<= 1
            group_ids |= feature(idx) <= threshold
        group_ids = (
            pa.array(group_ids).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    representatives = np.zeros(group_ids.max() + 1, dtype=np.intp)
    representatives[group_ids] = np.arange(rows)
    contributions = np.zeros((fields, len(representatives)))
    _add_contributions(
        tree,
        lambda idx: feature(idx)[representatives],
        np.zeros_like(representatives),
        contributions,
    )
    return contributions.take(group_ids, axis=1)


def _make_feature_reader(
    numbers: np.ndarray, active_indices: np.ndarray
) -> Callable[[int], np.ndarray]:
    """Return a cached feature accessor for an unpacked batch. Features are materialized only on request."""
    return cache(
        lambda idx: (
            numbers[:, idx].copy()
            if idx < numbers.shape[1]
            else (active_indices == idx).any(axis=1)
        )
    )


@dataclass(frozen=True)
class Forest:
    """A trained random forest prepared for attribution. ``baseline`` is its prediction when no field is known."""

    encoding: Encoding
    baseline: float
    trees: tuple[Split | Leaf, ...]

    @classmethod
    def train(
        cls,
        df: DataFrame,
        encoding: Encoding,
        outcome: str,
        path: str,
        trees: int = 20,
        depth: int = 5,
    ) -> "Forest":
        """Train and save a regression forest on a binary outcome, so that predictions are probabilities.

        All trees are trained together, which takes one pass per level instead of one per level per tree.
        If there are no non-null outcomes, the forest predicts 0.5 and is not saved.
        """
        if df.dropna(subset=outcome).isEmpty():
            return cls(encoding, baseline=0.5, trees=(_build_leaf(0.5, {}),))
        estimator = RandomForestRegressor(
            numTrees=trees, maxDepth=depth, minInstancesPerNode=10, seed=0
        )
        estimator.fit(encoding.examples(df, outcome)).write().overwrite().save(
            child(path, "forest")
        )
        write_json(df.sparkSession, child(path, "encoding.json"), asdict(encoding))
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a forest from its saved encoding and MLlib tree nodes."""
        version = (
            spark.read.schema("sparkVersion string")
            .json(child(path, "forest", "metadata"))
            .first()[0]
        )
        if not str(version).startswith(_SUPPORTED_SPARK_VERSIONS):
            raise ValueError(
                f"the forest at {path} was saved by Spark {version}, whose layout of trees is not known"
            )
        encoding = Encoding(**read_json(spark, child(path, "encoding.json")))
        nodes_df = spark.read.parquet(child(path, "forest", "data")).selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "nodeData.prediction",
            "nodeData.impurityStats[0] AS rows",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.split.featureIndex AS feature",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
        )
        trees: dict[int, dict[int, Row]] = {}
        for node in sorted(nodes_df.collect()):
            trees.setdefault(node.tree, {})[node.id] = node
        feature_to_field = list(map(encoding.fields.index, encoding.feature_fields))
        baseline = float(np.mean([nodes[0].prediction for nodes in trees.values()]))
        return cls(
            encoding,
            baseline,
            tuple(
                _build_tree(nodes, feature_to_field, 0, {}) for nodes in trees.values()
            ),
        )

    def explain(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return each row's prediction and per-field SHAP values alongside the ``keep`` columns.

        ``probability`` is ``baseline`` plus every ``<field>_effect``; ``main_field`` has the largest absolute effect.
        """
        trees, layout = self.trees, self.encoding.layout()
        effect_cols = [f"{name}_effect" for name in self.encoding.fields]

        def explain_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches, _EXPLAINED_ROWS):
                read_feature = _make_feature_reader(*layout.unpack(batch["_inputs"]))
                totals = np.zeros((len(effect_cols), len(batch)))
                for tree in trees:
                    totals += _tree_shap_values(tree, read_feature, *totals.shape)
                yield pa.record_batch(
                    [*batch.columns[:-1], *(totals / len(trees))],
                    names=[*keep, *effect_cols],
                )

        schema = df.select(
            *keep, *[lit(0.0).alias(name) for name in effect_cols]
        ).schema
        abs_effects = [
            struct(F.abs(name).alias("size"), lit(field).alias("field"))
            for name, field in zip(effect_cols, self.encoding.fields)
        ]
        return (
            df.select(*keep, self.encoding.inputs().alias("_inputs"))
            .mapInArrow(explain_batches, schema)
            .select(
                *keep,
                (sum_columns(map(col, effect_cols)) + self.baseline).alias(
                    "probability"
                ),
                lit(self.baseline).alias("baseline"),
                array_max(array(*abs_effects))["field"].alias("main_field"),
                *effect_cols,
            )
        )


def field_importance(attributions_df: DataFrame) -> DataFrame:
    """Rank the fields in the output of ``Forest.explain`` by mean absolute effect."""
    fields = [
        name.removesuffix("_effect")
        for name in attributions_df.columns
        if name.endswith("_effect")
    ]
    aggs_by_field = {
        name: [
            avg(F.abs(f"{name}_effect")).alias("mean_abs_effect"),
            count_if(col("main_field") == name).alias("main_field_count"),
        ]
        for name in fields
    }
    return (
        attributions_df.agg(
            labelled_struct_array("field_name", aggs_by_field).alias("fields")
        )
        .selectExpr("fields.mean_abs_effect AS effects", "inline(fields)")
        .selectExpr(
            "1 + size(filter(effects, effect -> effect > mean_abs_effect)) AS rank",
            "field_name",
            "mean_abs_effect",
            "try_divide(mean_abs_effect, aggregate(effects, 0D, (sum, effect) -> sum + effect)) AS share",
            "main_field_count",
        )
    )
