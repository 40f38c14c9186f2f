"""Main-content extraction from web pages, using a decision tree to remove boilerplate text blocks.

Features are the word count and link density of a block and its two neighbours, its block type and its
markup region. The tree is trained on a small table of labelled blocks and evaluated as a column
expression, so extraction needs no shuffle.
"""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cohortstats.functions.columns import nested_literal
from cohortstats.llm.html_blocks import BLOCK_FIELDS, text_blocks
from cohortstats.llm.texts import (
    evaluate_once,
    map_in_batches,
    text_or_empty,
    unique_column_name,
)


@dataclass(frozen=True)
class Split:
    """A decision tree node. Each child is another split or a boolean leaf predicting whether a block is content."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def tree_to_column(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    """Compile a decision tree into a column expression."""
    if isinstance(tree, bool):
        return lit(tree)
    condition = features[tree.feature] <= tree.threshold
    return when(condition, tree_to_column(tree.at_most, features)).otherwise(
        tree_to_column(tree.above, features)
    )


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    """Find the feature index and threshold minimising Gini impurity. Ties use the lowest index, then threshold."""
    num_rows = len(labels)
    num_positives = labels.sum()
    best_split = None
    best_impurity = num_positives * (num_rows - num_positives) / max(num_rows, 1)
    for feature_index, feature in enumerate(features.T):
        order = np.argsort(feature, kind="stable")
        sorted_values = feature[order]
        left_positives = np.cumsum(labels[order])[:-1]
        left_rows = np.arange(1, num_rows)
        right_positives = num_positives - left_positives
        right_rows = num_rows - left_rows
        impurity = (
            left_positives * (left_rows - left_positives) / left_rows
            + right_positives * (right_rows - right_positives) / right_rows
        )
        impurity[
            (sorted_values[:-1] == sorted_values[1:])
            | (np.minimum(left_rows, right_rows) < min_leaf)
        ] = np.inf
        if impurity.min(initial=np.inf) < best_impurity - 1e-9:
            split_index = impurity.argmin()
            best_split = (
                feature_index,
                float(sorted_values[split_index] + sorted_values[split_index + 1]) / 2,
            )
            best_impurity = impurity[split_index]
    return best_split


def fit_decision_tree(
    feature_names: Sequence[str],
    features: np.ndarray,
    labels: np.ndarray,
    depth: int,
    min_leaf: int,
    first: Sequence[str] = (),
) -> Split | bool:
    """Fit a decision tree, forcing splits on non-constant binary features in ``first`` before splitting greedily."""
    forced_splits = (
        (index, 0.5)
        for index in map(feature_names.index, first)
        if len(np.unique(features[:, index])) > 1
    )
    split = depth and (
        next(forced_splits, None) or _find_best_split(features, labels, min_leaf)
    )
    if not split:
        return bool(2 * labels.sum() >= len(labels))
    left_mask = features[:, split[0]] <= split[1]
    left, right = (
        fit_decision_tree(
            feature_names, features[mask], labels[mask], depth - 1, min_leaf, first
        )
        for mask in (left_mask, ~left_mask)
    )
    return (
        left if left == right else Split(feature_names[split[0]], split[1], left, right)
    )


def _has_article_region(blocks: Column) -> Column:
    return array_contains(blocks["region"], "article")


def _block_features(
    blocks: Column, index: Column, has_article: Column
) -> dict[str, Column]:
    """Build the feature columns for one block of a page. Out-of-range neighbours are treated as empty blocks."""
    block = get(blocks, index)
    features = {
        "in_article": block["region"] == "article",
        "in_furniture": block["region"] == "furniture",
        "page_marks_article": has_article,
        "is_heading": block["kind"] == "heading",
        "is_paragraph": block["kind"] == "paragraph",
        "next_is_heading": get(blocks, index + 1)["kind"] == "heading",
    }
    for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
        context_block = get(blocks, index + offset)
        features[f"{prefix}words"] = context_block["words"]
        features[f"{prefix}link_density"] = try_divide(
            context_block["linked_words"], context_block["words"]
        )
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the bundled training set: hand-labelled blocks from sixteen synthetic pages in common layouts."""
    reader = csv.DictReader(
        files(__package__).joinpath("labelled_blocks.csv").read_text().splitlines()
    )
    rows = [
        {
            name: int(value) if value.isdigit() else value
            for name, value in record.items()
        }
        | {"position": position}
        for position, record in enumerate(reader)
    ]
    schema = "page: string, position: int, kind: string, region: string, words: int, linked_words: int, is_content: int"
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def fit_block_tree(
    labelled_df: DataFrame,
    sample_rows: int = 100_000,
    depth: int = 8,
    min_leaf: int = 3,
) -> Split | bool:
    """Train a block classifier on up to ``sample_rows`` examples from a table with the ``labelled_blocks`` schema.

    Each page is augmented with a copy that has its regions removed, so the tree also handles pages
    without semantic markup. The top levels split on region, so rules learned for one region are never
    applied to another. Unlabelled blocks only supply neighbour features, and input with no labels
    produces a tree that keeps every block.
    """
    block_struct = struct(
        "position", "kind", "region", "words", "linked_words", "is_content"
    )
    pages_df = labelled_df.groupBy("page").agg(
        sort_array(collect_list(block_struct)).alias("blocks")
    )
    blocks_without_regions = transform(
        "blocks", lambda block: block.withField("region", lit("none"))
    )
    features = _block_features(
        col("blocks"), col("pos"), _has_article_region(col("blocks"))
    )
    examples_df = (
        pages_df.select(
            "page", explode(array("blocks", blocks_without_regions)).alias("blocks")
        )
        .select("page", "blocks", posexplode("blocks.is_content"))
        .filter(col("col").isNotNull())
        .select(
            xxhash64("page", "pos").alias("draw"),
            array(*features.values(), col("col").cast("double")),
        )
        .toDF("draw", "example")
        .orderBy("draw", "example")
        .limit(sample_rows)
    )
    training_data = np.array([row.example for row in examples_df.collect()]).reshape(
        -1, len(features) + 1
    )
    region_features = "in_article", "in_furniture", "page_marks_article"
    return fit_decision_tree(
        list(features),
        training_data[:, :-1],
        training_data[:, -1],
        depth,
        min_leaf,
        first=region_features,
    )


def page_blocks(html: Column) -> Column:
    """Parse an HTML column into an array of blocks using ``text_blocks``."""
    return map_in_batches(
        html,
        f"array<struct<{BLOCK_FIELDS}>>",
        lambda: lambda pages: list(map(text_blocks, pages.to_pylist())),
    )


def extract_main_text(
    pages_df: DataFrame, tree: Split | bool, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks classified as content, in page order and separated by blank lines.

    Pages that are null, empty or have no content produce an empty string. Malformed HTML is parsed on a
    best-effort basis. Pages are processed independently, so duplicate rows get the same text.
    """
    blocks_col = unique_column_name(pages_df, "_blocks")
    blocks = col(blocks_col)

    def filter_content(has_article: Column) -> Column:
        return F.filter(
            blocks["text"],
            lambda _, index: tree_to_column(
                tree, _block_features(blocks, index, has_article)
            ),
        )

    return (
        pages_df.withColumn(blocks_col, page_blocks(text_or_empty(html)))
        .withColumn(
            "text",
            concat_ws(
                "\n\n", evaluate_once(_has_article_region(blocks), filter_content)
            ),
        )
        .drop(blocks_col)
    )
