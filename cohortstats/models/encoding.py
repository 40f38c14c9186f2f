"""Encode raw fields as non-null model features.

Every categorical value is one-hot encoded, however rare it is. Values are hashed, which bounds the
model size without dropping any of them; the few that collide share a feature.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    map_from_entries,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from cohortstats.functions.columns import (
    sum_columns,
    column,
    nested_literal,
    quote_identifier,
)
from cohortstats.operators.quantiles import exact_quantiles
from cohortstats.operators.records import row_hash
from cohortstats.operators.reshape import melt
from cohortstats.session import rows_per_task, run_concurrently

# Numeric fields are clamped to these quantiles so that data entry errors cannot skew a fit.
_CLAMP_QUANTILES = {"low": 0.005, "median": 0.5, "high": 0.995}

_CODES_PER_FIELD = 2**16
_MAX_NAME_LENGTH = 80
# Minimum partition count for small training sets, provided each partition has enough rows to justify a task.
_FEWEST_PARTS, _WORTHWHILE_ROWS = 8, 20_000
# Up to this many features, a dense vector is cheaper to build and read than a sparse one.
_MAX_DENSE_FEATURES = 128


class Feature(NamedTuple):
    """A model feature: its source ``field``, its ``name`` and its column expression."""

    field: str
    name: str
    value: Column


def _category_code(field_idx: Column, value: Column) -> Column:
    """Hash a categorical value into its field's code range, preserving nulls."""
    code = field_idx * _CODES_PER_FIELD + pmod(
        xxhash64(value.cast("string")), lit(_CODES_PER_FIELD)
    )
    return when(value.isNotNull(), code)


def _levels(df: DataFrame, categories: Sequence[str]) -> list[tuple[int, str]]:
    if not categories:
        return []
    field_idx = array_position(lit(list(categories)), col("variable")) - 1
    # Pre-aggregate by all categorical columns so that far fewer rows need to be melted.
    string_cols = [column(name).cast("string").alias(name) for name in categories]
    combinations_df = df.groupBy(*string_cols).agg(count("*").alias("_rows"))
    counts_df = (
        melt(combinations_df, categories, ["_rows"], "string")
        .dropna()
        .groupBy("variable", "value")
        .agg(F.sum("_rows").alias("count"))
        .groupBy(_category_code(field_idx, col("value")))
        .agg(F.min(substring("value", 1, _MAX_NAME_LENGTH)), F.sum("count"))
    )
    return [
        (code, name)
        for code, name, _ in sorted(
            counts_df.collect(), key=lambda row: (-row[2], row[0])
        )
    ]


def _stack_columns(
    columns: Sequence[np.ndarray | pa.Array], rows: int, kind: type, order: str = "C"
) -> np.ndarray:
    return np.asarray(
        np.array(list(map(np.asarray, columns)), kind).reshape(len(columns), rows).T,
        order=order,
    )


@dataclass(frozen=True)
class FeatureLayout:
    """Encoding metadata needed by executor tasks.

    Numeric features come first; ``centre`` and ``unit`` rescale each to roughly the scale of a binary
    feature. The one-hot features of the ``categories`` follow, in the order of their ``codes``.
    ``bounds`` holds each numeric field's lower clamp, median, upper clamp and cutoffs.
    """

    centre: np.ndarray
    unit: np.ndarray
    categories: int
    codes: pa.Array
    bounds: Sequence[Sequence[float]]

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.unit) + len(self.codes)

    def unpack(
        self, inputs: pa.StructArray, order: str = "C"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack ``Encoding.inputs`` into numeric features and each categorical field's active one-hot index.

        The index is ``width`` if no feature is active. The numeric matrix is row-major, or column-major
        if ``order`` is "F", which avoids a copy.
        """
        values, numeric_features = inputs.flatten(), []
        for value, (low, median, high, *cutoffs) in zip(values, self.bounds):
            is_valid, imputed = (
                value.is_valid().to_numpy(zero_copy_only=False),
                value.fill_null(median).to_numpy(),
            )
            # Match Spark, where NaN compares greater than any other number.
            indicators = [is_valid & ~(imputed < cutoff) for cutoff in cutoffs]
            numeric_features += [
                np.fmin(np.maximum(imputed, low), high),
                ~is_valid,
                *indicators,
            ]
        ranks = [
            pc.index_in(codes, self.codes).fill_null(len(self.codes))
            for codes in values[len(self.bounds) :]
        ]
        active_indices = _stack_columns(ranks, len(inputs), np.int32) + len(self.unit)
        return (
            _stack_columns(numeric_features, len(inputs), float, order),
            active_indices,
        )


@dataclass(frozen=True)
class Encoding:
    """A fitted feature encoding. It does not use labels and is JSON-serializable via ``asdict``.

    Attributes:
        ranges: The lower clamp, median and upper clamp of each numeric field.
        cutoffs: The thresholds at which a numeric field also gets a binary indicator.
        categories: The fields to one-hot encode. Null and unseen values encode as all zeros.
        levels: The code and name of each categorical value, in descending order of frequency.
    """

    ranges: Mapping[str, Sequence[float]]
    cutoffs: Mapping[str, Sequence[float]]
    categories: Sequence[str]
    levels: Sequence[tuple[int, str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numbers: Sequence[str],
        categories: Sequence[str],
        cutoffs: Mapping[str, Sequence[float]] | None = None,
    ) -> "Encoding":
        """Fit numeric ranges and categorical levels. Both are exact, so the encoding is deterministic."""
        quantiles, levels = run_concurrently(
            df.sparkSession,
            [
                lambda: exact_quantiles(df, numbers, _CLAMP_QUANTILES).collect(),
                lambda: _levels(df, categories),
            ],
        )
        ranges = {row.variable: [row.low, row.median, row.high] for row in quantiles}
        return cls(
            ranges={name: ranges.get(name, [0.0, 0.0, 0.0]) for name in numbers},
            cutoffs={name: list((cutoffs or {}).get(name, ())) for name in numbers},
            categories=list(categories),
            levels=levels,
        )

    @property
    def fields(self) -> list[str]:
        """The names of the encoded fields."""
        return [*self.ranges, *self.categories]

    @property
    def feature_fields(self) -> list[str]:
        """The source field of each feature."""
        numeric_fields = [
            name
            for name, cutoffs in self.cutoffs.items()
            for _ in range(2 + len(cutoffs))
        ]
        return numeric_fields + [
            self.categories[code // _CODES_PER_FIELD] for code, _ in self.levels
        ]

    def number_features(self) -> list[Feature]:
        """Return each numeric field's imputed and clamped value, missing indicator and cutoff indicators."""
        features = []
        for name, (low, median, high) in self.ranges.items():
            quoted = quote_identifier(name)
            sql_exprs = {
                name: f"least(greatest(coalesce({quoted}, {median!r}D), {low!r}D), {high!r}D)",
                f"{name} missing": f"IF({quoted} IS NULL, 1D, 0D)",
                **{
                    f"{name} >= {cutoff}": f"IF({quoted} >= {cutoff!r}D, 1D, 0D)"
                    for cutoff in self.cutoffs[name]
                },
            }
            features += [
                Feature(name, feature_name, expr(sql))
                for feature_name, sql in sql_exprs.items()
            ]
        return features

    def features(self) -> list[Feature]:
        """Return all features in order, as non-null column expressions."""
        features = self.number_features()
        for code, value in self.levels:
            field_idx = code // _CODES_PER_FIELD
            name = self.categories[field_idx]
            matches_level = _category_code(lit(field_idx), column(name)).eqNullSafe(
                code
            )
            features.append(
                Feature(name, f"{name} = {value}", matches_level.cast("double"))
            )
        return features

    def weighted_sum(self, weights: Sequence[float]) -> Column:
        """Return the dot product of the features and ``weights``. Level lookups scan the most frequent first."""
        numeric_features = self.number_features()
        terms = [
            feature.value * weight
            for feature, weight in zip(numeric_features, weights)
            if weight
        ]
        level_weights = [
            (code, weight)
            for (code, _), weight in zip(self.levels, weights[len(numeric_features) :])
            if weight
        ]
        for i, code_col in enumerate(self._codes()):
            entries = [
                {"code": code, "slope": weight}
                for code, weight in level_weights
                if code // _CODES_PER_FIELD == i
            ]
            if entries:
                weight_map = map_from_entries(
                    nested_literal(
                        entries, "array<struct<code: bigint, slope: double>>"
                    )
                )
                terms.append(coalesce(weight_map[code_col], lit(0.0)))
        return sum_columns(terms)

    def layout(self) -> FeatureLayout:
        """Return the ordering and scaling of the features."""
        scaling = []
        for name, (low, median, high) in self.ranges.items():
            scaling += [
                (median, (high - low) / 5 or 1.0),
                *[(0.0, 1.0)] * (1 + len(self.cutoffs[name])),
            ]
        codes = pa.array([code for code, _ in self.levels], pa.int64())
        bounds = [
            [*quantiles, *self.cutoffs[name]] for name, quantiles in self.ranges.items()
        ]
        return FeatureLayout(
            *np.array(scaling).reshape(-1, 2).T, len(self.categories), codes, bounds
        )

    def inputs(self) -> Column:
        """Pack a row into a struct with one value per field: numeric values, then categorical codes."""
        values = [
            *[column(name).cast("double") for name in self.ranges],
            *self._codes(),
        ]
        return struct(*[value.alias(f"field_{i}") for i, value in enumerate(values)])

    def _codes(self) -> list[Column]:
        return [
            _category_code(lit(i), column(name))
            for i, name in enumerate(self.categories)
        ]

    def examples(
        self, df: DataFrame, label: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Build an MLlib training set with ``features`` and ``label`` columns from the labelled rows.

        MLlib seeds its sampling per partition, so rows are partitioned and sorted by a content hash.
        This makes the model reproducible on any cluster.
        """
        labelled_df = df.dropna(subset=label)
        row_count = labelled_df.count()
        required_partitions = math.ceil(row_count / rows_per_task(df.sparkSession))
        num_partitions = max(
            required_partitions, min(row_count // _WORTHWHILE_ROWS, _FEWEST_PARTS), 1
        )
        hash_col = row_hash(df)
        numeric_cols = {
            f"_number_{i}": feature.value
            for i, feature in enumerate(self.number_features())
        }
        partitioned_df = (
            labelled_df.repartition(num_partitions, hash_col)
            .sortWithinPartitions(hash_col)
            .withColumns(numeric_cols)
        )
        with_vector = (
            self._with_dense
            if len(self.feature_fields) <= _MAX_DENSE_FEATURES
            else self._with_sparse
        )
        return with_vector(partitioned_df, list(numeric_cols)).select(
            "features", column(label).cast("double").alias("label"), *keep
        )

    def _with_dense(self, rows: DataFrame, numbers: Sequence[str]) -> DataFrame:
        encoded_df = rows.withColumns(
            {f"_code_{i}": code for i, code in enumerate(self._codes())}
        )
        indicators = [
            expr(f"double(_code_{code // _CODES_PER_FIELD} <=> {code})")
            for code, _ in self.levels
        ]
        return encoded_df.withColumn(
            "features", array_to_vector(array(*numbers, *indicators))
        )

    def _with_sparse(self, rows: DataFrame, numbers: Sequence[str]) -> DataFrame:
        if self.levels:
            one_hot = CountVectorizerModel.from_vocabulary(
                [str(code) for code, _ in self.levels], "_codes", "_levels"
            )
            codes = array_compact(array(*self._codes())).cast("array<string>")
            rows = one_hot.transform(rows.withColumn("_codes", codes))
        assembler = VectorAssembler(
            inputCols=[*numbers, *["_levels"] * bool(self.levels)], outputCol="features"
        )
        return assembler.transform(rows)
