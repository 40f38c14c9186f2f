"""Score records using point-based schemes defined in a rules table.

Each field is bucketised so that all values in a bucket match the same rules. A record is assigned one
bucket per field, so scoring a scheme takes one array lookup per field. Records are never joined to
rules, and the generated code does not grow with the number of rules.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_position, coalesce, col, lit, posexplode, when
from pyspark.sql.types import NumericType

from cohortstats.functions.columns import sum_columns, column, nested_literal
from cohortstats.operators.strata import with_rates_and_means, totals
from cohortstats.sources.workspace import checkpoint


def _bucketise_numeric(
    value: Column, rules: Sequence[Row]
) -> tuple[Column, list[list[Row]]]:
    """Split at the rule bounds and return the bucket index and matching rules per bucket. Nulls map to 0."""
    intervals = [
        (
            rule,
            -math.inf if rule.at_least is None else rule.at_least,
            math.inf if rule.below is None else rule.below,
        )
        for rule in rules
    ]
    splits = sorted(
        {bound for _, *bounds in intervals for bound in bounds if math.isfinite(bound)}
    )
    bucket = when(value.isNull(), 0)
    for index, split in enumerate(splits, start=1):
        bucket = bucket.when(value < split, index)
    bucket_rules = [
        [rule for rule, low, high in intervals if low <= start < high]
        for start in [-math.inf, *splits]
    ]
    return bucket.otherwise(len(splits) + 1), [[], *bucket_rules]


def _bucketise_text(
    value: Column, rules: Sequence[Row]
) -> tuple[Column, list[list[Row]]]:
    """Return the bucket index and matching rules per bucket. Nulls and unmatched strings map to 0."""
    categories = sorted({rule.equals_text for rule in rules} - {None})
    bucket = array_position(
        nested_literal(categories, "array<string>"), value.cast("string")
    ).cast("int")
    bucket_rules = [
        [rule for rule in rules if rule.equals_text == category]
        for category in categories
    ]
    return coalesce(bucket, lit(0)), [[], *bucket_rules]


def scheme_scores(
    df: DataFrame, rules: Sequence[Row], fields: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per record and ``scheme``, with ``keep_cols`` and the record's ``score``.

    A numeric field matches if ``at_least <= value < below``, where a null bound is unbounded. Other fields
    match if their string value equals ``equals_text``. Nulls and columns outside ``fields`` never match.
    """
    schemes = sorted({rule.scheme for rule in rules})

    schema = df.schema
    bucket_cols, point_exprs = [], []
    for i, name in enumerate(fields):
        field_rules = [rule for rule in rules if rule.field_name == name]
        if not field_rules:
            continue
        bucketise = (
            _bucketise_numeric
            if isinstance(schema[name].dataType, NumericType)
            else _bucketise_text
        )
        bucket, bucket_rules = bucketise(column(name), field_rules)
        lookup = [
            [sum(r.points for r in matches if r.scheme == scheme) for scheme in schemes]
            for matches in bucket_rules
        ]
        bucket_cols.append(bucket.alias(f"_class_{i}"))
        point_exprs.append(
            nested_literal(lookup, "array<array<bigint>>")[col(f"_class_{i}")][
                col("_scheme")
            ]
        )

    return (
        df.select(*keep_cols, *bucket_cols)
        .select(
            "*",
            posexplode(nested_literal(schemes, "array<string>")).alias(
                "_scheme", "scheme"
            ),
        )
        .select(
            *keep_cols, "scheme", sum_columns(point_exprs).cast("bigint").alias("score")
        )
    )


def _batch_rules_by_scheme(rules_df: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Yield one or more batches of roughly ``batch_size`` rules, never splitting a scheme across batches."""
    batch = []
    for _, rules in groupby(
        rules_df.orderBy("scheme").toLocalIterator(), key=lambda rule: rule.scheme
    ):
        if len(batch) >= batch_size:
            yield batch
            batch = []
        batch.extend(rules)
    yield batch


def compare_schemes(
    df: DataFrame,
    rules_df: DataFrame,
    fields: Sequence[str],
    outcome: str,
    batch_size: int = 2000,
) -> DataFrame:
    """Compute the row count, disease count and disease rate for each scheme and score.

    Rules are embedded in the query plan as literals, so the records are scanned once per ``batch_size`` rules.
    """
    totals_df = None
    for rules in _batch_rules_by_scheme(rules_df, batch_size):
        batch_df = totals(
            scheme_scores(df, rules, fields, [outcome]), ["scheme", "score"], outcome
        )
        totals_df = (
            batch_df if totals_df is None else checkpoint(totals_df).union(batch_df)
        )
    return with_rates_and_means(totals_df)
