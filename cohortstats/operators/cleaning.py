"""Two-stage cleaning: ``observe`` parses raw values, and ``fill_missing_values`` imputes missing ones.

Every step preserves all rows, the column order and any columns it does not target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    nullifzero,
    struct,
    trim,
    when,
)

from cohortstats.functions.columns import column, labelled_struct_array, round_half_up
from cohortstats.functions.parsing import parse_flag, to_number

FillValues = Mapping[str, float | Column | None]


@dataclass(frozen=True)
class CleaningRules:
    """Per-column cleaning configuration.

    ``zero_is_missing`` and ``mean_filled`` are subsets of ``numbers``. ``labels`` gives the default label
    for missing categories, and ``sentinels`` the number that marks a missing value.
    """

    numbers: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    zero_is_missing: tuple[str, ...] = ()
    mean_filled: tuple[str, ...] = ()
    mean_places: int = 1
    labels: Mapping[str, str] = field(default_factory=dict)
    sentinels: Mapping[str, float] = field(default_factory=dict)


def parse_booleans(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse 'TRUE' and 'FALSE' as booleans, ignoring case. Any other value becomes null."""
    return frame.withColumns({name: parse_flag(column(name)) for name in columns})


def coerce_numeric(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert columns of any type to finite doubles. Non-numeric values become null."""
    schema = frame.schema
    return frame.withColumns(
        {name: to_number(column(name), schema[name].dataType) for name in columns}
    )


def zero_as_missing(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace exact zeros with null, for readings that cannot be zero in a living person."""
    return frame.withColumns({name: nullifzero(column(name)) for name in columns})


def trim_categories(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces, preserving case, tabs and other whitespace."""
    return frame.withColumns(
        {name: trim(column(name).cast("string")) for name in columns}
    )


def fill_numeric_nulls(frame: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace each column's nulls with its fill value."""
    return frame.withColumns(
        {
            name: coalesce(column(name), lit(value))
            for name, value in fill_values.items()
        }
    )


def fill_missing_labels(frame: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Replace each column's nulls and empty strings with its default label."""
    return frame.withColumns(
        {
            name: when(column(name) != "", column(name)).otherwise(label)
            for name, label in labels.items()
        }
    )


def observe(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Parse and trim raw values without imputing missing ones."""
    return (
        raw.transform(coerce_numeric, rules.numbers)
        .transform(zero_as_missing, rules.zero_is_missing)
        .transform(parse_booleans, rules.flags)
        .transform(trim_categories, rules.categories)
    )


def means_array(rules: CleaningRules) -> Column:
    """Build an aggregate expression that returns the rows of ``fit_means`` as one array."""
    aggregates = {
        name: [
            count(column(name)).alias("observed_count"),
            count_if(column(name).isNull()).alias("missing_count"),
            round_half_up(avg(column(name)), rules.mean_places).alias("fill_value"),
        ]
        for name in rules.mean_filled
    }
    return labelled_struct_array("variable", aggregates).cast(
        "array<struct<variable: string, observed_count: bigint, missing_count: bigint, fill_value: double>>"
    )


def fit_means(
    observed: DataFrame, rules: CleaningRules, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``observed_count``, ``missing_count`` and ``fill_value`` per group and mean-imputed ``variable``."""
    return (
        observed.groupBy(*by)
        .agg(means_array(rules).alias("means"))
        .select(*by, inline("means"))
    )


def collect_fill_values(means: DataFrame) -> FillValues:
    """Collect the result of ``fit_means`` into a mapping from variable to fill value."""
    return {row.variable: row.fill_value for row in means.collect()}


def fit_fill_values(raw: DataFrame, rules: CleaningRules) -> FillValues:
    """Fit the fill values eagerly, so they can be saved or reused across actions."""
    return collect_fill_values(fit_means(observe(raw, rules), rules))


def fill_missing_values(
    observed: DataFrame, rules: CleaningRules, fill_values: FillValues | None = None
) -> DataFrame:
    """Fill missing values with means, default labels and sentinels.

    Without ``fill_values`` each mean is a scalar subquery on ``observed``. Spark merges the subqueries
    that the final query needs into one scan and prunes the rest.
    """
    means = fill_values
    if means is None:
        means = {
            name: observed.select(
                round_half_up(avg(column(name)), rules.mean_places)
            ).scalar()
            for name in rules.mean_filled
        }
    return fill_numeric_nulls(
        fill_missing_labels(observed, rules.labels), {**means, **rules.sentinels}
    )


def clean(
    raw: DataFrame, rules: CleaningRules, fill_values: FillValues | None = None
) -> DataFrame:
    """Parse, trim and impute. Given ``fill_values``, this is stateless and also supports streaming."""
    return fill_missing_values(observe(raw, rules), rules, fill_values)


def audit_cleaning(
    raw: DataFrame, rules: CleaningRules, fields: Sequence[str]
) -> DataFrame:
    """Count each field's originally null, dropped, trimmed, filled and still-null values in a single scan."""
    observed = observe(raw.select(*fields, struct(*fields).alias("_raw")), rules)
    zero = lit(0).cast("bigint")
    aggregates = {}
    for name in fields:
        before, after = col("_raw")[name], column(name)
        null_count = count_if(after.isNull())
        if name in rules.labels:
            filled_count = count_if(after.isNull() | (after == ""))
            final_null_count = zero
        elif name in rules.sentinels:
            filled_count, final_null_count = null_count, zero
        elif name in rules.mean_filled:
            filled_count = when(count(after) > 0, null_count).otherwise(zero)
            final_null_count = null_count - filled_count
        else:
            filled_count, final_null_count = zero, null_count
        raw_null_count = count_if(before.isNull())
        aggregates[name] = [
            raw_null_count.alias("raw_null_count"),
            (null_count - raw_null_count).alias("dropped_count"),
            (count_if(before != after) if name in rules.categories else zero).alias(
                "trimmed_count"
            ),
            filled_count.alias("filled_count"),
            final_null_count.alias("final_null_count"),
        ]
    return observed.agg(
        labelled_struct_array("field_name", aggregates).alias("fields")
    ).select(inline("fields"))
