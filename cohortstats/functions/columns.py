"""Helpers for building column references and literals."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, lit, struct, try_divide


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its exact name."""
    return col(quote_identifier(name))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists or dicts, keeping the expression tree constant in size."""
    return from_json(lit(json.dumps(value)), data_type)


def sum_columns(cols: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if there are none."""
    return sum(cols, lit(0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, or null when the denominator is 0."""
    return try_divide(
        (col(numerator) if isinstance(numerator, str) else numerator) * 100.0,
        denominator,
    )


def round_half_up(value: Column, scale: int) -> Column:
    """Round half up, first removing floating-point summation error so it cannot affect exact ties."""
    return F.round(F.round(value, 10), scale)


def labelled_struct_array(
    label_field: str, entries: Mapping[str, Iterable[Column]]
) -> Column:
    """Build an array with one struct per entry, containing its key as ``label_field`` and then its columns.

    Use with ``inline`` to unpivot a wide row of aggregates into one row per entry.
    """
    return array(
        *[
            struct(lit(key).alias(label_field), *fields)
            for key, fields in entries.items()
        ]
    )
