"""Validate records against a data dictionary, and CSV lines against an expected schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    from_csv,
    inline_outer,
    lit,
    struct,
    trim,
    when,
)

from cohortstats.functions.columns import column, nested_literal
from cohortstats.functions.parsing import (
    MISSING_TOKENS,
    parse_number,
    parse_whole_number,
    to_number,
)
from cohortstats.sources.csv import QUOTE_OPTIONS, build_string_schema


def _is_in(text: Column, values: Iterable[str | None]) -> Column:
    """Test membership like ``isin``, but keep the generated code size constant so that all rules compile together."""
    return array_contains(
        nested_literal(
            [value for value in values if value is not None], "array<string>"
        ),
        text,
    )


def _first_violation(
    value: Column, numeric_value: Column, is_string: bool, rule: Row
) -> Column:
    is_missing = (
        coalesce(_is_in(value, MISSING_TOKENS), lit(True))
        if is_string
        else value.isNull()
    )
    violation = when(is_missing, lit("missing" if rule.is_required else None))
    if rule.min_value is not None or rule.max_value is not None:
        is_out_of_range = (numeric_value < lit(rule.min_value)) | (
            numeric_value > lit(rule.max_value)
        )
        violation = violation.when(numeric_value.isNull(), "not_a_number").when(
            is_out_of_range, "out_of_range"
        )
    if is_string and rule.allowed is not None:
        violation = violation.when(~_is_in(value, rule.allowed), "not_allowed")
    return violation.cast("string")


def with_violations(
    raw_df: DataFrame, dictionary_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add a ``violations`` array with each invalid field's ``field_name`` and first ``violation``, or null if none.

    The data dictionary has one row per ``field_name``, with ``is_required``, ``min_value``, ``max_value``
    and ``allowed``. Violations are checked in this order: 'missing', 'not_a_number', 'out_of_range',
    'not_allowed'. Rules for columns not in ``fields`` are ignored.
    """
    schema = raw_df.schema
    rules = {
        rule.field_name: rule
        for rule in dictionary_df.filter(F.col("field_name").isin(*fields)).collect()
    }
    rule_fields = [name for name in fields if name in rules]
    parsed_cols, violation_cols = {}, {}
    for name in rule_fields:
        data_type = schema[name].dataType
        value_col = f"_value_{name}"
        num_col = f"_number_{name}"
        is_string = data_type.typeName() == "string"
        parsed_cols[value_col] = trim(column(name)) if is_string else column(name)
        parsed_cols[num_col] = to_number(column(name), data_type)
        violation_cols[f"_verdict_{name}"] = _first_violation(
            column(value_col), column(num_col), is_string, rules[name]
        )
    entries = [
        struct(lit(name), column(col).alias("violation"))
        for name, col in zip(rule_fields, violation_cols)
    ]
    entries_array = array(*entries).cast(
        "array<struct<field_name: string, violation: string>>"
    )
    has_violation = coalesce(*map(column, violation_cols), lit(None)).isNotNull()
    violations = when(
        has_violation,
        F.filter(entries_array, lambda entry: entry["violation"].isNotNull()),
    )
    validated_df = raw_df.withColumns(parsed_cols).withColumns(violation_cols)
    return validated_df.withColumn("violations", violations).drop(
        *parsed_cols, *violation_cols
    )


def validate_csv_lines(
    df: DataFrame,
    text_col: str,
    columns: Sequence[str],
    key: str,
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Parse the CSV line in ``text_col`` into string ``columns``, and add ``status`` and ``bad_field``.

    The status is the first match among 'field_count', 'bad_id' (``key`` is not a 64-bit integer),
    'bad_number' (the field named in ``bad_field`` is neither missing nor numeric) and 'accepted'.
    """
    # All fields are strings, so the parser only flags a line as malformed when its field count is wrong.
    options = {**QUOTE_OPTIONS, "columnNameOfCorruptRecord": "_malformed"}
    record = from_csv(
        text_col, build_string_schema([*columns, "_malformed"]).toDDL(), options
    )
    unparseable_fields = [
        when(
            ~trim(column(name)).isin(*MISSING_TOKENS)
            & parse_number(column(name)).isNull(),
            name,
        )
        for name in numeric_cols
    ]
    status = (
        when(F.col("_malformed").isNotNull(), "field_count")
        .when(parse_whole_number(column(key)).isNull(), "bad_id")
        .when(F.col("bad_field").isNotNull(), "bad_number")
        .otherwise("accepted")
    )
    return (
        df.select("*", inline_outer(array(record)))
        .withColumn(
            "bad_field", coalesce(*unparseable_fields, lit(None).cast("string"))
        )
        .withColumn("status", status)
        .withColumn(
            "bad_field", when(F.col("status") == "bad_number", F.col("bad_field"))
        )
        .drop("_malformed")
    )
