"""Strict parsers for dirty text. Invalid input returns null instead of raising, with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, ltrim, octet_length, when
from pyspark.sql.types import DataType, IntegralType, NumericType

# A plain cast would also accept '1d', '0x1p3', 'NaN' and surrounding control characters.
DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"

# Strings treated as missing values.
MISSING_TOKENS = ("", "NA")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def is_short_digits(text: Column) -> Column:
    """Check whether the text is one to nine digits. This covers most values and is much cheaper than a regex."""
    return octet_length(text).between(1, 9) & (ltrim(text, lit("0123456789")) == "")


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal with optional sign, decimal point, exponent and padding as a finite double."""
    number = text.try_cast("double")
    return when(is_short_digits(text), number).when(
        text.rlike(DECIMAL_PATTERN), finite_or_null(number)
    )


def to_number(value: Column, data_type: DataType) -> Column:
    """Convert a column of any type to a finite double. Numeric types skip string parsing."""
    if isinstance(data_type, IntegralType):
        return value.cast("double")
    if isinstance(data_type, NumericType):
        return finite_or_null(value.cast("double"))
    return parse_number(value.cast("string"))


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring surrounding spaces."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_flag(value: Column) -> Column:
    """Parse 'true' or 'false' case-insensitively. Unlike a cast, this rejects 'yes', '1' and padded text."""
    text = value.cast("string")
    fast_path = when(text == "FALSE", False).when(text == "TRUE", True)
    lowercased = lower(text)
    return fast_path.when(lowercased == "false", False).when(lowercased == "true", True)


def is_missing(
    value: Column, data_type: DataType, missing_tokens: tuple[str, ...] = MISSING_TOKENS
) -> Column:
    """Check whether the value is null or, for string columns, exactly matches one of ``missing_tokens``."""
    if data_type.typeName() != "string":
        return value.isNull()
    return value.isNull() | value.isin(*missing_tokens)
