"""CSV I/O with headers and RFC 4180 quoting: quotes are doubled, and backslashes and spaces are literal."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_and, coalesce, col, count, inline, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from cohortstats.functions.columns import column, labelled_struct_array
from cohortstats.functions.parsing import is_short_digits, parse_flag
from cohortstats.sources.workspace import checkpoint

QUOTE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_OPTIONS = {"header": "true", **QUOTE_OPTIONS}

# Multiline CSV files are not splittable, so exports cap the file size.
RECORDS_PER_FILE = 2_000_000

# One bit per candidate type, narrowest type first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8}
# Strings accepted in a double column. Cleaning is stricter and accepts only finite decimals as measurements.
_DOUBLE_TEXT = r"\A\s*+(?:NaN|[+-]?+(?:Inf(?:inity)?+|(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+[dDfF]?+))\s*+\z"


def build_string_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file, or all files under a directory recursively.

    Without a schema, columns are strings named by the header. Blank lines (no character above
    U+0020) are skipped. Short rows are padded with nulls and extra fields are dropped.
    ``multi_line`` allows line breaks in quoted fields, but limits each file to a single task.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=multi_line, recursiveFileLookup=True
    )
    return reader.csv(path, schema=schema)


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, folder_by: str | None = None
) -> None:
    """Write CSV files with headers, overwriting ``path``. ``single_file`` is intended for aggregated tables."""
    if single_file:
        writer = df.coalesce(1).write.option("maxRecordsPerFile", 0)
    else:
        writer = df.write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    if folder_by:
        writer = writer.partitionBy(folder_by)
    writer.options(**CSV_OPTIONS, lineSep="\n").csv(path, mode="overwrite")


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of ``write_csv``. Strings round-trip exactly, except that empty strings become null."""
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, lineSep="\n", recursiveFileLookup=True
    )
    return reader.csv(path, schema=schema)


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types a string can be parsed as, or null for null input."""
    int_bit, bigint_bit, double_bit, boolean_bit = _TYPE_BITS.values()
    integer_value = text.try_cast("bigint")
    integer_mask = (
        when(
            integer_value.between(-(2**31), 2**31 - 1),
            int_bit | bigint_bit | double_bit,
        )
        .when(integer_value.isNotNull(), bigint_bit | double_bit)
        .otherwise(double_bit)
    )
    has_nan_or_inf_prefix = text.startswith("NaN") | text.startswith("Inf")
    return (
        # Fast path: numbers rarely start with a letter, so most values are classified without a regex.
        when(
            (text >= "A") & ~has_nan_or_inf_prefix,
            when(parse_flag(text).isNotNull(), boolean_bit).otherwise(0),
        )
        .when(is_short_digits(text), int_bit | bigint_bit | double_bit)
        .when(text.rlike(r"\A[+-]?+\d++\z"), integer_mask)
        .when(text.rlike(_DOUBLE_TEXT), double_bit)
        .when(text.isNotNull(), 0)
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Return each string column's position, narrowest type that fits all values, and row and null counts.

    Unlike Spark's CSV schema inference, this computes the counts in the same pass and never infers
    date or decimal types.
    """
    column_stats = {
        name: [
            lit(position).alias("position"),
            bit_and(_compatible_type_mask(column(name))).alias("bits"),
            count(column(name)).alias("value_count"),
        ]
        for position, name in enumerate(df.columns, start=1)
    }
    candidate_types = [
        when(col("bits").bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return (
        df.agg(
            count("*").alias("row_count"),
            labelled_struct_array("column_name", column_stats).alias("columns"),
        )
        .select("row_count", inline("columns"))
        .select(
            "column_name",
            "position",
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
            "row_count",
            (col("row_count") - col("value_count")).alias("null_count"),
        )
    )


@dataclass(frozen=True)
class InferredTable:
    """A string-typed table (``text``) and its ``infer_column_types`` result (``columns``)."""

    text: DataFrame
    columns: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "InferredTable":
        """Infer column types from all rows of ``df``."""
        return cls(df, checkpoint(infer_column_types(df)))

    def typed(self, keep_text: Collection[str] = ()) -> DataFrame:
        """Cast columns to their inferred types. Use ``keep_text`` to skip columns that only look numeric."""
        types = {row.column_name: row.inferred_type for row in self.columns.collect()}
        return self.text.withColumns(
            {
                name: column(name).try_cast(types[name])
                for name in types.keys() - keep_text
            }
        )


def load_csv(spark: SparkSession, path: str, multi_line: bool = False) -> InferredTable:
    """Load CSV files with headers and infer their column types."""
    return InferredTable.of(read_csv(spark, path, multi_line=multi_line))
