"""Test helpers for comparing DataFrames with reference SQL results and with each other."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortstats.plans.catalog import load_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's SQL queries in DuckDB to get a result independent of Spark."""
    return run_sql(load_sql(name), data_dir).to_pandas()


def read_csv_folder(csv_dir: Path) -> pd.DataFrame:
    """Read all CSV files in a directory with pandas, treating only empty fields as null."""
    parts = [
        pd.read_csv(path, keep_default_na=False, na_values=[""])
        for path in sorted(csv_dir.glob("*.csv"))
    ]
    return pd.concat(parts, ignore_index=True)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so that floating-point error cannot reorder them."""
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )

    def sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (0, value is None)
        return (1, float(f"{value:.9g}") if isinstance(value, float) else value)

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names and rows match within floating-point tolerance, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert (
        actual_table.column_names == expected_table.column_names
    ), f"{actual_table.column_names} != {expected_table.column_names}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def values(df: DataFrame, column: str) -> list:
    """Collect one column as a list, preserving row order."""
    return [row[column] for row in df.collect()]


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict keyed by a unique column."""
    return {row[key]: row for row in df.collect()}
