"""Helpers for comparing DataFrames with DuckDB query results on the same dataset."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, using Arrow to keep timestamps timezone-aware."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, within a floating-point tolerance."""
    actual, expected = (
        sorted(rows_of(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result for ``sql``."""
    actual = result.toArrow()
    expected = query_duckdb(data_dir, sql)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(rows_of(actual), rows_of(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("tz=")[0]) for field in table.schema]


def _sort_key(row: Sequence) -> tuple[list[str], list[str]]:
    exact_values = ["" if isinstance(value, float) else str(value) for value in row]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
