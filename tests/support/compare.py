"""Helpers for comparing Spark results with DuckDB queries over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from copaylake.sources.schemas import FEED_SCHEMAS


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each feed found in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET timezone = 'UTC'")
        for feed in FEED_SCHEMAS:
            for path in (Path(data_dir, f"{feed}.parquet"), Path(data_dir, feed)):
                if path.exists():
                    files = path / "*.parquet" if path.is_dir() else path
                    conn.execute(f"CREATE VIEW {feed} AS FROM '{files}'")
        return pa.table(conn.sql(query))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    assert_same_table(df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def to_values(column: pa.ChunkedArray) -> list:
        return (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            value
            for value, is_float in zip(row, float_mask, strict=True)
            if not is_float
        ]
        float_values = [
            value for value, is_float in zip(row, float_mask, strict=True) if is_float
        ]
        return repr(exact_values), [
            -math.inf if value is None else round(value, 6) for value in float_values
        ]

    return sorted(zip(*map(to_values, table.columns), strict=True), key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
