"""Helpers for comparing a DataFrame with reference SQL over the same Parquet tables."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tillroll.sql import prepend_shared_ctes


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with a view registered for each table in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def sql_rows(query: str, data_dir: str, uses: str = "payments, accepted") -> list[dict]:
    """Run a query against the library's shared CTEs and return the rows as dicts."""
    return run_sql(
        prepend_shared_ctes(f"-- uses: {uses}\n{query}"), data_dir
    ).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timezone-naive UTC timestamps to match the SQL results."""
    return _strip_timezones(df.toArrow()).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return _to_sorted_tuples(collect_rows(df.select(*columns) if columns else df))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows match, with a float tolerance for summation order."""
    actual = _strip_timezones(df.toArrow())
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual.to_pylist()),
        _to_sorted_tuples(expected.to_pylist()),
        strict=True,
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    )
    return table.cast(pa.schema(zip(table.schema.names, types, strict=True)))


def _to_sorted_tuples(rows: list[dict]) -> list[tuple]:
    def nulls_first(row: tuple) -> list:
        return [(value is not None, value) for value in row]

    return sorted((tuple(row.values()) for row in rows), key=nulls_first)
