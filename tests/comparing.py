"""Compare Spark and DuckDB results on column names, types and rows, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

from glyphline.sources.catalog import SCHEMAS

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "**/*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection.sql(sql)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> list[Row]:
    """Assert that the DataFrame matches the DuckDB query's schema and rows, and return the collected rows."""
    expected = run_sql(sql, data_dir)
    rows = result_df.collect()
    assert result_df.dtypes == [
        (name, _spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(rows, expected.fetchall())
    return rows


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{str(actual_row)[:400]} is not {str(expected_row)[:400]}"


def _spark_type(dtype: str) -> str:
    return (
        f"array<{_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _DUCKDB_TYPES.get(dtype, dtype.lower())
    )


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 7))
    return (0,) if value is None else (2, value)


def _is_close(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return False
