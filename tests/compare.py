"""Helpers for comparing Spark, DuckDB and plain Python results, ignoring row order."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from txrisk.sources.dataset import TABLE_SCHEMAS


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = data_dir / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def collect_records(result) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow().to_pylist()
    elif isinstance(result, duckdb.DuckDBPyRelation):
        result = [dict(zip(result.columns, row)) for row in result.fetchall()]
    return [
        {name: _to_naive_utc(value) for name, value in row.items()} for row in result
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, counting duplicates, with floats within `tolerance`."""
    actual, expected = (
        sorted(collect_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatched_cols = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n   got {actual_row}\nwanted {expected_row}"


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Map each file under `directory` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: dict) -> tuple:
    values = [value for _, value in sorted(row.items())]
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in values if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return type(actual) is type(expected) and actual == expected
