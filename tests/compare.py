"""Helpers for comparing Spark results with DuckDB reference queries and with each other."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def rows(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return _sort_rows(
        zip(*[column.to_pylist() for column in frame.toArrow().columns], strict=True)
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance of 1e-9 for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for found, wanted in zip(actual, expected, strict=False):
        assert found == wanted or all(
            map(_is_close, found, wanted)
        ), f"found {found}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of running `sql` on the tables in `data_dir`."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert (
            frame.dtypes == expected_dtypes
        ), f"found {frame.dtypes}, expected {expected_dtypes}"
        assert_same_rows(rows(frame), expected.fetchall())


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return str(non_floats), [
            f"{value:.7g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, records), key=sort_key)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
