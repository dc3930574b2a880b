"""Compare Spark results with expected rows, or with a DuckDB query over the same tables."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_sample_dir(name: str) -> Path:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(query))


def rows_of(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(
            *(_normalize_column(column).to_pylist() for column in table.columns)
        )
    return sorted(map(tuple, table), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, including duplicates, with numbers within ``tolerance``."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: Path | str) -> None:
    """Assert that ``result`` has the same column names and rows as the DuckDB query."""
    expected = run_sql(query, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us"))
    return column


def _is_number(value) -> bool:
    return isinstance(value, (int, float))


def _sort_key(row: tuple) -> list:
    return [
        (0, float(f"{value:.9g}")) if _is_number(value) else (1, repr(value))
        for value in row
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if _is_number(a) and _is_number(b) and float in (type(a), type(b)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
