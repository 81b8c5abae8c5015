"""Helpers for comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        connection.execute(sql)
        return [column[0] for column in connection.description], connection.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows as dictionaries, without Spark."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def read_parquet_rows(path: Path) -> list[tuple]:
    """Read the rows of a Parquet file or directory as tuples, without Spark."""
    return [tuple(row.values()) for row in pq.read_table(path).to_pylist()]


def read_text_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in a Spark output directory, in order."""
    return [
        line
        for path in sorted(output_dir.glob("part-*"))
        for line in path.read_text().splitlines()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. Unlike `explain`, this doesn't print."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by file scans. `df` must have been collected with AQE disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value: object) -> tuple:
    if value is None or value != value:
        return (0, str(value))
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (1, float(f"{value:.6g}") if isinstance(value, float) else value)


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two multisets of rows match, ignoring order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
