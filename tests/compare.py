"""Assertion helpers for comparing results with expected rows or DuckDB query output."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-8,
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        is_equal = len(left) == len(right) and all(
            _values_equal(*values, tolerance) for values in zip(left, right)
        )
        assert (
            is_equal
        ), f"found {left}, expected {right} ({len(actual_rows)} rows found, {len(expected_rows)} expected)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows found, {len(expected_rows)} expected"


def run_sql(statement: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the Parquet tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(frame: DataFrame, statement: str, folder: str) -> None:
    columns, rows = run_sql(statement, folder)
    assert frame.columns == columns
    assert_same_rows(frame, rows)


def physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def assert_native_equi_join_plan(frame: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs and uses only equi-joins."""
    assert not re.findall(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin",
        physical_plan(frame),
    )
