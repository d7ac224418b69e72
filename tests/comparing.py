"""Helpers for comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9
# Values rounded for display may round up or down on a tie.
ROUNDING_TOLERANCES = {"shown_mean": 1.01e-4, "shown_price": 1.01e-3}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, list):
        return 3, [_sort_key(element) for element in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value, 6))
    return (0, 0) if value is None else (2, value)


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=TOLERANCE, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def _sorted_rows(table: pa.Table) -> list[dict]:
    return sorted(table.to_pylist(), key=lambda row: _sort_key(list(row.values())))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a float tolerance."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name in row:
            tolerance = ROUNDING_TOLERANCES.get(name, TOLERANCE)
            assert _close(row[name], expected_row[name], tolerance), (
                name,
                row,
                expected_row,
            )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: _sort_key(list(row)))


def physical_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output. Capturing stdout would not be thread-safe."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def within_rank_error(
    estimate: float, values, quantile: float, rank_error: float = 0.001
) -> bool:
    """Return whether a quantile estimate is within the given relative rank error."""
    sorted_values, n = sorted(values), len(values)
    ranks = math.floor((quantile - rank_error) * n), math.ceil(
        (quantile + rank_error) * n + 1
    )
    low, high = (sorted_values[min(max(rank, 1), n) - 1] for rank in ranks)
    return low <= estimate <= high
