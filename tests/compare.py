"""Run DuckDB SQL on a folder of Parquet tables, and compare results ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from lotworth.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def to_tuples(result) -> list[tuple]:
    """Convert a DataFrame, an Arrow table or an iterable of rows to a list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def assert_same_rows(
    actual, expected, rel: float = 1e-9, absolute: float = 1e-6
) -> None:
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, rel, absolute
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so that floating-point error cannot misalign rows."""
    exact_values = [
        repr(v) for v in row if v is not None and not isinstance(v, (float, list))
    ]
    return exact_values, repr(row)


def _is_close(actual, expected, rel: float, absolute: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, rel, absolute) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=absolute)
    return actual == expected
