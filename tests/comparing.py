"""Order-insensitive assertions for comparing results with expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def assert_same_table(found: pa.Table, expected: pa.Table) -> None:
    assert found.column_names == expected.column_names
    assert_same_rows(
        zip(*found.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def assert_same_rows(found, expected) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to about nine digits."""
    found = found.collect() if isinstance(found, DataFrame) else found
    found, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (found, expected)
    )
    for row, expected_row in zip(found, expected):
        assert _is_close(row, expected_row), f"{row} != {expected_row}"
    assert len(found) == len(expected)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return (
        exact_values,
        [f"{value + 0.0:.7e}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _is_close(found, expected) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected
