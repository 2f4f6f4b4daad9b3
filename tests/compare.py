"""Helpers for comparing tables, ignoring row order and floating-point noise."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(statement, data_dir):
    """Run a DuckDB statement over a data directory and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for path in filter(Path.is_file, Path(data_dir).glob("*.parquet")):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def collect_tuples(table):
    """Collect the rows of a Spark DataFrame, an Arrow table or a list as tuples."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    if hasattr(table, "to_pylist"):
        return [tuple(row.values()) for row in table.to_pylist()]
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual, expected = (
        sorted(collect_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(a, b, tolerance) for a, b in pairs
        ), f"{actual_row}, expected {expected_row}"


def assert_matches_sql(df, statement, data_dir):
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_cast_dates_to_days(actual), _cast_dates_to_days(expected))


def _cast_dates_to_days(table):
    """Cast date columns to epoch days, since Python dates cover only the years 1 to 9999."""
    fields = (
        f.with_type(pa.int32()) if f.type == pa.date32() else f for f in table.schema
    )
    return table.cast(pa.schema(fields))


def _sort_key(row):
    return [repr(round(v, 5) + 0.0 if isinstance(v, float) else v) for v in row]


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
