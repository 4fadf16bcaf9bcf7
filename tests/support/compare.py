"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

import math
from pathlib import Path

import duckdb

from tradetrail.schemas import TABLE_SCHEMAS


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_order)


def _order(row):
    exact_values = [
        (str(type(value)), value)
        for value in row
        if not isinstance(value, float | None)
    ]
    rounded_floats = [f"{value + 0.0:.5g}" for value in row if isinstance(value, float)]
    return exact_values, [value is None for value in row], rounded_floats


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows(actual_df, expected):
    """Assert that a DataFrame matches the expected dicts on all its columns, ignoring row order."""
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_dicts(actual_df)), key=_order
    )
    expected_rows = sorted(
        (tuple(row[name] for name in actual_df.columns) for row in expected), key=_order
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_df.columns}\n{actual_row} !=\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in `data_dir` and return column names and row dicts."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        result = conn.sql(query)
        return result.columns, [
            dict(zip(result.columns, row)) for row in result.fetchall()
        ]


def sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def assert_matches_sql(actual_df, data_dir, query):
    columns, expected = run_sql(data_dir, query)
    assert actual_df.columns == columns, f"{actual_df.columns} instead of {columns}"
    assert_rows(actual_df, expected)


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
