"""Helpers for comparing Spark results with expected rows or a query's reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from remitscope.catalog import QUERIES
from remitscope.queries.sql import SURROGATE_KEYS, statement


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def assert_same_rows(actual, expected):
    """Assert that two collections of tuples match, ignoring order and floating-point error."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def run_sql(folder, sql):
    """Run SQL in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(folder, sql):
    """Return the result of :func:`run_sql` as tuples."""
    return _to_tuples(run_sql(folder, sql))


def assert_matches_sql(name, result_df, folder):
    """Assert that a query's column names, types and rows match its reference SQL."""
    actual, expected = result_df.toArrow(), run_sql(folder, statement(name))
    if surrogate_key := SURROGATE_KEYS.get(name):
        key_values = actual[surrogate_key].to_pylist()
        assert None not in key_values and len(set(key_values)) == len(key_values)
        actual = actual.drop_columns(surrogate_key)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def check_query(spark, name, folder):
    """Run a query on the tables in a folder and check the result against its reference SQL."""
    assert_matches_sql(name, QUERIES[name](spark, str(folder)), folder)


def _to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row):
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    float_mask = [isinstance(value, float) for value in row]
    return (
        float_mask,
        non_float_keys,
        [value for value in row if isinstance(value, float)],
    )


def _values_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
