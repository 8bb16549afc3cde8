"""Helpers for comparing results with reference SQL queries and expected rows."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from meterlens.sources.tables import SCHEMAS, table_path


def run_sql(sql, data_dir):
    """Run a DuckDB query on the tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def read_records(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def to_tuples(table):
    """Return the rows of a Spark DataFrame or an Arrow table as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that a DataFrame has exactly the expected rows, in any order, comparing floats within a tolerance."""
    actual, expected = to_tuples(actual), [tuple(row) for row in expected]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:5]}"
    float_columns = {
        index
        for row in actual + expected
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row):
        exact_values = [
            str(value) for index, value in enumerate(row) if index not in float_columns
        ]
        return exact_values, [
            (row[index] is None, row[index] or 0) for index in sorted(float_columns)
        ]

    def values_match(index, a, b):
        if index in float_columns and None not in (a, b):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
        return a == b

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        pairs = enumerate(zip(actual_row, expected_row, strict=True))
        assert all(
            values_match(index, a, b) for index, (a, b) in pairs
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual, sql, data_dir):
    """Assert that a DataFrame matches the columns, types and rows of its reference SQL query."""
    actual, expected = actual.toArrow(), run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type == expected_field.type or pa.types.is_timestamp(
            actual_field.type
        ), actual_field.name
    expected_utc = expected.cast(
        pa.schema([(field.name, field.type) for field in actual.schema])
    )
    assert_rows(actual, to_tuples(expected_utc))


def read_json_records(directory):
    """Read all records from a directory of JSON Lines files."""
    return [
        json.loads(line)
        for part in sorted(Path(directory).glob("*.json"))
        for line in part.open()
    ]
