"""Compare DataFrames with expected rows, ignoring row order."""

import math

import duckdb
from pyspark.sql import DataFrame

from tests.builders import TABLES


def collect_rows(data):
    return data.toArrow().to_pylist() if isinstance(data, DataFrame) else list(data)


def values(data, *columns):
    """Return the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(data)),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert rows match in any order, with a float tolerance. Extra expected columns are ignored."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0] if actual else [], key=float_columns.__contains__)

    def sort_rows(rows):
        return sorted(([row[name] for name in columns] for row in rows), key=_sort_key)

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{columns}\n{actual_row}\n{expected_row}"


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for name, _ in TABLES.values():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, query, data_dir):
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _values_equal(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
