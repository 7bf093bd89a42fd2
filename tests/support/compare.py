"""Helpers for comparing query results regardless of row order."""

from collections import Counter

import duckdb

from tests.support.world import INPUT_TABLES


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_records(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns).collect()), key=_nulls_first_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(df, expected):
    """Assert that the rows of `df` match the expected dicts, including duplicate counts.

    Keys that are not columns of `df` are ignored.
    """
    assert_same_records(collect_records(df), expected, df.columns)


def assert_same_records(actual, expected, columns):
    actual_counts, expected_counts = (
        Counter(
            tuple(_normalize_value(row[column]) for column in columns) for row in rows
        )
        for rows in (actual, expected)
    )
    missing = list(expected_counts - actual_counts)[:3]
    unexpected = list(actual_counts - expected_counts)[:3]
    assert not missing and not unexpected, f"{columns}\n{missing=}\n{unexpected=}"


def _normalize_value(value):
    return float(f"{value:.11g}") if isinstance(value, float) else value


def _nulls_first_sort_key(row):
    return [(value is not None, value) for value in row]
