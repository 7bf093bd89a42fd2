"""Tests that every query with reference SQL returns the same rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fieldwright.catalog import discover_queries
from fieldwright.duckdb_sql import has_sql, build_sql
from tests.support.compare import assert_same_records, run_sql

QUERIES = {name: query for name, query in discover_queries().items() if has_sql(name)}


@pytest.fixture(scope="module")
def folders(tables_at, messy_dir):
    return {"sample": tables_at("sf0.001"), "messy": messy_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected test cases concurrently, since a small query uses only one core."""

    def run_query(name, data):
        return QUERIES[name](spark, folders[data]).toArrow()

    cases = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case.name: pool.submit(run_query, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "messy"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, results, folders, name, data):
    actual = results[request.node.name].result()
    expected = run_sql(folders[data], build_sql(name))
    assert expected or data == "sample", "the messy world should exercise every query"
    assert all(list(row) == actual.column_names for row in expected)
    assert_same_records(actual.to_pylist(), expected, actual.column_names)
