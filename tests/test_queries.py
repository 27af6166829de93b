"""Test registered queries against their DuckDB SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from orderloom.registry import discover_queries
from tests.support import assert_records_equal, records, run_sql

QUERIES = discover_queries()


def get_sql_statement(name):
    package = QUERIES[name].__module__.removesuffix(".queries")
    if package == "orderloom.models":
        return None
    return getattr(import_module(f"{package}.sql"), name.upper(), None)


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected tests' queries concurrently, since one query leaves most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    selected = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_statement(name)])
def test_query_matches_reference_sql(results, request, name, tables):
    actual = results[name, tables].result()
    expected = run_sql(request.getfixturevalue(tables), get_sql_statement(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_records_equal(records(actual), records(expected))
    assert expected.num_rows > 0, "these tables do not exercise the query"


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0
