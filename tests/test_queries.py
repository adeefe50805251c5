"""Tests for every query against its DuckDB reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from casetide.plans.catalog import discover_queries
from tests.compare import DEFINITIONS, assert_rows_equal, expected

QUERIES = discover_queries()
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - DEFINITIONS.keys())

# Expected row counts on empty input for queries without reference SQL. Unlisted queries return no rows.
EMPTY_INPUT_ROW_COUNTS = {"feature_quantiles": 42, "warning_comparison": 3}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Small queries mostly wait on the scheduler, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {case["data"]: request.getfixturevalue(case["data"]) for case in cases}

    def run_query(query: str, data: str):
        return QUERIES[query](spark, data_dirs[data]).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["query"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("query", DEFINITIONS)
def test_query_matches_reference_sql(request, results, query, data):
    assert_rows_equal(
        results[query, data].result(), expected(request.getfixturevalue(data), query)
    )


@pytest.mark.parametrize("data", ["empty_data"])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_runs_on_empty_tables(results, query, data):
    assert results[query, data].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        query, 0
    )
