"""Compare each deterministic query with its reference SQL on typical, edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparison import assert_matches_sql

PACKAGES = ("operators", "sources", "plans", "reports", "models", "streaming")
MAX_CONCURRENT_QUERIES = 5


def discover_queries_with_sql():
    for package in PACKAGES:
        queries_module = import_module(f"hoplake.{package}.queries")
        sql_by_name = vars(import_module(f"hoplake.{package}.expected_sql"))
        for name, query in vars(queries_module).items():
            is_query = getattr(query, "__module__", None) == queries_module.__name__
            if is_query and name.upper() in sql_by_name:
                yield pytest.param(query, sql_by_name[name.upper()], id=name)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected cases, run concurrently as one alone leaves most cores idle."""

    def compare(query, sql, input_dir):
        assert_matches_sql(query(spark.newSession(), input_dir), sql, input_dir)

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    futures = {}
    for item in selected_items:
        query, sql, tables = (
            item.callspec.params[name] for name in ("query", "sql", "tables")
        )
        input_dir = request.getfixturevalue(tables)
        futures[query, sql, tables] = pool.submit(compare, query, sql, input_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(comparisons, query, sql, tables):
    comparisons[query, sql, tables].result()
