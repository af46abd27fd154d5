"""Tests that each named query with reference SQL matches the result of running that SQL in DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from frostline.errors import EmptyStoreError
from frostline.plans.catalog import named_queries
from tests.comparing import assert_same_rows, run_sql

QUERIES = named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@contextmanager
def running_all(spark, data_dir):
    """Yield futures keyed by query name. Queries run concurrently because each alone leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in STATEMENTS
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with running_all(spark, data_dir) as futures:
        yield futures


@pytest.fixture(scope="module")
def empty_results(spark, empty_data):
    with running_all(spark, empty_data) as futures:
        yield futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_sql(STATEMENTS[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(
    "name", [name for name in STATEMENTS if name != "recent_history"]
)
def test_query_handles_empty_tables(empty_results, empty_data, name):
    assert_same_rows(
        empty_results[name].result(), run_sql(STATEMENTS[name], empty_data)
    )


@pytest.mark.parametrize("name", ["recent_history"])
def test_empty_store_raises(spark, empty_data, name):
    with pytest.raises(EmptyStoreError, match="ingest"):
        QUERIES[name](spark, empty_data)
