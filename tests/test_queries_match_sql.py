"""Check that each catalog query with a SQL definition matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cellmeter.queries import catalog, sql
from tests.support import assert_same_table

DEFINITIONS = sql.load_definitions()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently ahead of their tests, since a single query uses few cores."""

    def run_query(name):
        return catalog()[name](spark.newSession(), data_dir).toArrow()

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(results, duck, name):
    assert_same_table(results[name].result(), duck.sql(DEFINITIONS[name]))
