"""Test that every query with a SQL definition exactly matches the DuckDB result for that SQL."""

import pytest

from dockpulse.queries import all_queries, sql_definition
from tests.compare import assert_same_rows, run_sql
from tests.together import run_concurrently

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql_definition(name)]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the queries selected for this pytest session and return their futures by name."""
    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }
    return run_concurrently(
        lambda name: QUERIES[name](spark, data_dir).toArrow(), selected
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(sql_definition(name), data_dir))
