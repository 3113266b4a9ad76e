"""Run every named query on every data directory and compare it with its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, collect_rows
from tests.query_plans import NO_BROADCAST_CONF, find_scalability_risks
from tidemark.definitions import load_definition, has_definition
from tidemark.queries import discover_queries
from tidemark.session import temporary_settings

QUERIES = discover_queries()
WITH_GRAND_TOTALS = ("approx_distinct_blocks", "decision_support_suite")


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def checks(spark, request):
    """Run the selected query checks concurrently, since a single check leaves most cores idle.

    The edge-case dataset runs with broadcast joins disabled to simulate large inputs and verify
    that no plan depends on a broadcast.
    """
    fixture_name = request.param
    data_dir = request.getfixturevalue(fixture_name)

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        if has_definition(name):
            assert_matches_sql(result_df, load_definition(name), data_dir)
        else:
            assert bool(collect_rows(result_df)) == (
                fixture_name != "empty_dir" or name in WITH_GRAND_TOTALS
            )
        if fixture_name == "awkward_dir":
            assert find_scalability_risks(result_df) == []

    tests = [item for item in request.session.items if "checks" in item.fixturenames]
    query_names = [
        t.callspec.params["name"]
        for t in tests
        if t.callspec.params["checks"] == fixture_name
    ]
    with temporary_settings(
        spark, NO_BROADCAST_CONF if fixture_name == "awkward_dir" else {}
    ):
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(check_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(checks, name):
    checks[name].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
