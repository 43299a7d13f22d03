"""Compare every exact query with its reference SQL statement.

Each query runs on sample tables, on edge-case tables with broadcasting disabled to force shuffle
joins, and on empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sitetally.catalog import QUERIES
from sitetally.statements import has_statement
from tests.awkward import generate_edge_case_tables
from tests.support import NO_BROADCAST_CONF, assert_agrees_with_sql, write_sources

APPROXIMATE_QUERIES = {
    "approx_site_headcount",
    "approx_stay_quantiles",
    "staff_group_model",
    "missing_exit_model",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since a single query on small data leaves most cores idle."""
    no_broadcast_session = spark.newSession()
    for key, value in NO_BROADCAST_CONF.items():
        no_broadcast_session.conf.set(key, value)
    inputs = {
        "sample": (spark, data_dir / "sf0.01"),
        "awkward": (
            no_broadcast_session,
            write_sources(
                tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=0)
            ),
        ),
        "empty": (spark, write_sources(tmp_path_factory.mktemp("empty"))),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for case in selected_cases:
        session, source = inputs[case["tables"]]
        futures[case["tables"], case["name"]] = pool.submit(
            assert_agrees_with_sql, session, case["name"], source
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, tables, name):
    rows_compared = comparisons[tables, name].result()
    assert rows_compared > 0 or tables == "empty"


def test_only_approximate_queries_and_single_load_refresh_lack_reference_sql():
    assert {name for name in QUERIES if not has_statement(name)} == {
        *APPROXIMATE_QUERIES,
        "single_load_refresh",
    }
