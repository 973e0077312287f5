"""Check that every query with a SQL spec returns the same result as its spec."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from coinstrata.catalog import QUERIES
from coinstrata.specs import spec_names, spec_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SPECS = sorted(spec_names() & QUERIES.keys())
ORDERED_QUERIES = {
    "ath_by_coin",
    "bronze_audit",
    "gold_audit",
    "gold_dim_coin",
    "gold_dim_date",
    "market_cap_by_tier",
    "silver_audit",
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def compare(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(result_df, spec_sql(name), data_dir, name in ORDERED_QUERIES)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params
        for item in selected_tests
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_sql_spec(comparisons, name, folder):
    comparisons[name, folder].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SPECS))
def test_query_without_spec_returns_finite_values_on_edge_case_data(
    spark, odd_dir, name
):
    rows = QUERIES[name](spark, odd_dir).collect()
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert 0 < len(rows) == len(set(rows))
