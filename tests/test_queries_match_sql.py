"""Tests for each query against its reference SQL on sample data, edge-case data with hot keys split, and empty data."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from barloom.queries import all_queries, get_reference_sql
from tests.compare import assert_same_rows, run_sql

QUERIES = all_queries()
CASES = [
    (market, name)
    for market in ("sample", "awkward", "empty")
    for name, query in QUERIES.items()
    if get_reference_sql(query) or market == "empty"
]
CASES += [
    ("split", name)
    for name, query in QUERIES.items()
    if re.search("price_ticks|bar_revisions", get_reference_sql(query) or "")
    and "stream" not in name
]


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since planning dominates the runtime of small queries."""

    def run_query(data, name):
        return QUERIES[name](data.spark, data.folder).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["market"], case["name"]): pool.submit(
            run_query, request.getfixturevalue(case["market"]), case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("market", "name"), CASES)
def test_query_matches_reference_sql(request, results, market, name):
    result = results[market, name].result()
    reference_sql = get_reference_sql(QUERIES[name])
    assert (result.num_rows == 0) == (market == "empty")
    if reference_sql:
        assert_same_rows(
            result, run_sql(reference_sql, request.getfixturevalue(market).folder)
        )
