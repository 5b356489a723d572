"""Tests that every query with a SQL spec returns the same rows as that spec does in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from showloom.query_index import all_queries
from showloom.sql_specs import sql_spec
from tests.support import assert_matches_sql, connect

QUERIES = {name: query for name, query in all_queries().items() if sql_spec(query)}

pytestmark = pytest.mark.filterwarnings(
    "ignore::showloom.operators.bridges.UnmatchedNames",
    "ignore::showloom.plans.ingest.NothingToLoad",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since one small query underuses the machine."""
    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            assert_matches_sql, spark, QUERIES[case["name"]], folders[case["tables"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_spec(comparisons, name, tables):
    comparisons[name, tables].result()


def test_every_sql_spec_returns_rows_on_edge_case_catalog(folders):
    with connect(folders["odd"]) as connection:
        for name, query in QUERIES.items():
            assert connection.sql(sql_spec(query)).fetchall(), name
