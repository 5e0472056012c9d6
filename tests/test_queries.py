"""Tests comparing every query that has an exact result with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from functools import cache

import pytest

from tests.compare import assert_matches_sql, rows
from tests.conftest import large_scale_plans
from tillwind import plain_sql
from tillwind.catalog import QUERIES

CASES = [
    (tables, name)
    for tables in ("sample", "odd", "empty")
    for name in QUERIES
    if name in plain_sql.names() or tables == "empty"
]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, odd_data, empty_data):
    """Return a function that checks all selected queries on one dataset and returns futures keyed by query name.

    The checks run concurrently because each is mostly latency-bound.
    """
    data_dirs = {
        "sample": str(data_root / "sf0.001"),
        "odd": odd_data,
        "empty": empty_data,
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]

    def check_query(tables, name):
        result_df = QUERIES[name](spark, data_dirs[tables])
        if name in plain_sql.names():
            assert_matches_sql(result_df, plain_sql.load_sql(name), data_dirs[tables])
        else:
            assert rows(result_df) == []

    @cache
    def check_all_queries(tables):
        with (
            large_scale_plans(spark) if tables == "odd" else nullcontext()
        ), ThreadPoolExecutor(6) as pool:
            return {
                case["name"]: pool.submit(check_query, **case)
                for case in selected_cases
                if case["tables"] == tables
            }

    return check_all_queries


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(outcomes, tables, name):
    outcomes(tables)[name].result()
