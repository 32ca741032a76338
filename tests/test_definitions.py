"""Tests that every query with a SQL definition returns the same result as that definition.

Each query runs on the sample data, and on edge-case data with the query plans used for large inputs.
Query planning dominates the runtime at this size, so several queries run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.compare import assert_same_rows, connect_duckdb
from tests.conftest import LARGE_DATA_CONF
from txrisk.plans import definitions
from txrisk.plans.catalog import QUERIES
from txrisk.session import session_defaults

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if definitions.exists(name)]


def assert_matches_definition(spark, data_dir, name):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(definitions.sql(name))
        actual = QUERIES[name](spark, str(data_dir))
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected)


@pytest.fixture(scope="module", params=["sample_data", "awkward_data"])
def comparisons(request, spark):
    """Submit a comparison for each query selected for this dataset and yield the futures by name."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    names = [case["name"] for case in cases if case["comparisons"] == request.param]
    compare = partial(
        assert_matches_definition, spark, request.getfixturevalue(request.param)
    )
    conf = LARGE_DATA_CONF if request.param == "awkward_data" else {}
    with session_defaults(spark, conf), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in names}


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
