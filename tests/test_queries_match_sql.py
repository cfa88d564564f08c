"""Tests that queries match their DuckDB reference SQL, where defined, on typical, edge-case and empty tables."""

import importlib

import pytest

from milepost.cli import available_queries
from tests.helpers import assert_matches_sql


def _get_reference_sql(query) -> str | None:
    sql_module = importlib.import_module(
        query.__module__.replace(".queries", ".duckdb_sql")
    )
    return getattr(sql_module, query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query
    for name, query in available_queries().items()
    if _get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, any_data, name):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, any_data), any_data, _get_reference_sql(query))
