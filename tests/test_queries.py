"""Tests that each query with reference SQL matches DuckDB's result for that SQL."""

from importlib import import_module

import pytest

from tests.compare import assert_matches_sql


def collect_query_sql_pairs() -> list:
    """Pair each query function ``name`` with the constant ``NAME`` in its package's SQL module."""
    pairs = []
    for package in ("layers", "plans", "metrics", "streaming", "audits", "analytics"):
        statements = vars(import_module(f"eventlake.{package}.sql"))
        for name, query in vars(import_module(f"eventlake.{package}.queries")).items():
            if callable(query) and name.upper() in statements:
                pairs.append(pytest.param(query, statements[name.upper()], id=name))
    return pairs


@pytest.mark.parametrize(("query", "sql"), collect_query_sql_pairs())
def test_query_matches_sql_on_edge_case_data(spark, odd_shop, as_if_large, query, sql):
    assert_matches_sql(query(spark, odd_shop), odd_shop, sql)


@pytest.mark.parametrize(("query", "sql"), collect_query_sql_pairs())
def test_query_matches_sql_on_sample_data(spark, data_root, query, sql):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
