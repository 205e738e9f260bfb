"""Check that each named query with reference SQL matches it in column names, types and rows."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, data_dir
from tidegauge.cluster import run_concurrently
from tidegauge.plans.catalog import get_named_queries

QUERY_SQL_CASES = [
    pytest.param(query, sql, id=name)
    for name, query in get_named_queries().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_sql_on_edge_case_and_sample_data(
    spark, other_session, odd_dir, query, sql
):
    sessions_by_dir = {odd_dir: spark, data_dir("sf0.001"): other_session}
    run_concurrently(
        spark,
        lambda input_dir: assert_matches_sql(
            query(sessions_by_dir[input_dir], input_dir), input_dir, sql
        ),
        sessions_by_dir,
    )
