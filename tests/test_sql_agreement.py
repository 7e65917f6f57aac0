"""Test that every query with a reference SQL statement matches it on tables with edge-case rows."""

import importlib
import importlib.util

import pytest

from statloom.cli import discover_queries
from tests.comparing import assert_matches_sql


def iter_queries_with_sql():
    for name, query in discover_queries().items():
        module = f"{query.__module__}_sql"
        if importlib.util.find_spec(module) and (
            sql := getattr(importlib.import_module(module), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("query, sql", list(iter_queries_with_sql()))
def test_query_matches_sql_without_cartesian_or_nested_loop_joins(
    spark, odd_dir, query, sql, capsys
):
    result_df = query(spark, odd_dir)
    assert_matches_sql(result_df, sql, odd_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
