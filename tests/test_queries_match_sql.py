"""Check that every query with a SQL equivalent returns the same rows as its DuckDB statement."""

from importlib import import_module

import pytest

from gridtally.plans.catalog import discover_queries
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(SQL_STATEMENTS[name], data_dir)
    )
