"""Check each named query against its equivalent SQL, and smoke-test the queries that have none."""

import pytest

from hitmill.plans.catalog import get_equivalent_sql, discover_queries
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
QUERY_NAMES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, str(data_dir)), get_equivalent_sql(query), data_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERY_NAMES_WITH_SQL]
)
def test_query_without_sql_returns_rows_unless_tables_are_empty(spark, data_dir, name):
    rows = QUERIES[name](spark, str(data_dir)).collect()
    assert bool(rows) != data_dir.name.startswith("empty")
