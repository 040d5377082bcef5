"""Compare each query that has a reference SQL implementation against DuckDB, on typical and edge-case tables."""

import pytest

from redloom.plans import (
    catalogs,
    catalogs_sql,
    densities,
    densities_sql,
    exchange,
    exchange_sql,
    pool,
    pool_sql,
    runs,
    runs_sql,
)
from tests.comparing import assert_same_rows, run_duckdb_query, find_queries_with_sql
from tests.running import huge_data_paths, run_queries_concurrently

QUERIES = (
    find_queries_with_sql(catalogs, catalogs_sql)
    | find_queries_with_sql(densities, densities_sql)
    | find_queries_with_sql(exchange, exchange_sql)
    | find_queries_with_sql(pool, pool_sql)
    | find_queries_with_sql(runs, runs_sql)
)


@pytest.fixture(scope="module")
def on_ordinary_tables(spark, medium_tables):
    return medium_tables, run_queries_concurrently(
        spark, medium_tables, [query for query, _ in QUERIES.values()]
    )


@pytest.fixture(scope="module")
def on_odd_tables_as_if_huge(spark, odd_tables):
    with huge_data_paths(spark):
        return odd_tables, run_queries_concurrently(
            spark, odd_tables, [query for query, _ in QUERIES.values()]
        )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("setting", ["on_ordinary_tables", "on_odd_tables_as_if_huge"])
def test_query_matches_reference_sql(request, setting, name):
    (tables_dir, get_result), (query, sql) = (
        request.getfixturevalue(setting),
        QUERIES[name],
    )
    expected = run_duckdb_query(tables_dir, sql)
    assert expected.num_rows > 0
    assert_same_rows(get_result(query), expected)
