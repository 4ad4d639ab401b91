"""Compare each exact query with reference SQL, or with row-by-row Python if it parses HTML or CSV."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.queries import sql
from hirelake.queries.catalog import find_queries
from tests.brute_force import BruteForce
from tests.support import TABLE_SETS, assert_same_rows, collect_rows, run_sql, table_set


@pytest.fixture(scope="module", params=TABLE_SETS)
def results(request, spark):
    """Collect the selected queries' schemas and rows concurrently, since wait time dominates on tables this small."""
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    }

    def run_query(name, data_dir):
        result_df = find_queries()[name](spark, data_dir)
        return result_df.schema, collect_rows(result_df)

    with table_set(request) as data_dir, ThreadPoolExecutor(6) as pool:
        return data_dir, {
            name: pool.submit(run_query, name, data_dir)
            for name in sorted(query_names, reverse=True)
        }


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    (schema, rows), expected = futures[name].result(), run_sql(
        data_dir, sql.load_statement(name)
    )
    assert (
        schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(rows, expected.to_pylist())


@pytest.mark.parametrize(
    "name", [name for name in vars(BruteForce) if not name.startswith("_")]
)
def test_query_matches_brute_force(results, name):
    data_dir, futures = results
    _, rows = futures[name].result()
    assert_same_rows(rows, list(getattr(BruteForce(data_dir), name)()))
