"""Compare exact-result named queries with their SQL or brute-force references on sample, edge-case and empty data."""

import pytest

from tests.brute_force import BRUTE_FORCE
from tests.support import assert_same_rows, run_sql
from wattledger.plans.catalog import discover_queries, load_sql_statements

QUERIES = discover_queries()
STATEMENTS = load_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, STATEMENTS[name])
    )


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_query_matches_brute_force(spark, data_dir, name):
    assert_same_rows(QUERIES[name](spark, data_dir), BRUTE_FORCE[name](data_dir))
