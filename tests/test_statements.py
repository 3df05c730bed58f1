"""Test that each query with a reference SQL statement returns the same result as that statement."""

import pytest

from pawledger.marts.definitions import MARTS
from pawledger.operators.joins import HOT_KEY_ROWS_SETTING
from pawledger.registry import all_queries
from pawledger.statements import has_statement
from tests.comparing import assert_matches_statement

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
ORDERED_QUERIES = [mart.name for mart in MARTS]


def assert_query_matches_statement(spark, name, data_dir):
    assert_matches_statement(
        QUERIES[name](spark, data_dir), name, data_dir, ordered=name in ORDERED_QUERIES
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_realistic_data(spark, small_data, name):
    assert_query_matches_statement(spark, name, small_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward_data, set_option, name
):
    set_option(HOT_KEY_ROWS_SETTING, 10)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_option("spark.sql.session.timeZone", "America/St_Johns")
    assert_query_matches_statement(spark, name, awkward_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_query_matches_statement(spark, name, empty_data)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_estimation_queries_return_no_rows_on_empty_tables(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
