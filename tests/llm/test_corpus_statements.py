"""Test that corpus queries expressible in SQL match their reference statements."""

import pytest

from pawledger.llm import queries
from tests.comparing import assert_matches_statement


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.jaccard_join, "near_duplicate_classes"),
        (queries.exact_dedup, "exact_copies"),
        (queries.embedding_dedup, "near_duplicate_vectors"),
    ],
)
def test_query_matches_reference_sql(spark, small_data, query, statement):
    assert_matches_statement(query(spark, small_data), statement, small_data)
