"""Test the embedding range join against a brute-force comparison of all pairs."""

import math
from collections import Counter

import numpy as np
import pytest

from pawledger.llm.embedding_dedup import near_duplicate_vectors
from pawledger.sources.tables import literal_table
from tests.llm.corpora import find_connected_components, with_conflicting_columns


def table(spark, rows, element_type="float"):
    return literal_table(
        spark, rows, f"vec_id long, embedding array<{element_type}>, label int"
    ).repartition(3)


@pytest.mark.parametrize(
    ("dimensions", "options"),
    [(3, {}), (4, {"block_vectors": 25}), (64, {"pivot_sample": 40})],
)
def test_near_duplicates_match_brute_force(spark, dimensions, options):
    rng = np.random.default_rng(dimensions)
    std_devs = [0.01] * 200 + [0.1] * 100 + [0.15] * 100
    centroids = {std_dev: rng.normal(size=dimensions) for std_dev in set(std_devs)}
    clustered_vectors = [
        centroids[std_dev] + std_dev * rng.normal(size=dimensions)
        for std_dev in std_devs
    ]
    vectors = np.array(
        [
            *clustered_vectors,
            *clustered_vectors[::9],
            *rng.normal(size=(500, dimensions)),
        ],
        np.float32,
    )
    vectors = rng.permutation(vectors).astype(np.float64)
    labels = rng.integers(2, size=len(vectors))

    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = find_connected_components(
        len(vectors), lambda i, j: adjacency[i, j]
    )
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in range(len(component_ids))
    ]

    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    result_df = near_duplicate_vectors(table(spark, rows), within="label", **options)
    assert sorted(map(tuple, result_df.collect())) == expected


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 2),
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(table(spark, rows)), within="label"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (row[0], 0, row[0], True) for row in rows
    ]


def test_handles_duplicate_rows_null_ids_and_extreme_norms(spark):
    rows = [
        (7, [3e300, 4e300], 1),
        (7, [3e300, 4e300], 2),
        (None, [3e-300, 4e-300], 3),
        (7, [0.0, -1.0], 4),
    ]
    result_df = near_duplicate_vectors(table(spark, rows, "double"))
    expected = [(7, 2, 7, True), (7, 2, 7, False), (None, 2, 7, False), (7, 0, 7, True)]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, []), within="label").collect() == []
