"""Test that packing assigns each chunk exactly once, contiguously, to a near-minimal number of sequences."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pawledger.llm import queries
from pawledger.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from pawledger.llm.packing_plan import plan_packing, solve_configuration_lp
from pawledger.sources.tables import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_ids,
    assert_conflicting_columns_preserved,
    documents,
    get_reference_token_ids,
    generate_prose,
    with_conflicting_columns,
)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return len(remaining_capacities)


def collect_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(deadline=None, database=None, max_examples=25, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=12))
def test_plan_covers_length_histogram_exactly(histogram):
    plan = plan_packing(histogram, 40)
    packed_counts = Counter()
    for configuration, count in plan:
        assert (
            count > 0
            and 0
            < sum(length * num_chunks for length, num_chunks in configuration)
            <= 40
        )
        for length, num_chunks in configuration:
            packed_counts[length] += num_chunks * count
    assert packed_counts == histogram
    assert (
        sum(count for _, count in plan)
        <= best_fit_decreasing(Counter(histogram).elements(), 40) + 1
    )


def test_lp_beats_best_fit_decreasing_on_its_worst_case():
    # Johnson's instance: the optimum is 9 sequences for every 11 that best-fit decreasing uses.
    histogram = {51: 600, 27: 600, 26: 600, 23: 1_200}
    assert best_fit_decreasing(Counter(histogram).elements(), 100) == 1_100
    assert sum(count for _, count in plan_packing(histogram, 100)) <= 909


def test_dual_prices_avoid_full_but_suboptimal_configuration():
    # Ten short chunks fill a sequence exactly, but the optimum (10**9 sequences) packs them alongside the long chunks.
    histogram = {65: 10**9, 10: 3 * 10**9}
    assert sum(solve_configuration_lp(histogram, 100).values()) < 1.01 * 10**9
    assert sum(count for _, count in plan_packing(histogram, 100)) < 1.01 * 10**9


def test_sequences_contain_each_token_exactly_once(spark, word_vocabulary):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "dog " * 63,
        "dog " * 64,
        generate_prose(rng, 300),
        *(generate_prose(rng, 1) for _ in range(80)),
        *["hot"] * 300,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    chunks_df = chunk_documents(
        with_conflicting_columns(documents(spark, rows)),
        word_vocabulary,
        end_id=1,
        capacity=64,
    )
    packed_df = pack_chunks(chunks_df, capacity=64)
    packed_rows = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = [*get_reference_token_ids(word_vocabulary, text), 1]
        expected.update(
            (doc_id, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, *as_ids(row.ids)) for row in packed_rows
        )
        == expected
    )

    sequences = collect_sequences(packed_rows, 64)
    assert len(sequences) <= math.ceil(sum(row.length for row in packed_rows) / 64) + 1
    assembled = {
        row.sequence_id: (row.ids, row.doc_ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: (
            b"".join(chunk.ids for chunk in chunks),
            [chunk.doc_id for chunk in chunks],
        )
        for sequence_id, chunks in sequences.items()
    }


def test_packing_is_independent_of_partitioning(spark):
    rows = [(doc_id, 0, 1 + doc_id % 7, "stale") for doc_id in range(1_000)]
    chunks_df = with_conflicting_columns(
        literal_table(spark, rows, "doc_id long, piece int, length int, offset string")
    )
    expected, actual = (
        sorted(
            pack_chunks(chunks_df.repartition(num_partitions), capacity=16).collect()
        )
        for num_partitions in (1, 5)
    )
    assert expected == actual
    assert len(collect_sequences(expected, 16)) == 250
    assert_conflicting_columns_preserved(expected[0])


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack_chunks(
            literal_table(
                spark, [(1, 0, length)], "doc_id long, piece int, length int"
            ),
            capacity=16,
        )


def test_empty_input_returns_no_rows(spark, word_vocabulary):
    assert (
        pack_chunks(chunk_documents(documents(spark, []), word_vocabulary, 1)).collect()
        == []
    )


def test_packing_query_uses_near_minimal_sequence_count(spark, small_data):
    packed_rows = queries.best_fit_packing(spark, small_data).collect()
    assert (
        len(collect_sequences(packed_rows, 4_096))
        <= math.ceil(sum(row.length for row in packed_rows) / 4_096) + 1
    )
