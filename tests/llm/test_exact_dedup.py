"""Test that radix partitioning groups texts if and only if they are exact duplicates."""

import random
from collections import Counter

from pawledger.llm.exact_dedup import drop_exact_duplicates, exact_copies
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)


def test_duplicate_groups_match_in_memory_reference(spark):
    # Texts that end, or differ by a single byte, at and around the first radix digit boundaries.
    boundary_offsets = [
        0,
        63,
        64,
        65,
        2111,
        2112,
        2113,
        67_647,
        67_648,
        67_649,
        299_999,
    ]
    texts = [
        "x" * offset + "y" + "x" * (299_999 - offset) for offset in boundary_offsets
    ] + ["x" * offset for offset in boundary_offsets]
    texts = [
        *texts,
        *texts[::2],
        *EDGE_CASE_TEXTS * 2,
        "café",
        "cafe\u0301",
        "Café",
        "café ",
        *["hot"] * 500,
    ]
    texts += ["x" * 63 + "é", "x" * 63 + "è"]
    random.Random(1).shuffle(texts)
    group_sizes = Counter(text or "" for text in texts)
    max_id_by_text = {text or "": doc_id for doc_id, text in enumerate(texts)}

    result_df = exact_copies(documents(spark, list(enumerate(texts))))
    expected = [
        (doc_id, max_id_by_text[text or ""], group_sizes[text or ""])
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(map(tuple, result_df.collect())) == [
        (*row, row[0] == row[1]) for row in expected
    ]


def test_keeps_one_row_per_text_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (3, ""),
        (4, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_conflicting_columns_preserved(deduplicated_df.first())
    assert Counter(row[:2] for row in deduplicated_df.collect()) == {
        (2, "a"): 1,
        (2, "b"): 1,
        (None, "c"): 1,
        (4, None): 1,
    }


def test_preserves_passthrough_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, [(-1, "a"), (-2, "a")]))
    result_df = exact_copies(docs_df, carry=["group"]).orderBy("doc_id")
    assert result_df.collect() == [
        (-2, "own group", -1, 2, False),
        (-1, "own group", -1, 2, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_copies(documents(spark, [])).collect() == []
