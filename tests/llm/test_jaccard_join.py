"""Test the shingle-based Jaccard join against a brute-force comparison of all pairs."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest

from pawledger.llm.jaccard_join import (
    min_cost_boundary,
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from pawledger.operators.joins import HOT_KEY_ROWS_SETTING
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    find_connected_components,
    documents,
    with_conflicting_columns,
    words,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    tokens = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_jaccard_dedup(texts, width, percent):
    shingle_sets = [shingles(text, width) for text in texts]

    def is_similar(i, j):
        return bool(shingle_sets[i]) and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= percent * len(shingle_sets[i] | shingle_sets[j])

    component_ids = find_connected_components(len(texts), is_similar)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in range(len(texts))
    ]


def apply_random_edits(rng, tokens, num_edits):
    edited_tokens = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(edited_tokens) + 1)
        edited_tokens[position : position + rng.randint(0, 1)] = words(
            rng, rng.randint(0, 1)
        )
    return edited_tokens


@pytest.fixture(scope="module")
def texts():
    """Generate texts with independent and chained edits near the threshold, shared passages, or a tiny vocabulary."""
    rng, token_lists = random.Random(1), []
    for length in (4, 12, 30, 70, 150, 400):
        base_tokens = words(rng, length)
        token_lists += [
            apply_random_edits(rng, base_tokens, rng.randint(0, 1 + length // 25))
            for _ in range(40)
        ]
        for _ in range(12):
            token_lists.append(
                base_tokens := apply_random_edits(rng, base_tokens, 1 + length // 100)
            )
    shared_passage = words(rng, 60)
    token_lists += [words(rng, rng.randint(0, 12)) + shared_passage for _ in range(40)]
    token_lists += [rng.choices("xy", k=rng.randint(1, 25)) for _ in range(60)]
    long_text = words(rng, 20_000)
    token_lists += [long_text, apply_random_edits(rng, long_text, 200)]
    texts = (
        [" ".join(tokens) for tokens in token_lists]
        + EDGE_CASE_TEXTS * 2
        + ["two words", "ONE", "NAÏVE", "naïve"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "options"),
    [
        (3, 90, {}),
        (5, 80, {"size_boundary": 66, "block_sets": 7}),
        (3, 90, {"size_boundary": 0, "block_sets": 10}),
        (2, 75, {"size_boundary": 200}),
    ],
)
def test_components_match_brute_force(
    spark, set_option, texts, width, percent, options
):
    if options:
        set_option(HOT_KEY_ROWS_SETTING, 25)
    result_df = near_duplicate_classes(
        documents(spark, list(enumerate(texts))), width, percent, **options
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_jaccard_dedup(
        texts, width, percent
    )


@pytest.mark.parametrize("options", [{}, {"size_boundary": 66, "block_sets": 9}])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts, options):
    shingle_sets = [frozenset(shingles(text, 3)) for text in texts]
    min_id_by_set = {
        shingle_set: shingle_sets.index(shingle_set)
        for shingle_set in shingle_sets
        if shingle_set
    }
    expected_pairs = [
        (
            min_id_by_set[left],
            min_id_by_set[right],
            len(left & right) / len(left | right),
        )
        for left, right in combinations(min_id_by_set, 2)
        if 10 * len(left & right) >= 8 * (len(left) + len(right) - len(left & right))
    ]
    membership_df, pairs_df = similar_pairs(
        documents(spark, list(enumerate(texts))), 3, 80, **options
    )
    assert sorted(membership_df.collect()) == [
        (doc_id, min_id_by_set.get(shingle_set))
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert sorted(pairs_df.collect()) == sorted(expected_pairs)


def test_similarity_threshold_is_inclusive(spark):
    rng = random.Random(2)
    tokens_a = words(rng, 102)
    tokens_b = words(rng, 102)
    rows = list(
        enumerate(
            " ".join(tokens)
            for tokens in (tokens_a, tokens_a[:92], tokens_b, tokens_b[:91])
        )
    )
    result_rows = (
        near_duplicate_classes(documents(spark, rows), 3, 90)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_shingles, row.component_id) for row in result_rows] == [
        (100, 0),
        (90, 0),
        (100, 2),
        (89, 3),
    ]


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    rng = random.Random(3)
    text_a, text_b, text_c = (" ".join(words(rng, 80)) for _ in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a + " more"),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (1, None),
        (1, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduplicated_df.first())
    assert Counter(row[:2] for row in deduplicated_df.collect()) == {
        (5, text_a): 1,
        (5, text_b): 1,
        (None, text_c): 1,
        (1, None): 2,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_corpus_and_blank_documents(spark, rows):
    result_df = near_duplicate_classes(documents(spark, rows))
    assert sorted(map(tuple, result_df.collect())) == [
        (doc_id, 0, doc_id, True) for doc_id, _ in rows
    ]


def test_size_boundary_minimizes_total_cost():
    assert min_cost_boundary([(10, 1, 5), (20, 8, 6), (30, 10, 20), (40, 90, 30)]) == 30
    assert min_cost_boundary([(10, 9, 5)]) == min_cost_boundary([]) == 0


def test_rejects_threshold_of_50_percent_or_less(spark):
    with pytest.raises(ValueError, match="above 50"):
        near_duplicate_classes(documents(spark, []), percent=50)
