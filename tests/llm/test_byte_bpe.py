"""Test that the vectorized BPE encoder matches tiktoken and that decoding restores the original bytes."""

import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pawledger.llm import queries
from pawledger.llm.byte_bpe import (
    MAX_MATRIX_WIDTH,
    SPLIT_PATTERN,
    BytePairCodec,
    BytePairMerger,
    encode_texts,
    build_merge_tables,
)
from pawledger.llm.tokenizing import vocabulary_path
from pawledger.sources.tables import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_ids,
    documents,
    generate_prose,
    stored_rows,
    with_conflicting_columns,
)


def load_ranks(path):
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def load_reference_encoder(path):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=load_ranks(path),
        special_tokens={},
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_for_arbitrary_text(name):
    reference_encoder = load_reference_encoder(vocabulary_path(name))
    merger = BytePairMerger(*build_merge_tables(load_ranks(vocabulary_path(name))))
    assigned_chars = st.characters(exclude_categories=["Cn", "Cs"])

    @settings(deadline=None, database=None, max_examples=200)
    @given(
        st.lists(
            st.text(assigned_chars) | st.text("ab e'st\n\x1c\x85\xa0=0", max_size=200)
        )
    )
    def assert_matches_reference(texts):
        encoded = encode_texts(
            pa.array(texts, pa.string()), SPLIT_PATTERN, merger
        ).to_pylist()
        assert list(map(as_ids, encoded)) == [
            reference_encoder.encode_ordinary(text) for text in texts
        ]

    assert_matches_reference()


def test_edge_case_and_long_texts_round_trip(spark, byte_vocabulary):
    rng = random.Random(1)
    widths = (MAX_MATRIX_WIDTH - 1, MAX_MATRIX_WIDTH, MAX_MATRIX_WIDTH + 1, 30_000)
    long_words = [
        "".join(rng.choices(alphabet, k=width))
        for width in widths
        for alphabet in ("a", "=-", "etaoinsh")
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_words, generate_prose(rng, 50_000)]),
        (None, "no id"),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    codec = BytePairCodec(spark, byte_vocabulary)
    reference_encoder = load_reference_encoder(byte_vocabulary)
    encoded_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "ids", codec.encode("text")
    )
    result_rows = encoded_df.select("text", "ids", codec.decode("ids")).collect()
    assert len(result_rows) == len(rows)
    for text, ids, decoded in result_rows:
        assert as_ids(ids) == reference_encoder.encode_ordinary(text or "")
        assert decoded == (text or "").encode()

    assert documents(spark, []).select(codec.encode("text")).collect() == []
    invalid_ids_df = literal_table(
        spark, [(None,), (np.array([64, 999_999, 65], "<u4").tobytes(),)], "ids binary"
    )
    assert invalid_ids_df.select(codec.decode("ids")).collect() == [(b"",), (b"ab",)]


def test_query_matches_tiktoken_on_stored_documents(spark, small_data, byte_vocabulary):
    reference_encoder = load_reference_encoder(byte_vocabulary)
    expected = []
    for doc_id, text in stored_rows(small_data, "documents", "doc_id", "text"):
        ids = np.array(reference_encoder.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert sorted(queries.byte_bpe(spark, small_data).collect()) == sorted(expected)
