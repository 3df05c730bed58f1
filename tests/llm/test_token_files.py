"""Test that token files round-trip tokenizer output and store document offsets compactly."""

import math
import mmap
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from pawledger.llm import queries
from pawledger.llm.elias_fano import EliasFano, encode
from pawledger.llm.token_files import Shard, read_token_files, write_token_files
from pawledger.llm.tokenizing import WORD_CACHE_SIZE, TextEncoder, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_ids,
    documents,
    get_reference_token_ids,
    generate_prose,
    stored_rows,
    with_conflicting_columns,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)).map(sorted))
def test_elias_fano_round_trip(values):
    encoded = EliasFano(encode(np.array(values, np.uint64)))
    assert encoded.select(0, len(encoded)).tolist() == list(encoded) == values


def test_elias_fano_is_compact_and_selects_across_sample_boundaries():
    rng = np.random.default_rng(1)
    values = np.cumsum(rng.lognormal(6, 1.5, 5_000).astype(np.int64))
    encoded = encode(values)
    assert 8 * len(encoded) / len(values) < math.log2(values[-1] / len(values)) + 2.3
    for start in (0, 255, 256, 257, 4_863, 4_999):
        assert (
            EliasFano(encoded).select(start, min(start + 300, 5_000)).tolist()
            == values[start:][:300].tolist()
        )
    with pytest.raises(ValueError, match="decrease"):
        encode(values[::-1])


@pytest.mark.parametrize("remembered_words", [6, WORD_CACHE_SIZE])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_reference_tokenizer(name, remembered_words):
    path = vocabulary_path(name)
    encoder = TextEncoder(Path(path).read_text(encoding="utf-8"), remembered_words)

    edge_case_fragments = st.lists(
        st.sampled_from(
            [
                *" \n\x01aJSΣ\u0301\u030c\u0338'=.s1",
                "<|ENDOFTEXT|>",
                *EDGE_CASE_TEXTS[1:],
            ]
        )
    )

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.text() | edge_case_fragments.map("".join), max_size=5))
    def assert_matches_reference(texts):
        encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
        assert list(map(as_ids, encoded)) == [
            get_reference_token_ids(path, text) for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_documents_round_trip_in_id_order(
    spark, set_option, tmp_path, word_vocabulary, end_id
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 5_000),
        *(generate_prose(rng, rng.randint(1, 3)) for _ in range(600)),
    ]
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *((7 * index, text) for index, text in enumerate(texts)),
    ]
    rows += [(2**63 - 1, "greatest")] * 2
    path = str(tmp_path / "corpus")
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        path,
        word_vocabulary,
        end_id,
        shard_tokens=1_000,
    )

    expected_ids = [
        [*get_reference_token_ids(word_vocabulary, text), end_id] for _, text in rows
    ]
    offsets = accumulate(map(len, expected_ids), initial=0)
    actual = read_token_files(spark, path).orderBy("start").collect()
    assert [(*row[:3], as_ids(row.ids)) for row in actual] == [
        (row[0], offset, len(token_ids), token_ids)
        for row, offset, token_ids in zip(rows, offsets, expected_ids)
    ]
    assert len(list(tmp_path.glob("corpus/shards/part-*"))) > 8


def test_reads_memory_mapped_shard_without_spark(spark, tmp_path, word_vocabulary):
    rows = [(None, "none"), (-(2**63), "least"), (4, "a dog"), (2**63 - 1, "a cat")]
    write_token_files(documents(spark, rows), str(tmp_path), word_vocabulary, 2)
    (path,) = tmp_path.glob("shards/part-*")
    with path.open("rb") as file:
        shard = Shard(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    assert shard.doc_ids().to_pylist() == [doc_id for doc_id, _ in rows]
    assert shard.find(4).tolist() == [
        *get_reference_token_ids(word_vocabulary, "a dog"),
        2,
    ]
    assert shard.find(5) is None
    assert shard.ids.itemsize == 2
    with pytest.raises(ValueError, match="not a token file"):
        Shard(b"something else")


def test_empty_corpus_is_written_and_not_overwritten(spark, tmp_path, word_vocabulary):
    write_token_files(documents(spark, []), str(tmp_path), word_vocabulary, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, [(1, "a")]), str(tmp_path), word_vocabulary, 2
        )


def test_token_files_query_returns_expected_offsets_and_lengths(
    spark, small_data, word_vocabulary
):
    rows = sorted(stored_rows(small_data, "documents", "doc_id", "text"))
    lengths = [
        len(get_reference_token_ids(word_vocabulary, text)) + 1 for _, text in rows
    ]
    actual = queries.token_files(spark, small_data).orderBy("doc_id").collect()
    assert [(row.start, row.n_tokens) for row in actual] == list(
        zip(accumulate(lengths, initial=0), lengths)
    )
