"""Test that each pipeline stage is applied to the output of the previous stage."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pawledger.storage.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_ids,
    assert_conflicting_columns_preserved,
    documents,
    get_reference_token_ids,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def texts():
    """Return clean texts, low-quality texts, an exact and a near duplicate, and a text with a fake email address."""
    rng = random.Random(1)
    clean_texts = [generate_prose(rng, rng.randint(15, 40)) for _ in range(80)]
    low_quality_texts = [
        generate_prose(rng, rng.randint(15, 40)).upper().replace(" ", "!! ### ")
        for _ in range(40)
    ]
    return [
        *clean_texts,
        *low_quality_texts,
        clean_texts[0],
        clean_texts[1] + " One more.",
        generate_prose(rng, 30) + " Write to jo@example.com today.",
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, texts):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = {
        "doc_id": range(len(texts)),
        "text": texts,
        "n_chars": list(map(len, texts)),
    }
    pq.write_table(pa.table(docs), Path(corpus_dir, "documents.parquet"))
    pq.write_table(
        pa.table({"doc_id": range(120), "quality": [1] * 80 + [0] * 40}),
        Path(corpus_dir, "labels.parquet"),
    )
    return str(corpus_dir)


def test_packs_only_clean_deduplicated_redacted_texts(
    spark, tmp_path, data_dir, texts, word_vocabulary
):
    expected_texts = {
        doc_id: texts[doc_id].replace("jo@example.com", "<EMAIL>")
        for doc_id in [*range(1, 80), 120, 122]
    }
    corpus_pipeline.main([data_dir, f"{tmp_path}/sequences"])
    packed_docs = [
        (doc_id, as_ids(sequence.ids)[start:end])
        for sequence in spark.read.parquet(f"{tmp_path}/sequences").collect()
        for doc_id, (start, end) in zip(
            sequence.doc_ids, pairwise([*sequence.offsets, None])
        )
    ]
    assert sorted(packed_docs) == [
        (doc_id, [*get_reference_token_ids(word_vocabulary, text), 1])
        for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, texts, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, texts[0]),
        (50, texts[-1]),
        (50, texts[-1]),
        (51, " ".join(texts[:80] * 5)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "CAST(NULL AS LONG) AS n_chars"
    )
    result_df = materialize(stage(spark, docs_df, data_dir), name)
    result_rows = result_df.collect()
    assert Counter(row.doc_id for row in result_rows)[50] == (
        1 if name in ("exact_dedup", "jaccard_join") else 2
    )
    if name != "best_fit_packing":
        assert result_df.dtypes == docs_df.dtypes
        assert_conflicting_columns_preserved(result_rows[0])
    if name == "personal_data":
        assert all(
            row.n_chars == (None if row.text is None else len(row.text))
            for row in result_rows
        )

    empty_result_df = stage(spark, docs_df.limit(0), data_dir)
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )
