"""Test that salting redistributes rows across partitions without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from pawledger.llm.embedding_dedup import near_duplicate_vectors
from pawledger.llm.exact_dedup import exact_copies
from pawledger.llm.jaccard_join import near_duplicate_classes
from pawledger.llm.salting import join_salted
from pawledger.operators.joins import HOT_KEY_ROWS_SETTING
from pawledger.sources.tables import literal_table
from tests.llm.corpora import documents, words


@pytest.mark.parametrize(("how", "load"), [("inner", None), ("left", "rows")])
def test_salted_join_distributes_hot_key_without_aqe(spark, set_option, how, load):
    set_option(HOT_KEY_ROWS_SETTING, 10)
    set_option("spark.sql.adaptive.enabled", False)
    join_keys = ["hot"] * 900 + ["cold", "unknown", None] * 5
    facts_df = literal_table(spark, list(enumerate(join_keys)), "key long, name string")
    lookup_rows = [
        ("hot", 900, "a"),
        ("hot", 900, "b"),
        ("cold", 5, "c"),
        (None, 5, "d"),
        ("unused", 99, "e"),
    ]
    lookup_df = literal_table(spark, lookup_rows, "name string, rows long, note string")

    joined_df = join_salted(
        facts_df,
        lookup_df,
        ["name"],
        how,
        load=col(load) if load else None,
        hint="merge",
    )
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        map(tuple, facts_df.join(lookup_df, "name", how).collect())
    )
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3


def test_rejects_join_types_that_would_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="inner or a left"):
        join_salted(spark.range(1), spark.range(1), ["id"], "full")


def test_exact_deduplication_with_salting(spark, set_option):
    set_option(HOT_KEY_ROWS_SETTING, 2)
    texts = ["x" * 99 + "a"] * 30 + ["x" * 99 + "b"] * 2 + ["x" * 100] + [None, ""] * 4
    actual = (
        exact_copies(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:3] for row in actual] == [(29, 30)] * 30 + [(31, 2)] * 2 + [
        (32, 1)
    ] + [(40, 8)] * 8
    assert [row.doc_id for row in actual if row.kept] == [29, 31, 32, 40]


def test_near_duplicate_clustering_with_salting(spark, set_option):
    set_option(HOT_KEY_ROWS_SETTING, 2)
    rng = random.Random(1)
    shared_words = words(rng, 60)
    sliding_window_words = words(rng, 90)
    texts = [shared_words] * 10 + [shared_words + words(rng, 1) for _ in range(20)]
    texts += [sliding_window_words[start : start + 60] for start in range(0, 30, 3)] + [
        words(rng, 60)
    ]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    actual = near_duplicate_classes(docs_df, block_sets=8).orderBy("doc_id").collect()
    assert [row.component_id for row in actual] == [0] * 30 + [30] * 10 + [40]


def test_embedding_deduplication_with_salting(spark, set_option):
    set_option(HOT_KEY_ROWS_SETTING, 2)
    vectors = (
        [[1.0, 0.0], [1.0, -0.0]] * 5
        + [[1.0, step / 100] for step in range(1, 16)]
        + [[0.0, 1.0], None]
    )
    embeddings_df = literal_table(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<float>"
    )
    actual = (
        near_duplicate_vectors(embeddings_df, block_vectors=8)
        .orderBy("vec_id")
        .collect()
    )
    assert [row[1:3] for row in actual] == [(24, 0)] * 25 + [(0, 25), (0, 26)]
