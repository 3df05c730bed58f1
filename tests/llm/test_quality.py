"""Test the quality rule ensemble's sparsity, held-out accuracy and scoring of edge-case texts."""

import random

import pytest
from pyspark.sql.functions import avg, col, lit

from pawledger.llm import queries
from pawledger.llm.quality import (
    Condition,
    RuleEnsemble,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from pawledger.sources.tables import literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)

UPPERCASE_PENALTY_MODEL = RuleEnsemble(
    2.0, (((Condition("capitals", True, 0.5), Condition("words", False, 3.0)), -4.0),)
)


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, quality int")


def test_held_out_accuracy_with_few_rules(spark, large_data):
    model = queries.fit_quality_model(spark, large_data)
    assert 0 < len(model.rules) < 100
    assert RuleEnsemble.from_json(model.to_json()) == model
    docs_df, labels_df = (
        queries.read_corpus_table(spark, large_data, name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs_df.join(labels_df.filter(queries.is_held_out()), "doc_id"), model
    )
    recalls = (
        scored_df.groupBy("quality")
        .agg(avg((col("predicted") == col("quality")).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.97 for _, recall in recalls)

    # Concatenated high-quality texts must still pass, despite being far longer than any training document.
    long_text = "\n".join(row.text for row in scored_df.filter("quality = 1").collect())
    assert (
        len(long_text) > 1_000_000
        and drop_low_quality(documents(spark, [(1, long_text)]), model).count() == 1
    )


def test_model_is_unaffected_by_dirty_labels_and_partitioning(spark):
    rng = random.Random(1)
    # Every third text is corrupted on purpose.
    rows = [
        (
            doc_id,
            generate_prose(rng, 5).replace(" ", " ### " if doc_id % 3 == 0 else " "),
        )
        for doc_id in range(90)
    ]
    valid_labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)]
    model = train_quality_model(
        documents(spark, rows, 1), labels(spark, valid_labels), trees=3
    )
    dirty_labels_df = labels(
        spark,
        [*valid_labels, *valid_labels[:9], (None, 1), (70, None), (71, 5), (999, 0)],
    )
    assert (
        train_quality_model(
            with_conflicting_columns(documents(spark, rows, 7)),
            dirty_labels_df,
            trees=3,
        )
        == model
    )
    filtered_df = drop_low_quality(documents(spark, rows[60:]), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id in range(60, 90) if doc_id % 3
    ]


def test_score_is_sigmoid_of_summed_rule_weights(spark):
    rows = [
        (1, "STOP IT"),
        (1, "STOP IT"),
        (None, "A B C DDDDDD"),
        *enumerate([*EDGE_CASE_TEXTS, "word " * 500_000], 2),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "Score", lit("stale")
    )
    scored_rows = score_quality(docs_df, UPPERCASE_PENALTY_MODEL).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert_conflicting_columns_preserved(row)
        assert (round(row.score, 4), row.predicted) == (
            (0.1192, 0) if row.doc_id == 1 else (0.8808, 1)
        )
    assert drop_low_quality(docs_df, UPPERCASE_PENALTY_MODEL).dtypes == docs_df.dtypes
    assert (
        str(UPPERCASE_PENALTY_MODEL) == "+2.00\n-4.00 if capitals > 0.5 and words <= 3"
    )


def test_filter_computes_features_once_without_shuffle_or_python_udf(
    spark, small_data, capsys
):
    drop_low_quality(
        spark.read.parquet(f"{small_data}/documents.parquet"), UPPERCASE_PENALTY_MODEL
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("split(") == 2 and "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 1), (1, 0)], 0.5)]
)
def test_insufficient_labels_yield_constant_score(spark, known, score):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    model = train_quality_model(docs_df, labels(spark, known))
    assert [
        row.score for row in score_quality(docs_df, model).collect()
    ] == pytest.approx([score, score])
    assert score_quality(docs_df.limit(0), model).collect() == []
