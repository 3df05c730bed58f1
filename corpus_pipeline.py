"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages except
the last preserve the input columns. Every stage handles nulls, duplicate rows, extra columns and
empty input; see the underlying operator's docstring for the behaviour in each case.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from pawledger.llm.exact_dedup import drop_exact_duplicates
from pawledger.llm.jaccard_join import drop_near_duplicates
from pawledger.llm.packing import assemble_sequences, pack_chunks
from pawledger.llm.pii import PiiDetector
from pawledger.llm.quality import drop_low_quality
from pawledger.llm.queries import (
    fit_quality_model,
    read_corpus_table,
    build_training_chunks,
)
from pawledger.session import build_session
from pawledger.sources.tables import repartition_if_needed
from pawledger.storage.workspace import materialize_result, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model trained on the labelled documents in `sf_dir`."""
    return drop_low_quality(docs, fit_quality_model(spark, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the largest id. Null text is treated as an empty string."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` if present. No documents are dropped."""
    redacted = PiiDetector(docs).redacted()
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4,096-token sequence."""
    packed = pack_chunks(build_training_chunks(docs))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("personal_data", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for index, (name, stage) in enumerate(STAGES):
        docs = materialize_result(
            spark,
            partial(
                stage, spark, repartition_if_needed(docs) if index else docs, sf_dir
            ),
            name,
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write one Parquet row per training sequence and clean up intermediate results."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    options = parser.parse_args(argv)
    with scratch_scope():
        assemble_sequences(run(build_session(), options.data)).write.parquet(
            options.output
        )


if __name__ == "__main__":
    main()
