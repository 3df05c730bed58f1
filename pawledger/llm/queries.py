"""Corpus operators configured with production settings and applied to the tables in a data directory."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from pawledger.llm.byte_bpe import BytePairCodec
from pawledger.llm.embedding_dedup import near_duplicate_vectors
from pawledger.llm.exact_dedup import exact_copies
from pawledger.llm.jaccard_join import near_duplicate_classes
from pawledger.llm.main_text import extract_main_text
from pawledger.llm.packing import chunk_documents, pack_chunks
from pawledger.llm.pii import PiiDetector
from pawledger.llm.pii_mentions import PII_KINDS
from pawledger.llm.quality import RuleEnsemble, score_quality, train_quality_model
from pawledger.llm.token_files import read_token_files, write_token_files
from pawledger.llm.tokenizing import token_count, vocabulary_path
from pawledger.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls, train_url_model
from pawledger.sources.tables import repartition_if_needed
from pawledger.storage.workspace import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings`, repartitioning if needed to use all cores."""
    return repartition_if_needed(
        spark.read.parquet(posixpath.join(data_dir, f"{table_name}.parquet"))
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard similarity threshold of 0.9."""
    return near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, percent=90
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "token-files")
    write_token_files(
        docs, path, vocabulary_path(WORD_VOCABULARY, tokenizer_dir), end_id=2
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def classify_urls(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page's URL using `URL_RULES` and a model trained on the labelled URLs."""
    return judge_urls(
        pages.select("page_id", "url"), train_url_model(labelled_urls), URL_RULES
    ).drop("url")


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks for sequence packing, each with its token ids and their checksum."""
    chunks = chunk_documents(
        docs, vocabulary_path(WORD_VOCABULARY, tokenizer_dir), end_id=1
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position."""
    return pack_chunks(
        build_training_chunks(
            read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("ids")
    )


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    codec = BytePairCodec(spark, vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    encoded = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text. The digest is only reported; it is not used for grouping."""
    digest = sha2(coalesce("text", lit("")), 256)
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_sha256", digest
    )
    return exact_copies(docs, carry=["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate embeddings within each label, using a cosine similarity threshold of 0.98."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        min_cosine=0.98,
        within="label",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of known-format PII spans, along with all detected spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(known_format_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    known_format_spans = F.filter("spans", lambda span: ~span.discovered)
    detections = PiiDetector(read_corpus_table(spark, data_dir, "documents")).spans()
    digest = sha2(serialize_spans(known_format_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        serialize_spans(col("spans")).alias("spans"),
    )


def is_held_out() -> Column:
    """Return a predicate matching the 25% of documents held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the rule ensemble on the labels that are not held out."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality score of every document."""
    scored = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        fit_quality_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
