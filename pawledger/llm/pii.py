"""Detect personally identifiable information (PII) by bootstrapping from known formats.

Based on Agichtein and Gravano, "Snowball" (2000), and Pantel and Pennacchiotti, "Espresso" (2006).
Values in a known format are the seeds. Their context words induce patterns, such as `call me on _`.
A pattern's confidence comes from the values that fill its slot, relative to all occurrences of its words
in the corpus, and a value's confidence comes from the patterns it fills. Spark alternately updates both
scores over the pattern-value graph. Trusted patterns discover identifiers that no format covers, which
in turn support further patterns. Every mention of a discovered value is reported, regardless of context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pawledger.llm.arrays import (
    binary_array,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from pawledger.llm.columns import (
    pack_columns,
    convert_in_slices,
    with_surrogate_key,
    sanitize_text,
    unpack_columns,
)
from pawledger.llm.pii_mentions import (
    CONTEXT_WORDS,
    PII_KINDS,
    find_structured_pii,
    find_candidate_identifiers,
    extract_context_patterns,
)
from pawledger.llm.salting import join_salted
from pawledger.llm.words import ngram_hashes, word_hashes
from pawledger.storage.workspace import materialize

_MENTIONS_TYPE = "array<struct<kind string, start int, end int, value string, patterns array<string>>>"

# Size of the bit set that lets tasks skip phrases matching no pattern. It never affects a pattern's count.
_FILTER_BITS = 1 << 24

# Lookup table that preserves ASCII letters and non-ASCII bytes and maps all other bytes to spaces.
_LETTERS_ONLY = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Confidence and distinct-value thresholds for trusting a pattern, and the maximum number of iterations."""

    min_confidence: float = 0.5
    min_values: int = 3
    iterations: int = 3

    def __post_init__(self):
        if self.iterations < 1:
            raise ValueError("bootstrapping takes at least one iteration")


class PiiDetector:
    """Detect and redact PII in a corpus. Construction scans the texts twice without shuffling them.

    `patterns` lists the trusted patterns with their `kind`, `confidence` and number of `values`.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: BootstrapConfig = BootstrapConfig(),
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self._docs = docs
        self._id_column = id_column
        self._text_column = text_column
        self._rows = with_surrogate_key(
            docs,
            id_column,
            text=col(text_column),
            row=pack_columns(docs.drop(text_column)),
        )
        self._found = materialize(
            self._rows.select("key", "id", _extract_mentions("text").alias("mentions")),
            "mentions",
        )
        mentions = self._found.select("key", inline("mentions"))
        self.patterns, values = _bootstrap(
            mentions, _build_pattern_graph(mentions, self._rows, config), config
        )

        discovered = join_salted(
            mentions.filter(isnull("kind")).drop("kind"), values, ["value"]
        )
        spans = (
            mentions.dropna(subset="kind")
            .select("key", _span_struct(False))
            .union(discovered.select("key", _span_struct(True)))
        )
        sorted_spans = transform(
            sort_array(collect_list("span")), lambda span: span.dropFields("turn")
        )
        self._spans = materialize(
            spans.groupBy("key").agg(sorted_spans.alias("spans")), "spans"
        )

    def spans(self) -> DataFrame:
        """Return the id and `spans` of each input row. `spans` is empty for null, empty or PII-free text.

        A span has `kind`, `start`, `end` (code points, exclusive) and `discovered`, which is false for matches
        from `pii_mentions.find_structured_pii`. A discovered value inherits the kind of its best pattern's
        seeds. Spans are ordered by kind as in `PII_KINDS`, then by start; different kinds can overlap.
        """
        joined = self._found.select("key", "id").join(self._spans, "key", "left")
        return joined.select(
            col("id").alias(self._id_column), coalesce("spans", array()).alias("spans")
        )

    def redacted(self) -> DataFrame:
        """Return the input with each span replaced by a placeholder for its kind, such as `<EMAIL>`.

        Overlapping spans are merged and use the first span's placeholder. Null and PII-free texts are unchanged.
        """

        @arrow_udf("string")
        def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), spans.to_pylist())
            return pa.array(
                [
                    _redact(text, text_spans) if text_spans else None
                    for text, text_spans in pairs
                ],
                pa.string(),
            )

        text = coalesce(
            redact(when(isnotnull("spans"), sanitize_text("text")), "spans"), "text"
        )
        passthrough_df = self._docs.drop(self._text_column)
        columns = dict(
            zip(passthrough_df.columns, unpack_columns("row", passthrough_df))
        )
        # Use a shuffle hash join to avoid sorting the texts.
        joined = self._rows.join(self._spans.hint("shuffle_hash"), "key", "left")
        return joined.select(
            [columns.get(name, text.alias(name)) for name in self._docs.columns]
        )


def _extract_mentions(text_column: str) -> Column:
    """Extract seeds (with a kind) and candidate identifiers (null kind), along with their context patterns."""
    arrow_type = to_arrow_type(DataType.fromDDL(_MENTIONS_TYPE))

    def extract_from_text(text: str) -> list[tuple]:
        seeds = find_structured_pii(text)
        spans = [
            *seeds,
            *((None, *span) for span in find_candidate_identifiers(text, seeds)),
        ]
        return [
            (
                kind,
                *span,
                text[slice(*span)].lower(),
                extract_context_patterns(text, *span),
            )
            for kind, *span in spans
        ]

    def extract_from_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_from_text(text) for text in texts.to_pylist()], arrow_type
        )

    return convert_in_slices(
        sanitize_text(text_column), lambda: extract_from_batch, _MENTIONS_TYPE, 1 << 20
    )


def _span_struct(discovered: bool) -> Column:
    kind_order = array_position(lit(list(PII_KINDS)), col("kind")).alias("turn")
    return struct(
        kind_order, "kind", "start", "end", lit(discovered).alias("discovered")
    ).alias("span")


def _build_pattern_graph(
    mentions: DataFrame, docs: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build pattern-value edges, weighted by the `share` of the pattern's occurrences that the value fills.

    Prunes patterns that could not meet the thresholds even if all their identifiers were PII.
    """
    edges = materialize(
        mentions.select("value", explode("patterns").alias("pattern"))
        .groupBy("pattern", "value")
        .count(),
        "edges",
    )
    patterns = edges.groupBy("pattern").agg(
        count("*").alias("values"), F.sum("count").alias("filled")
    )
    phrase_hash = convert_in_slices(col("pattern"), lambda: _hash_phrases, "long")
    patterns = patterns.filter(col("values") >= config.min_values).withColumn(
        "phrase", phrase_hash
    )
    patterns = materialize(patterns, "patterns")
    occurrences = greatest("occurrences", "filled")
    candidates = (
        patterns.join(_count_phrases(docs, patterns), "phrase")
        .filter(col("filled") >= config.min_confidence * occurrences)
        .select("pattern", occurrences.alias("occurrences"))
    )
    share = (col("count") / col("occurrences")).alias("share")
    graph = join_salted(
        edges, materialize(candidates, "patterns"), ["pattern"], dealt_by="value"
    )
    return materialize(graph.select("pattern", "value", share), "edges")


def _hash_context_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, lengths = flatten_binary(texts)
    return word_hashes(binary_array(_LETTERS_ONLY[content], lengths).view(pa.string()))


def _hash_phrases(phrases: pa.Array) -> pa.Array:
    words, counts = _hash_context_words(phrases)
    return pa.array(ngram_hashes(words, lengths_to_offsets(counts)[:-1], counts))


def _count_phrases(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count corpus-wide `occurrences` of each pattern's `phrase`. Filter collisions may add a few other phrases."""
    bit_index = pmod("phrase", lit(_FILTER_BITS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    masks = (
        patterns.groupBy(shiftright(bit_index, 6).alias("word"))
        .agg(bit_or(bit_mask).alias("flags"))
        .toArrow()
    )
    bit_set = np.zeros(_FILTER_BITS // 64, np.int64)
    bit_set[masks["word"].to_numpy()] = masks["flags"].to_numpy()
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bit_set)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, counts = _hash_context_words(batch["text"])
            for width in range(1, CONTEXT_WORDS + 1):
                starts = concat_ranges(
                    lengths_to_offsets(counts)[:-1], np.maximum(counts - width + 1, 0)
                )
                phrases = ngram_hashes(words, starts, width)
                bit_indices = phrases & (_FILTER_BITS - 1)
                matches = phrases[
                    broadcast_filter.value[bit_indices >> 6] >> (bit_indices & 63) & 1
                    == 1
                ]
                yield pa.record_batch(
                    list(np.unique(matches, return_counts=True)), ["phrase", "count"]
                )

    counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        count_partition, "phrase long, count long"
    )
    return counts.groupBy("phrase").agg(F.sum("count").alias("occurrences"))


def _bootstrap(
    mentions: DataFrame, graph: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the values classified as PII, each with its `kind`."""
    seeds = (
        mentions.dropna(subset="kind").groupBy("value").agg(F.min("kind").alias("kind"))
    )
    values = seeds = materialize(seeds.withColumn("confidence", lit(1.0)), "values")
    for _ in range(config.iterations):
        patterns = materialize(_score_patterns(graph, values, config), "patterns")
        if patterns.isEmpty():
            break
        discovered = _score_values(graph, patterns).join(seeds, "value", "left_anti")
        values = materialize(seeds.unionByName(discovered), "values")
    return patterns, values


def _score_patterns(
    graph: DataFrame, values: DataFrame, config: BootstrapConfig
) -> DataFrame:
    by_kind = graph.join(values, "value").groupBy("pattern", "kind")
    by_kind = by_kind.agg(
        F.sum(col("share") * col("confidence")).alias("part"),
        count("*").alias("values"),
    )
    scored = by_kind.groupBy("pattern").agg(
        _highest_confidence_kind("part")["kind"].alias("kind"),
        F.round(F.sum("part"), 9).alias("confidence"),
        F.sum("values").alias("values"),
    )
    return scored.filter(
        (col("confidence") >= config.min_confidence)
        & (col("values") >= config.min_values)
    )


def _score_values(graph: DataFrame, patterns: DataFrame) -> DataFrame:
    """Score each value by its highest-confidence pattern. Patterns overlap, so their scores are not summed."""
    scored_edges = join_salted(graph, patterns, ["pattern"], dealt_by="value")
    best = scored_edges.groupBy("value").agg(
        _highest_confidence_kind("confidence").alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def _highest_confidence_kind(score_column: str) -> Column:
    return F.max(struct(F.round(score_column, 9).alias("confidence"), "kind"))


def _redact(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
