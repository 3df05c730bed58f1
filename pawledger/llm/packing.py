"""Pack documents into as few training sequences as possible, splitting only those that are too long.

Spark counts the chunks of each length, `packing_plan` turns that histogram into a table of slots,
and Spark ranks the chunks within each length and joins them to their slots.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from pawledger.llm.columns import pack_columns, unpack_columns
from pawledger.llm.packing_plan import Configuration, plan_packing
from pawledger.llm.tokenizing import ID_BYTES, token_count, token_ids
from pawledger.sources.tables import literal_table
from pawledger.storage.workspace import materialize

SEQUENCE_TOKENS = 4_096

# Target bucket count across all lengths. Frequent lengths are ranked in several buckets to avoid skew.
_NUM_BUCKETS = 8_192
_MIN_BUCKET_CHUNKS = 64


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks of at most `capacity` tokens.

    Returns the id, `piece` (0-based chunk index), `start` (token offset in the document), `length` and `ids`.
    Null or empty text yields one chunk containing only `end_id`. Null and duplicate document ids are preserved.
    """
    encoded = token_ids(docs.sparkSession, text_column, tokenizer_path, end_id)
    starts = sequence(lit(0), token_count("ids") - 1, lit(capacity))
    ids = substring(
        "ids", (col("start") * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
    )
    return (
        docs.select(col(id_column).alias("id"), encoded.alias("ids"))
        .select("id", "ids", posexplode(starts).alias("piece", "start"))
        .withColumn("ids", ids)
        .select(
            col("id").alias(id_column),
            "piece",
            "start",
            token_count("ids").alias("length"),
            "ids",
        )
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    *,
    key_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`. Raises if any `length` is not between 1 and `capacity`.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Chunks of equal length are
    ordered by a hash of `key_columns`, so the result does not depend on partitioning and adjacent
    documents are spread across sequences. Duplicate rows each get their own slot.
    """
    spark = chunks.sparkSession
    passthrough_df = chunks.drop("sequence_id", "offset")
    columns = [
        col("length").cast("long"),
        xxhash64(*key_columns).alias("turn"),
        pack_columns(passthrough_df).alias("row"),
    ]
    hashed_df = materialize(chunks.select(columns), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = dict(sorted(hashed_df.groupBy(valid_length).count().collect()))

    # Safe to broadcast: the plan has at most a few rows per length, regardless of the number of chunks.
    slots = broadcast(_build_slot_table(spark, plan_packing(histogram, capacity)))
    slot_index = col("rank") - col("first_rank")
    assigned_df = (
        _rank_within_length(hashed_df, histogram)
        .join(slots, "length")
        .filter((slot_index >= 0) & (slot_index < col("places")))
    )
    return assigned_df.select(
        *unpack_columns("row", passthrough_df),
        (
            col("first_sequence")
            + call_function("div", slot_index, col("per_sequence"))
        ).alias("sequence_id"),
        (col("first_offset") + slot_index % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Concatenate packed chunks into one row per `sequence_id`, with `ids` and each chunk's document id and offset."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", col(id_column).alias("id"), "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _build_slot_table(
    spark: SparkSession, plan: Sequence[tuple[Configuration, int]]
) -> DataFrame:
    """Build one row per configuration and length, mapping a range of chunk ranks to sequences and offsets."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for configuration, count in plan:
        offset = 0
        for length, per_sequence in configuration:
            slots.append(
                (
                    length,
                    next_rank[length],
                    count * per_sequence,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * per_sequence
            offset += length * per_sequence
        sequence_id += count
    schema = "length long, first_rank long, places long, per_sequence long, first_sequence long, first_offset long"
    return literal_table(spark, slots, schema)


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a 0-based `rank` within each length, using buckets to avoid sorting a frequent length in one task."""
    bucket_size = max(sum(histogram.values()) / _NUM_BUCKETS, _MIN_BUCKET_CHUNKS)
    bucket_counts = [
        (length, math.ceil(count / bucket_size)) for length, count in histogram.items()
    ]
    bucket_counts = broadcast(
        literal_table(df.sparkSession, bucket_counts, "length long, lots long")
    )
    df = df.join(bucket_counts, "length").withColumn("lot", pmod("turn", "lots"))

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    bucket_offsets = (
        df.groupBy("length", "lot")
        .count()
        .select("length", "lot", preceding_count.alias("lot_start"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lot").orderBy("turn")
    )
    return df.join(bucket_offsets, ["length", "lot"]).withColumn(
        "rank", col("lot_start") + rank_in_bucket - 1
    )
