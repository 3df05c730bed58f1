"""Find exact duplicate texts by distributed most-significant-digit radix partitioning.

The first digit of a text is its length in bytes; subsequent digits are consecutive byte ranges.
Each pass splits the remaining groups by one more digit. A row is resolved when its group is a singleton
or its text is exhausted, so rows in the same final group are byte-identical, with no digest needed.
The digit width grows with each pass: most texts are resolved in the first, and a megabyte takes four.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    substring,
    when,
)

from pawledger.llm.columns import (
    pack_columns,
    with_surrogate_key,
    unpack_columns,
    exclude_keys,
)
from pawledger.llm.salting import join_salted
from pawledger.storage.workspace import materialize, materialize_result

FIRST_DIGIT_BYTES = 64
_DIGIT_GROWTH = 32
_MAX_DIGIT_BYTES = 4 << 20

# When estimating a group's load for salting, this many bytes of text count as one extra row.
_ROW_BYTES = 1_024


def exact_copies(
    docs: DataFrame,
    *,
    carry: Sequence[str] = (),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group rows with identical text and mark the row with the largest id in each group as canonical.

    Text is not normalised, and null equals the empty string. Returns one row per input row: the id,
    the `carry` columns, `keep_id` (the canonical id), `group_size` and `kept`. Exactly one row per group
    is kept, even with duplicate ids. A row with a null id is kept only if all ids in its group are null.
    """
    payload_df = docs.select(id_column, *carry)
    rows = with_surrogate_key(
        docs, id_column, text=F.col(text_column), row=pack_columns(payload_df)
    )
    added_cols = ["keep_id", "group_size", "kept"]
    columns = [
        col
        for col, name in zip(unpack_columns("row", payload_df), payload_df.columns)
        if name.lower() not in added_cols
    ]
    return _radix_partition(rows).select(*columns, *added_cols)


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate by exact text, returning the rows that `exact_copies` keeps with all their columns."""
    rows = with_surrogate_key(
        docs, id_column, text=F.col(text_column), row=pack_columns(docs)
    )
    duplicates = _radix_partition(rows.drop("row")).filter(~F.col("kept"))
    return exclude_keys(rows, duplicates).select(unpack_columns("row", docs))


def _radix_partition(rows: DataFrame) -> DataFrame:
    """Split groups until every row is resolved. Text is materialized only for rows that need another pass."""

    def compute() -> DataFrame:
        remaining = rows.withColumn(
            "group", coalesce(octet_length("text"), lit(0)).cast("long")
        )
        start = 0
        width = FIRST_DIGIT_BYTES
        resolved_dfs = []
        while not resolved_dfs or not remaining.isEmpty():
            split_df = materialize_result(
                rows.sparkSession,
                partial(_split_by_digit, remaining, start, width),
                "radix-pass",
            )
            resolved_dfs.append(
                split_df.filter("retired").drop("text", "group", "retired")
            )
            remaining = split_df.filter(~F.col("retired")).select(remaining.columns)
            start = start + width
            width = min(width * _DIGIT_GROWTH, _MAX_DIGIT_BYTES)
        return reduce(DataFrame.unionByName, resolved_dfs)

    return materialize_result(rows.sparkSession, compute, "exact-copies")


def _split_by_digit(rows: DataFrame, start: int, width: int) -> DataFrame:
    """Split the groups by one radix digit.

    Group counts are computed with partial aggregation, materialized and joined back, with salting
    for skewed groups. No task ever needs all rows of a group.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    rows = rows.withColumn("digit", substring(text_bytes, start + 1, width))
    groups = (
        rows.groupBy("group", "digit")
        .agg(
            count("*").alias("members"),
            F.max(length(text_bytes)).alias("bytes"),
            F.max("id").alias("largest_id"),
            coalesce(F.max(when(isnotnull("id"), F.col("key"))), F.max("key")).alias(
                "keeper"
            ),
        )
        .filter("members > 1")
        .withColumn("subgroup", monotonically_increasing_id())
    )
    is_resolved = isnull("subgroup") | (length(text_bytes) <= start + width)
    is_canonical = coalesce("keeper", "key") == F.col("key")
    load = F.col("members") * (1 + F.col("bytes") / _ROW_BYTES)
    # Never broadcast: digits are text, whose size on disk is a poor estimate of its size in memory.
    joined_df = join_salted(
        rows,
        materialize(groups, "radix-groups"),
        ["group", "digit"],
        "left",
        load=load,
        hint="merge",
    )
    return joined_df.select(
        *rows.drop("text", "group", "digit").columns,
        when(~is_resolved, F.col("text")).alias("text"),
        F.col("subgroup").alias("group"),
        is_resolved.alias("retired"),
        coalesce("largest_id", "id").alias("keep_id"),
        coalesce("members", lit(1)).alias("group_size"),
        is_canonical.alias("kept"),
    )
