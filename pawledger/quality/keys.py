"""Checks on notice keys and numbers: duplicates, reconciliation with the API, and sequence gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    floor,
    get,
    isnotnull,
    isnull,
    lead,
    left,
    length,
    max_by,
    posexplode,
    sort_array,
    struct,
    substring_index,
)

from pawledger.functions.columns import matching_condition_names
from pawledger.functions.text import all_non_empty, empty_to_null
from pawledger.schema import NOTICE_COLUMNS, NOTICE_KEY
from pawledger.sources.pages import page_records
from pawledger.storage.workspace import materialize

_SERIALS_PER_BLOCK = 4096


def find_conflicting_keys(notices: DataFrame) -> DataFrame:
    """Return duplicate keys and the columns in which their rows differ.

    Duplicates are detected from the key column alone; full rows are compared only for those keys.
    """
    keyed = notices.filter(isnotnull(NOTICE_KEY))
    key_counts = keyed.groupBy(NOTICE_KEY).count()
    duplicate_keys = materialize(
        key_counts.filter(col("count") > 1).select(NOTICE_KEY), "repeated-keys"
    )
    # Nothing relies on this join's partitioning, so adaptive execution is free to split a hot key.
    variants = (
        materialize(keyed.join(duplicate_keys, NOTICE_KEY), "repeated-rows")
        .groupBy(*NOTICE_COLUMNS)
        .count()
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    return variants.groupBy(NOTICE_KEY).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        matching_condition_names(
            {name: has_conflict(name) for name in NOTICE_COLUMNS if name != NOTICE_KEY}
        ).alias("differing_columns"),
    )


def reconcile(pages: DataFrame, notices: DataFrame) -> DataFrame:
    """Per jurisdiction, count notices present on only one side and those whose states match or differ.

    States match if any stored row has the state of the notice's latest record in the pages. Each
    notice is counted once, under its minimum `orgnm` across both sides.
    """
    columns = (NOTICE_KEY, "orgnm", "processstate")
    delivered = page_records(pages, columns).select(
        *columns, struct("page_id", "record_no").alias("arrival")
    )
    stored = notices.select(*(empty_to_null(name).alias(name) for name in columns))
    states = (
        delivered.unionByName(stored, allowMissingColumns=True)
        .filter(all_non_empty(NOTICE_KEY))
        .groupBy(NOTICE_KEY, "processstate")
        .agg(
            F.min("orgnm").alias("orgnm"),
            F.max("arrival").alias("arrival"),
            bool_or(isnull("arrival")).alias("is_stored"),
        )
    )
    key_summary = states.groupBy(NOTICE_KEY).agg(
        F.min("orgnm").alias("orgnm"),
        bool_or("is_stored").alias("in_table"),
        max_by("is_stored", "arrival").alias("last_state_is_stored"),
    )
    in_table = col("in_table")
    state_matches = col("last_state_is_stored")
    return key_summary.groupBy("orgnm").agg(
        count_if(~in_table).alias("only_in_pages"),
        count_if(state_matches.isNull()).alias("only_in_table"),
        count_if(state_matches).alias("same_state"),
        count_if(in_table & ~state_matches).alias("other_state"),
    )


def find_serial_gaps(notices: DataFrame) -> DataFrame:
    """Return the missing ranges between existing serial numbers in each series of notice numbers.

    Serials are bucketed into fixed-width blocks, and only each block's maximum is compared with the
    next block's minimum, so a series of any length is distributed across many tasks.
    """
    digits = substring_index("noticeno", "-", -1)
    series = left("noticeno", length("noticeno") - length(digits) - 1)
    serials = notices.filter(
        digits.rlike(r"\A[0-9]{1,9}\z") & all_non_empty(series)
    ).select(series.alias("series"), digits.try_cast("bigint").alias("serial"))
    blocks = serials.groupBy(
        "series", floor(col("serial") / _SERIALS_PER_BLOCK).alias("block")
    ).agg(sort_array(collect_set("serial")).alias("serials"))
    within_blocks = blocks.select(
        "series", "serials", posexplode("serials").alias("index", "below")
    ).select("series", "below", get("serials", col("index") + 1).alias("above"))
    between_blocks = blocks.select(
        "series",
        array_max("serials").alias("below"),
        lead(array_min("serials"))
        .over(Window.partitionBy("series").orderBy("block"))
        .alias("above"),
    )
    serial = col("below")
    next_serial = col("above")
    return (
        within_blocks.unionByName(between_blocks)
        .filter(next_serial - serial > 1)
        .select(
            "series",
            (serial + 1).alias("first_missing"),
            (next_serial - 1).alias("last_missing"),
            (next_serial - serial - 1).alias("missing_count"),
        )
    )
