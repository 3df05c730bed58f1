"""Audits of the collector's API requests, exposing failures that silently end collection for a year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    posexplode_outer,
    schema_of_variant,
    sequence,
    when,
)

from pawledger.functions.text import empty_to_null
from pawledger.operators.dedup import last_per_key
from pawledger.operators.ordered import scan_in_order
from pawledger.schema import SOURCE_NAMES
from pawledger.sources.pages import FAILED_STATUSES, explode_records, parse_pages
from pawledger.storage.workspace import materialize

RUN_YEAR_KEYS = ("run_id", "request_year")

_PAGES_PER_BLOCK = 10_000


def get_latest_attempts(pages: DataFrame) -> DataFrame:
    """Return the outcome of the latest request for each run, year and page number, without the response body."""
    attempts = parse_pages(pages).select(
        "page_id", *RUN_YEAR_KEYS, "page_no", "num_rows", "page_status", "record_count"
    )
    return last_per_key(attempts, [*RUN_YEAR_KEYS, "page_no"], ["page_id"])


def request_log(pages: DataFrame) -> DataFrame:
    """Return each request's status and record count, with a running total per run ordered by year and page."""
    attempts = parse_pages(pages).select(
        "page_id", *RUN_YEAR_KEYS, "page_no", "page_status", "record_count"
    )
    return scan_in_order(
        materialize(attempts, "request-ends"),
        ["run_id"],
        ["request_year", "page_no", "page_id"],
        lambda requests, scan: scan.running_sum(
            requests, "running_total", col("record_count")
        ),
    )


def year_completeness(pages: DataFrame) -> DataFrame:
    """Summarize the record count, final status and completeness of each run and year.

    A year is complete if no page failed or is missing and the last one was short or empty.
    """
    year_stats = (
        get_latest_attempts(pages)
        .groupBy(*RUN_YEAR_KEYS)
        .agg(
            F.sum("record_count").alias("record_count"),
            F.max("page_no").alias("last_page"),
            max_by("record_count", "page_no").alias("last_page_records"),
            count_if(col("page_status").isin(*FAILED_STATUSES)).alias("failed_pages"),
            (greatest(F.max("page_no"), lit(0)) - count_if(col("page_no") >= 1)).alias(
                "missing_pages"
            ),
            max_by("page_status", "page_no").alias("end_reason"),
        )
    )
    has_no_gaps = (col("failed_pages") == 0) & (col("missing_pages") == 0)
    return year_stats.withColumn(
        "is_complete", has_no_gaps & col("end_reason").isin("empty", "short")
    )


def pages_to_refetch(pages: DataFrame) -> DataFrame:
    """Return the expected pages of each run and year for which no attempt returned a record.

    A year's expected page count is the highest reported by its successful responses, defaulting to one.
    """
    page_size = when(col("num_rows") > 0, col("num_rows"))
    reported_page_count = ceil(
        col("total_count").cast("decimal(19,0)") / page_size
    ).cast("bigint")
    page_stats = materialize(
        parse_pages(pages)
        .groupBy(*RUN_YEAR_KEYS, "page_no")
        .agg(
            count("*").alias("attempts"),
            F.max("page_id").alias("last_page_id"),
            F.max("record_count").alias("most_records"),
            F.max(reported_page_count).alias("announced"),
        ),
        "requested-pages",
    )
    years = page_stats.groupBy(*RUN_YEAR_KEYS).agg(
        coalesce(F.max("announced"), lit(1)).alias("expected_pages")
    )
    return (
        _expected_pages(years)
        .join(page_stats, [*RUN_YEAR_KEYS, "page_no"], "left")
        .fillna(0, ["attempts", "most_records"])
        .filter(col("most_records") == 0)
        .select(*RUN_YEAR_KEYS, "page_no", "attempts", "last_page_id", "expected_pages")
    )


def _expected_pages(years: DataFrame) -> DataFrame:
    """Generate one row per expected page, in blocks so that a year with many pages is spread across tasks."""
    last = col("expected_pages")
    blocks = years.filter(last >= 1).withColumn(
        "first", explode(sequence(lit(1), last, lit(_PAGES_PER_BLOCK)))
    )
    page_numbers = sequence(
        "first", least(col("first") + (_PAGES_PER_BLOCK - 1), last)
    ).cast("array<int>")
    return blocks.repartition(*RUN_YEAR_KEYS, "first").withColumn(
        "page_no", explode(page_numbers)
    )


def profile_api_fields(pages: DataFrame) -> DataFrame:
    """Count how often each API field is present, absent, blank or non-string, per year."""
    records = explode_records(parse_pages(pages, "map<string, variant>"))
    entries = records.select(
        "request_year",
        posexplode_outer("record").alias("position", "key_name", "value"),
    )
    is_blank = empty_to_null(col("value").cast("string")).isNull()
    field_counts = materialize(
        entries.groupBy("request_year", "key_name").agg(
            count("*").alias("present"),
            count_if(is_blank).alias("blank"),
            count_if(~is_blank & (schema_of_variant("value") != "STRING")).alias(
                "non_text"
            ),
            # Count each record once by its first entry; an empty record yields one entry with a null key.
            count_if(coalesce("position", lit(0)) == 0).alias("records"),
        ),
        "key-counts",
    )
    year_totals = field_counts.groupBy("request_year").agg(
        F.sum("records").alias("year_records")
    )
    return (
        field_counts.filter(isnotnull("key_name"))
        .join(year_totals, "request_year")
        .select(
            "request_year",
            "key_name",
            col("key_name").isin(*SOURCE_NAMES).alias("is_known"),
            "present",
            (col("year_records") - col("present")).alias("absent"),
            "blank",
            "non_text",
        )
    )
