"""Streaming jobs over the collector's landing data: API pages and raw CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    window,
)

from pawledger.cleaning.clean import CLEANED_SCHEMA, clean
from pawledger.cleaning.quarantine import get_rejected_rows
from pawledger.functions.numbers import percent
from pawledger.operators.dedup import first_per_key
from pawledger.schema import NOTICE_KEY, NOTICE_SCHEMA, TABLE_SCHEMAS
from pawledger.session import cached, run_concurrently
from pawledger.sources.csv_text import parse_csv_notices
from pawledger.sources.pages import (
    FAILED_STATUSES,
    explode_records,
    parse_pages,
    record_columns,
    record_type,
)
from pawledger.storage.batches import newest_batch_wins
from pawledger.streaming.base import AggregatingJob, StreamJob


class PageIngest(StreamJob):
    """Deduplicate notices, keeping the first record by page id and then position, regardless of arrival order.

    Failed pages and records with a null notice key are written to separate tables.
    """

    source_table = "api_pages"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        record_schema = f"page_id bigint, record_no int, {NOTICE_SCHEMA}"
        self._first_records = partial(first_per_key, order=["page_id", "record_no"])
        self.notices = self._table(
            "notices", record_schema, [NOTICE_KEY], self._first_records
        )
        self.keyless = self._table("keyless_records", record_schema)
        self.failed = self._table(
            "failed_pages", f"{TABLE_SCHEMAS['api_pages']}, page_status string"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_failed = col("page_status").isin(*FAILED_STATUSES)
        text_if_failed = when(is_failed, col("response_text"))
        parsed_df = parse_pages(batch_df, record_type()).withColumn(
            "response_text", text_if_failed
        )
        with cached(parsed_df) as pages:
            records = explode_records(pages).select(
                "page_id", "record_no", *record_columns()
            )
            deduplicated_df = self._first_records(
                records.filter(isnotnull(NOTICE_KEY)), [NOTICE_KEY]
            )
            run_concurrently(
                self.spark,
                lambda: self.notices.add(batch_id, deduplicated_df),
                lambda: self.keyless.add(batch_id, records.filter(isnull(NOTICE_KEY))),
                lambda: self.failed.add(batch_id, pages.filter(is_failed)),
            )

    def result(self) -> DataFrame:
        return self.notices.read().drop("record_no")


class FileCleaning(StreamJob):
    """Clean CSV files as they arrive, routing each record to the cleaned table or the quarantine table.

    The result is the load log, aggregated per file from the rows written to those two tables.
    """

    source_table = "csv_files"
    source_columns = ("file_id", "csv_text")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.cleaned = self._table("cleaned", f"file_id bigint, {CLEANED_SCHEMA}")
        self.quarantine = self._table(
            "quarantine", f"file_id bigint, {NOTICE_SCHEMA}, reason string"
        )
        self.load_log = self._table(
            "load_log",
            "file_id bigint, kept_rows bigint, rejected_rows bigint, stay_days_sum bigint",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_csv_notices(batch_df, keep=["file_id"])) as records:
            cleaned_df, rejected_df = run_concurrently(
                self.spark,
                lambda: self.cleaned.add(batch_id, clean(records)),
                lambda: self.quarantine.add(batch_id, get_rejected_rows(records)),
            )
        file_stats = (
            batch_df.select("file_id")
            .unionByName(
                cleaned_df.select("file_id", "stay_days"), allowMissingColumns=True
            )
            .unionByName(
                rejected_df.select("file_id", "reason"), allowMissingColumns=True
            )
            .groupBy("file_id")
            .agg(
                count("stay_days").alias("kept_rows"),
                count("reason").alias("rejected_rows"),
                coalesce(F.sum("stay_days"), lit(0)).alias("stay_days_sum"),
            )
        )
        self.load_log.add(batch_id, file_stats)

    def result(self) -> DataFrame:
        return self.load_log.read()


class CollectorHealth(AggregatingJob):
    """Count the collector's requests, failures and records per UTC hour."""

    source_table = "api_pages"

    _COUNTS = ("requests", "timeouts", "http_errors", "unparsable", "record_count")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "hour_start timestamp, " + ", ".join(
            f"{name} bigint" for name in self._COUNTS
        )
        self.hours = self._table("hours", schema, ["hour_start"], newest_batch_wins)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        status = col("page_status")
        return (
            parse_pages(stream_df)
            .groupBy(window("fetched_at", "1 hour"))
            .agg(
                count("*").alias("requests"),
                count_if(status == "timeout").alias("timeouts"),
                count_if(status == "http_error").alias("http_errors"),
                count_if(status == "unparsable").alias("unparsable"),
                F.sum("record_count").alias("record_count"),
            )
            .withColumn("hour_start", col("window.start"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.add(batch_id, batch_df)

    def result(self) -> DataFrame:
        failures = col("timeouts") + col("http_errors") + col("unparsable")
        return self.hours.read().withColumn(
            "failure_rate", percent(failures, "requests")
        )
