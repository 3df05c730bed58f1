"""Ingestion jobs and audits over the tables in a data directory. Output is written to the output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from pawledger.ingest import deliveries, page_log
from pawledger.ingest.collector import collect_to_csv
from pawledger.ingest.raw_table import RawTable
from pawledger.operators.dedup import deduplicate_keep_first
from pawledger.schema import NOTICE_KEY, NOTICE_SCHEMA
from pawledger.sources.csv_folder import (
    land_csv_files,
    read_csv_records,
    read_notices_csv,
    write_notices_csv,
)
from pawledger.sources.csv_text import csv_records, records_to_notices
from pawledger.sources.pages import page_records
from pawledger.sources.tables import empty_table, read_repartitioned, read_table
from pawledger.storage.workspace import new_scratch_path, new_output_path


def collect_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed API pages as raw CSV, one record per notice, and read it back."""
    path = new_output_path(spark, "raw")
    delivery = collect_to_csv(read_repartitioned(spark, data_dir, "api_pages"), path)
    return (
        read_notices_csv(spark, path)
        if delivery.rows
        else empty_table(spark, NOTICE_SCHEMA)
    )


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed API pages into records with lineage columns."""
    return page_records(read_repartitioned(spark, data_dir, "api_pages"))


def append_new_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new notices from the landed API pages to the raw table and return the inserted rows."""
    table = RawTable(spark, new_output_path(spark, "raw-table"))
    table.load(read_repartitioned(spark, data_dir, "notices"))
    return table.append_new(read_repartitioned(spark, data_dir, "api_pages"))


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first update received for each notice and count the dropped duplicates."""
    updates = read_table(spark, data_dir, "notice_updates")
    return deduplicate_keep_first(updates, NOTICE_KEY, ["received_at", "update_id"])


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's status and record count, with a running total per run."""
    return page_log.request_log(read_table(spark, data_dir, "api_pages"))


def year_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether collection was complete for each run and year."""
    return page_log.year_completeness(read_table(spark, data_dir, "api_pages"))


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that must be refetched to complete each year."""
    return page_log.pages_to_refetch(read_table(spark, data_dir, "api_pages"))


def page_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile API response keys to detect schema drift: new, missing and mistyped fields."""
    return page_log.profile_api_fields(read_repartitioned(spark, data_dir, "api_pages"))


def volume_gate(
    spark: SparkSession, data_dir: str, target_mb: float = deliveries.VOLUME_TARGET_MB
) -> DataFrame:
    """Check the CSV delivery against the volume target (100 MB by default)."""
    return deliveries.check_volume(
        deliveries.file_sizes_from_text(read_table(spark, data_dir, "csv_files")),
        target_mb,
    )


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the CSV delivery: row and column counts, inferred types and ids that would lose leading zeros."""
    return deliveries.profile_records(
        csv_records(read_repartitioned(spark, data_dir, "csv_files"))
    )


def copied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate CSV files, whose records the marts would double-count."""
    return deliveries.copies(read_table(spark, data_dir, "csv_files"))


def load_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV files and read them into one table of string columns, even if their headers differ."""
    path = new_scratch_path(spark, "raw")
    land_csv_files(read_repartitioned(spark, data_dir, "csv_files"), path)
    file_id = substring_index("file_name", ".", 1).cast("bigint")
    return records_to_notices(
        read_csv_records(spark, path).withColumn("file_id", file_id), keep=["file_id"]
    )


def export_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table as CSV for other tools and read it back."""
    path = new_output_path(spark, "export")
    write_notices_csv(read_repartitioned(spark, data_dir, "notices"), path)
    return read_notices_csv(spark, path)
