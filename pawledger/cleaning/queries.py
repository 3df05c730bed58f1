"""Cleaning jobs that read tables from a data directory and write to the output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.cleaning.backfill import backfill
from pawledger.cleaning.clean import clean
from pawledger.cleaning.quarantine import quarantine
from pawledger.cleaning.yearly import (
    overwrite_year_partition,
    write_partitioned_by_year,
)
from pawledger.sources.csv_folder import land_csv_files, read_csv_folder
from pawledger.sources.csv_text import parse_csv_notices
from pawledger.sources.tables import read_repartitioned, read_table
from pawledger.storage.outputs import overwrite_parquet
from pawledger.storage.workspace import new_scratch_path, new_output_path, scratch_scope


def clean_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed, cleaned table used by all marts."""
    return overwrite_parquet(
        clean(read_repartitioned(spark, data_dir, "notices")),
        new_output_path(spark, "cleaned"),
    )


def preprocess_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw CSV files, read and clean them, and write the typed table."""
    cleaned_path = new_output_path(spark, "cleaned")
    with scratch_scope():
        raw_path = new_scratch_path(spark, "raw")
        land_csv_files(read_repartitioned(spark, data_dir, "csv_files"), raw_path)
        return overwrite_parquet(clean(read_csv_folder(spark, raw_path)), cleaned_path)


def backfill_old_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill year and species for notices in the legacy 22-column schema."""
    return backfill(read_table(spark, data_dir, "notices"))


def quarantine_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that fail validation, each with its rejection reason."""
    notices = read_repartitioned(spark, data_dir, "notices")
    return quarantine(
        notices,
        new_output_path(spark, "accepted"),
        new_output_path(spark, "quarantine"),
    )


def rebuild_one_year(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Overwrite one year partition of the cleaned table from CSV, and return row counts before and after."""
    path = new_output_path(spark, "cleaned-by-year")
    write_partitioned_by_year(
        clean(read_repartitioned(spark, data_dir, "notices")), path
    )
    return overwrite_year_partition(
        clean(parse_csv_notices(read_repartitioned(spark, data_dir, "csv_files"))),
        path,
        year,
    )
