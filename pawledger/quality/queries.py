"""Data quality checks run against the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.cleaning.clean import clean
from pawledger.quality import distortions, drift, keys, values
from pawledger.sources.csv_text import parse_csv_notices
from pawledger.sources.tables import read_repartitioned, read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: missing and distinct values, lengths and the most frequent value."""
    return values.profile_columns(read_table(spark, data_dir, "notices"))


def quality_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid values that cleaning drops or replaces, per jurisdiction."""
    return values.count_invalid_by_region(read_table(spark, data_dir, "notices"))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate notices and the columns in which their rows differ."""
    return keys.find_conflicting_keys(read_table(spark, data_dir, "notices"))


def reconcile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the API pages with the raw table to find missing notices and stale states."""
    return keys.reconcile(
        read_table(spark, data_dir, "api_pages"), read_table(spark, data_dir, "notices")
    )


def notice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each office's notice number sequence, which indicate notices that were never collected."""
    return keys.find_serial_gaps(read_table(spark, data_dir, "notices"))


def age_band_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the share of each published age band that comes from ages imputed during cleaning."""
    return distortions.outcomes_by_age_source(read_table(spark, data_dir, "notices"))


def repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how duplicate notices affect each jurisdiction's published case count and adoption rate."""
    return distortions.duplicate_impact_by_region(
        read_table(spark, data_dir, "notices")
    )


def delivery_drift(
    spark: SparkSession, data_dir: str, max_distance: float = drift.MAX_DISTANCE
) -> DataFrame:
    """Check the CSV delivery for distribution drift in the mart dimensions, per year."""
    delivered = parse_csv_notices(read_repartitioned(spark, data_dir, "csv_files"))
    return drift.detect_drift(
        clean(read_table(spark, data_dir, "notices")), clean(delivered), max_distance
    )
