"""Mart queries over the notices in a data directory. Each mart is written to the output directory and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.cleaning.clean import clean
from pawledger.marts import definitions, publishing
from pawledger.sources.tables import read_repartitioned, read_table
from pawledger.storage.workspace import new_output_path


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of case counts and adoption, euthanasia and return rates per jurisdiction."""
    return _build_and_store_mart(definitions.REGION_STATS, spark, data_dir)


def region_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of cases per calendar month in the top 15 jurisdictions by case count."""
    return _build_and_store_mart(definitions.REGION_HEATMAP, spark, data_dir)


def kind_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of weight, notice duration and outcomes by species, mixed or pure breed, and age band."""
    return _build_and_store_mart(definitions.KIND_STATS, spark, data_dir)


def keyword_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of notice duration and outcomes by the trait inferred from remark keywords."""
    return _build_and_store_mart(definitions.KEYWORD_STATS, spark, data_dir)


def timeline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of adoption and euthanasia counts by notice duration."""
    return _build_and_store_mart(definitions.TIMELINE_STATS, spark, data_dir)


def legal_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of outcomes within, shortly after and long after the ten-day legal period."""
    return _build_and_store_mart(definitions.LEGAL_ZONE_STATS, spark, data_dir)


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six marts as external tables in the current database, and profile their columns."""
    cleaned = clean(read_repartitioned(spark, data_dir, "notices"))
    return publishing.describe_tables(
        publishing.publish(cleaned, new_output_path(spark, "marts"))
    )


def _build_and_store_mart(
    mart: definitions.Mart, spark: SparkSession, data_dir: str
) -> DataFrame:
    notices = read_table(spark, data_dir, "notices")
    # Filter before cleaning: once nulls are filled, the predicate can no longer be pushed down to the scan.
    filtered = notices.filter(mart.needs()) if mart.needs else notices
    return mart.store(clean(filtered), new_output_path(spark, mart.name))
