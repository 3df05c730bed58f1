"""Queries on the places where animals are found, run against the notices in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.places import hot_spots
from pawledger.places.spellings import resolve_report_places, canonicalise_places
from pawledger.sources.tables import read_table, read_tables


def place_topk(
    spark: SparkSession, data_dir: str, k: int = hot_spots.TOP_PLACES
) -> DataFrame:
    """List the ten places in each jurisdiction where animals are found most often."""
    return hot_spots.top_places(read_table(spark, data_dir, "notices"), k)


def approx_frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nationwide abandonment hot spots using approximate counts over high-cardinality places."""
    return hot_spots.frequent_places(read_table(spark, data_dir, "notices"))


def canonical_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants to a canonical place so that hot spots can be mapped."""
    return canonicalise_places(read_table(spark, data_dir, "notices"))


def located_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each resident report to a canonical place and count the notices for that place."""
    return resolve_report_places(
        *read_tables(spark, data_dir, "found_reports", "notices")
    )
