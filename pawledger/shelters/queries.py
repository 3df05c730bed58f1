"""Shelter queries over the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.schema import NOTICE_KEY
from pawledger.shelters import catchments, ledger, matching, occupancy, performance
from pawledger.sources.tables import read_table, read_tables
from pawledger.storage.workspace import new_output_path


def shelter_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the caseload, regions served, notice duration and outcome rates of every shelter."""
    return performance.load(*read_tables(spark, data_dir, "notices", "shelters"))


def adjusted_shelter_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shelter's observed outcomes with those expected for its case mix."""
    return performance.standardised_outcome_ratios(
        read_table(spark, data_dir, "notices")
    )


def shelter_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of animals under notice per shelter, as intervals of constant occupancy."""
    return occupancy.occupancy_intervals(read_table(spark, data_dir, "notices"))


def overcapacity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a shelter's occupancy exceeded its capacity."""
    return occupancy.find_overcapacity_periods(
        *read_tables(spark, data_dir, "notices", "shelters")
    )


def crowding_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates by how crowded the shelter was on the notice's last day."""
    return occupancy.outcomes_by_crowding(
        *read_tables(spark, data_dir, "notices", "shelters")
    )


def shelter_catchments(
    spark: SparkSession, data_dir: str, min_animals: int = catchments.MIN_ANIMALS
) -> DataFrame:
    """Group jurisdictions that are connected by shared shelters."""
    return catchments.group_by_shared_shelters(
        read_table(spark, data_dir, "notices"), min_animals
    )


def match_shelters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every notice with its registered shelter, matched by number or by name, phone and address."""
    paths = new_output_path(spark, "matched-notices"), new_output_path(
        spark, "shelters-to-review"
    )
    matched_notices = matching.write_matched_notices(
        *read_tables(spark, data_dir, "notices", "shelters"), *paths
    )
    return matched_notices.select(
        NOTICE_KEY, *matching.SHELTER_COLUMNS, *matching.MATCH_COLUMNS
    )


def shelter_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each shelter's monthly ledger of carryovers, intakes, closures and transfers."""
    return ledger.monthly_ledger(read_table(spark, data_dir, "notice_updates"))
