"""Regional and seasonal queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.regions import areas, distinct_counts, seasons
from pawledger.sources.tables import read_table, read_tables
from pawledger.storage.outputs import overwrite_parquet
from pawledger.storage.workspace import new_output_path


def top_regions(
    spark: SparkSession, data_dir: str, k: int = areas.TOP_REGIONS
) -> DataFrame:
    """Rank the top `k` jurisdictions by case count (15 by default)."""
    return areas.top_regions_by_cases(read_table(spark, data_dir, "notices"), k)


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outcome rates at the jurisdiction, province and national levels."""
    return areas.rollup_outcomes(
        *read_tables(spark, data_dir, "notices", "jurisdictions")
    )


def province_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cases by responsible province and shelter province."""
    return areas.flows_between_provinces(read_table(spark, data_dir, "notices"))


def province_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare provinces by intake per capita and adoption rate."""
    return areas.province_rates_per_capita(
        *read_tables(spark, data_dir, "notices", "jurisdictions")
    )


def percapita_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate intake per capita with adoption rate, across provinces and across jurisdictions."""
    return areas.intake_adoption_correlation(
        *read_tables(spark, data_dir, "notices", "jurisdictions")
    )


def holiday_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean daily intake during vacations and festivals with non-holiday days."""
    return seasons.holiday_effect(
        *read_tables(spark, data_dir, "notices", "holiday_periods")
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each jurisdiction's monthly intake with earlier months."""
    return seasons.compute_monthly_trend(read_table(spark, data_dir, "notices"))


def intake_spikes(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = seasons.BASELINE_DAYS,
    min_cases: int = seasons.MIN_SPIKE_CASES,
    deviations: float = seasons.SPIKE_DEVIATIONS,
) -> DataFrame:
    """Flag days on which a jurisdiction's intake was far above its rolling baseline."""
    notices, holidays = read_tables(spark, data_dir, "notices", "holiday_periods")
    return seasons.detect_spikes(
        notices, holidays, baseline_days, min_cases, deviations
    )


def approx_distinct_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mergeable HLL sketches and use them to estimate distinct animals and places."""
    sketches = distinct_counts.build_hll_sketches(
        read_table(spark, data_dir, "notices")
    )
    return distinct_counts.estimate(
        overwrite_parquet(sketches, new_output_path(spark, "distinct-summaries"))
    )
