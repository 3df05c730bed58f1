"""Animal and outcome queries over the notices table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.animals import attributes, related, weights
from pawledger.sources.tables import read_table


def breed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute notice duration and outcomes per species, breed and age group, with unknown ages grouped separately."""
    return attributes.stats_by_breed(read_table(spark, data_dir, "notices"))


def rate_by_sex_neuter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates by sex, by neuter status, by both and overall."""
    return attributes.outcome_rates_by_sex_and_neuter_status(
        read_table(spark, data_dir, "notices")
    )


def factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect size of each animal attribute on adoption and notice duration."""
    return attributes.effect_sizes(read_table(spark, data_dir, "notices"))


def outcome_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine high-lift association rules from attribute combinations to outcomes."""
    return attributes.association_rules(read_table(spark, data_dir, "notices"))


def weight_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outcome rates by weight decile within each species."""
    return weights.outcomes_by_decile(read_table(spark, data_dir, "notices"))


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weight quantiles for each breed."""
    return weights.usual_weights(read_table(spark, data_dir, "notices"))


def weight_outliers(
    spark: SparkSession,
    data_dir: str,
    factor: float = weights.OUTLIER_FACTOR,
    min_peers: int = weights.MIN_PEERS,
) -> DataFrame:
    """Find weight outliers that distort the published means, and suggest corrections where possible."""
    return weights.find_weight_outliers(
        read_table(spark, data_dir, "notices"), factor, min_peers
    )


def litter_groups(
    spark: SparkSession, data_dir: str, min_animals: int = related.MIN_LITTER_ANIMALS
) -> DataFrame:
    """Find litters and mass abandonments: similar animals found at the same location on the same day."""
    return related.find_litters(read_table(spark, data_dir, "notices"), min_animals)


def repeat_intakes(
    spark: SparkSession, data_dir: str, max_gap_days: int = related.MAX_GAP_DAYS
) -> DataFrame:
    """Link each notice to the most recent prior notice that appears to describe the same animal."""
    return related.earlier_sightings(
        read_table(spark, data_dir, "notices"), max_gap_days
    )


def linked_notice_clusters(
    spark: SparkSession, data_dir: str, max_sharers: int = related.MAX_NOTICES_PER_VALUE
) -> DataFrame:
    """Cluster notices that are transitively linked by shared notice numbers or photos."""
    return related.cluster_linked_notices(
        read_table(spark, data_dir, "notices"), max_sharers
    )
