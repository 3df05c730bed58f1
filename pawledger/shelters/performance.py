"""Shelter caseload and outcome metrics, both observed and adjusted for case mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, lit, try_divide

from pawledger.cleaning.clean import cases
from pawledger.functions.notice import age_group, stay_days
from pawledger.functions.outcomes import outcome_counts, outcome_rates, summed_counts
from pawledger.operators.joins import join_lookup
from pawledger.operators.ranking import median, with_positions
from pawledger.storage.workspace import materialize

_STRATUM_KEYS = ("upkindnm", "kindnm", "age_group")


def load(notices: DataFrame, shelters: DataFrame) -> DataFrame:
    """Compute the caseload, regions served, notice duration and outcome rates of every shelter.

    Includes inactive and unregistered shelters. The median is exact, computed from a histogram of durations.
    """
    histogram = (
        cases(notices)
        .groupBy("careregno", "orgnm", stay_days().alias("days"))
        .agg(*outcome_counts())
    )
    shelter_metrics = (
        with_positions(histogram, ["careregno"], "days", "total_cases")
        .groupBy("careregno")
        .agg(
            *summed_counts(),
            count_distinct("orgnm").alias("regions_served"),
            (F.sum(col("days") * col("total_cases")) / F.sum("total_cases")).alias(
                "avg_stay_days"
            ),
            median("days").alias("median_stay_days"),
        )
    )
    registry = shelters.select(
        "careregno", lit(True).alias("is_registered"), "carenm", "capacity"
    )
    return (
        registry.join(shelter_metrics, "careregno", "full")
        .fillna({"is_registered": False, "total_cases": 0, "regions_served": 0})
        .select(
            *registry.columns,
            "total_cases",
            "regions_served",
            "avg_stay_days",
            "median_stay_days",
            *outcome_rates(),
        )
    )


def standardised_outcome_ratios(notices: DataFrame) -> DataFrame:
    """Compute each shelter's observed-to-expected ratios for adoption and euthanasia.

    Uses indirect standardisation by species, breed and age group: a ratio above 1 means the outcome is
    more frequent than across all shelters for the same case mix.
    """
    stratum_counts = (
        cases(notices)
        .withColumn("age_group", age_group())
        .groupBy("careregno", *_STRATUM_KEYS)
        .agg(*outcome_counts())
    )
    stratum_counts = materialize(stratum_counts, "shelter-strata")
    baseline_rates = stratum_counts.groupBy(*_STRATUM_KEYS).agg(
        (F.sum("adopted") / F.sum("total_cases")).alias("adoption_share"),
        (F.sum("euthanised") / F.sum("total_cases")).alias("euthanasia_share"),
    )
    return (
        join_lookup(
            stratum_counts.filter(isnotnull("careregno")), baseline_rates, _STRATUM_KEYS
        )
        .groupBy("careregno")
        .agg(
            *summed_counts(),
            F.sum(col("total_cases") * col("adoption_share")).alias("expected_adopted"),
            F.sum(col("total_cases") * col("euthanasia_share")).alias(
                "expected_euthanised"
            ),
        )
        .withColumn("adoption_ratio", try_divide("adopted", "expected_adopted"))
        .withColumn("euthanasia_ratio", try_divide("euthanised", "expected_euthanised"))
    )
