"""Estimate an animal's weight from its species, breed and age."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, greatest, lit, log, when

from pawledger.functions.notice import weight_kg
from pawledger.models.features import FIRST_SCORED_YEAR, life_stage, unambiguous_notices
from pawledger.operators.joins import join_lookup
from pawledger.operators.ranking import (
    median,
    global_aggregate,
    with_positions_in_slices,
)
from pawledger.schema import NOTICE_KEY
from pawledger.storage.workspace import materialize

_GROUP_KEYS = ("upkindnm", "kindnm", "stage")

# Ordered from coarse to fine; each grouping fits the residuals of the previous ones.
_REFINEMENT_KEYS = (
    ("upkindnm",),
    ("upkindnm", "stage"),
    ("upkindnm", "kindnm"),
    ("upkindnm", "stage"),
    _GROUP_KEYS,
)

# A group with this many observed weights has its correction shrunk by half.
_PRIOR_SAMPLE_SIZE = 1


def estimate_weights(
    notices: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Return each notice's parsed weight, an estimate fitted on earlier years, and the two coalesced as `filled_kg`.

    A large ratio between `known_kg` and `estimated_kg` suggests a data entry error.
    """
    known_kg = when(weight_kg() > 0, weight_kg())
    animals = materialize(
        unambiguous_notices(notices)
        .withColumns({"stage": life_stage(), "known_kg": known_kg})
        .select(NOTICE_KEY, "year", *_GROUP_KEYS, "known_kg"),
        "weighed-animals",
    )
    group_estimates = materialize(
        _estimate_group_weights(animals, first_scored_year), "usual-weights"
    )
    return join_lookup(animals, group_estimates, _GROUP_KEYS).select(
        NOTICE_KEY,
        "known_kg",
        "estimated_kg",
        coalesce("known_kg", "estimated_kg").alias("filled_kg"),
    )


def _estimate_group_weights(animals: DataFrame, first_scored_year: int) -> DataFrame:
    """Estimate a weight for every species, breed and life stage group, including those with no observed weights.

    Estimates start from each group's median log weight, which is robust to grams entered as kilograms. Small
    groups shrink towards their species, age and breed estimates. With no training data, every estimate is 1 kg.
    """
    log_kg = when(col("year") < first_scored_year, log("known_kg"))
    histogram = animals.groupBy(*_GROUP_KEYS, log_kg.alias("log_kg")).agg(
        count(log_kg).alias("weighed")
    )
    group_stats = (
        with_positions_in_slices(histogram, _GROUP_KEYS, "log_kg", "weighed")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("weighed").alias("weighed"),
            coalesce(median("log_kg"), lit(0.0)).alias("typical"),
        )
    )
    sample_size = col("weighed")
    group_median = col("typical")
    estimate = col("estimate")
    baseline = global_aggregate(
        group_stats,
        F.sum(sample_size * group_median) / greatest(F.sum(sample_size), lit(1)),
    )
    group_stats = group_stats.withColumn("estimate", baseline)
    for keys in _REFINEMENT_KEYS:
        window = Window.partitionBy(*keys)
        correction = F.sum(sample_size * (group_median - estimate)).over(window) / (
            F.sum(sample_size).over(window) + _PRIOR_SAMPLE_SIZE
        )
        group_stats = group_stats.withColumn("estimate", estimate + correction)
    return group_stats.select(*_GROUP_KEYS, exp(estimate).alias("estimated_kg"))
