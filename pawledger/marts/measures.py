"""Numeric measures for the marts: grouping labels, base aggregates and the rates derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, when

from pawledger.functions.labels import (
    bucketize,
    classify_by_keywords,
    first_matching_label,
)
from pawledger.functions.notice import is_mixed_breed
from pawledger.functions.numbers import rounded_quotient
from pawledger.functions.outcomes import outcome_flags, outcome_label, summed_counts
from pawledger.functions.text import contains_any
from pawledger.operators.joins import join_null_safe
from pawledger.vocabulary import (
    AGE_BANDS,
    LEGAL_ZONES,
    MAIN_OUTCOMES,
    NO_TRAIT,
    OTHER_OUTCOME,
    OUTCOMES,
    TRAIT_KEYWORDS,
    UNKNOWN_AGE,
    Outcome,
)

HEATMAP_REGIONS = 15


def add_group_labels(
    cleaned: DataFrame, separate_unknown_ages: bool = False
) -> DataFrame:
    """Add outcome flags and every label column that a mart groups by. Spark prunes the unused ones.

    Remark keywords match even when negated, and a state that mentions both adoption and euthanasia counts as
    an adoption. Ages imputed during cleaning fall into the three age bands unless `separate_unknown_ages` is set.
    """
    age_group = bucketize("calculated_age", AGE_BANDS)
    if separate_unknown_ages:
        has_valid_birth_year = (col("birthyear") > 0) & (
            col("birthyear") <= col("happenyear")
        )
        age_group = when(has_valid_birth_year, age_group).otherwise(UNKNOWN_AGE)
    return cleaned.select(
        "*",
        *outcome_flags(OUTCOMES),
        first_matching_label({"Mixed": is_mixed_breed()}, "Purebred").alias("is_mixed"),
        age_group.alias("age_group"),
        classify_by_keywords("specialmark", TRAIT_KEYWORDS, NO_TRAIT).alias(
            "detailed_trait"
        ),
        outcome_label(MAIN_OUTCOMES).alias("status_group"),
        bucketize("stay_days", LEGAL_ZONES).alias("legal_period_zone"),
    )


def base_aggregates() -> list[Column]:
    """Return the aggregates over `add_group_labels` output from which all published metrics are derived."""
    return [
        *summed_counts(OUTCOMES),
        F.sum("stay_days").alias("period_days"),
        avg("cleaned_weight").alias("mean_weight"),
    ]


def outcome_rate(outcome: Outcome) -> Column:
    """Return the percentage of a group's cases with the outcome, as a decimal rounded half up to two places."""
    return rounded_quotient(col(outcome.count_column) * 100, "total_cases", 2)


def outcome_ratio(numerator: Outcome, denominator: Outcome) -> Column:
    """Return the ratio of two outcome counts to two decimal places, or null if the denominator count is zero."""
    return rounded_quotient(numerator.count_column, denominator.count_column, 2)


def mean_period() -> Column:
    """Return a group's mean notice period in days, rounded to one decimal place."""
    return rounded_quotient("period_days", "total_cases", 1)


def mean_weight() -> Column:
    """Return the mean of a group's parseable weights, rounded to two decimal places."""
    return F.round("mean_weight", 2)


def in_busiest_regions(groups: DataFrame) -> DataFrame:
    """Filter the groups to the top 15 jurisdictions by case count.

    Ties are broken by ascending name. A null jurisdiction can rank in the top 15 but is excluded from the output.
    """
    totals = groups.groupBy("orgnm").agg(F.sum("total_cases").alias("region_cases"))
    top_regions = (
        totals.orderBy(desc("region_cases"), "orgnm")
        .limit(HEATMAP_REGIONS)
        .select("orgnm")
        .dropna()
    )
    # A null-safe join pushes no not-null filter below `groups`, so both branches reuse one scan and shuffle.
    return join_null_safe(groups, broadcast(top_regions), ["orgnm"])


def is_decided() -> Column:
    """Return a predicate for cases that ended in adoption or euthanasia, suitable for Parquet pushdown."""
    return contains_any("processstate", [outcome.word for outcome in MAIN_OUTCOMES])


def decided(groups: DataFrame) -> DataFrame:
    """Filter the groups to adoption and euthanasia outcomes."""
    return groups.filter(col("status_group") != OTHER_OUTCOME)
