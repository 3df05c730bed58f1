"""Outcome rates by the keywords and terms in remarks."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    struct,
    try_divide,
    when,
)

from pawledger.cleaning.clean import cases
from pawledger.functions.labels import classify_by_keywords
from pawledger.functions.numbers import percent_of_group
from pawledger.functions.outcomes import outcome_counts, outcome_rates, summed_counts
from pawledger.functions.text import extract_terms
from pawledger.remarks.clauses import affirmed
from pawledger.vocabulary import NO_TRAIT, TRAIT_KEYWORDS

MIN_TERM_CASES = 20

_KEYWORDS = sorted(chain.from_iterable(TRAIT_KEYWORDS.values()))


def outcomes_by_keyword_pair(notices: DataFrame) -> DataFrame:
    """Compute outcome rates for each trait keyword and each co-occurring keyword pair.

    A keyword paired with itself represents all cases that contain it. Cases are pre-aggregated by
    keyword set, so pairs are generated from at most 4,096 rows regardless of input size.
    """
    matched_keywords = array(
        *(when(col("specialmark").contains(keyword), keyword) for keyword in _KEYWORDS)
    )
    return (
        cases(notices)
        .groupBy(matched_keywords.alias("keywords"))
        .agg(*outcome_counts())
        .withColumn("keyword_a", explode("keywords"))
        .withColumn("keyword_b", explode("keywords"))
        .filter(col("keyword_a") <= col("keyword_b"))
        .groupBy("keyword_a", "keyword_b")
        .agg(*summed_counts())
        .select("keyword_a", "keyword_b", "total_cases", *outcome_rates())
    )


def outcomes_by_negated_trait(notices: DataFrame) -> DataFrame:
    """Compute case counts and outcome rates by published trait and by trait after excluding negated keywords.

    The trait mart misclassifies "no biting" as a behaviour problem. A keyword is negated if its clause is negated.
    """
    trait_counts = (
        cases(notices)
        .withColumn("affirmed", affirmed("specialmark"))
        .groupBy(
            classify_by_keywords("specialmark", TRAIT_KEYWORDS, NO_TRAIT).alias(
                "published_trait"
            ),
            classify_by_keywords("affirmed", TRAIT_KEYWORDS, NO_TRAIT).alias(
                "affirmed_trait"
            ),
        )
        .agg(*outcome_counts())
    )
    share = percent_of_group("total_cases", "published_trait").alias("trait_share")
    return trait_counts.select(
        "published_trait", "affirmed_trait", "total_cases", share, *outcome_rates()
    )


def compute_term_lift(notices: DataFrame, min_cases: int = MIN_TERM_CASES) -> DataFrame:
    """Compute outcome rates and their lift over the overall rates for each term in at least `min_cases` remarks."""
    overall_rates = (
        cases(notices).agg(*outcome_counts()).select(struct(*outcome_rates())).scalar()
    )
    return (
        cases(notices)
        .withColumn("term", explode(array_distinct(extract_terms("specialmark"))))
        .groupBy("term")
        .agg(*outcome_counts())
        .filter(col("total_cases") >= min_cases)
        .select(
            "term", "total_cases", *outcome_rates(), overall_rates.alias("everyone")
        )
        .withColumn(
            "adoption_lift", try_divide("adoption_rate", "everyone.adoption_rate")
        )
        .withColumn(
            "euthanasia_lift", try_divide("euthanasia_rate", "everyone.euthanasia_rate")
        )
        .drop("everyone")
    )
