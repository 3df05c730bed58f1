"""Measure how two cleaning rules, imputing ages and retaining duplicates, affect the published metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, lit, when

from pawledger.cleaning.clean import cases, clean
from pawledger.functions.labels import first_matching_label
from pawledger.functions.notice import age_years
from pawledger.functions.numbers import extract_first_integer, percent, percent_of_group
from pawledger.functions.outcomes import outcome_counts, outcome_rates, summed_counts
from pawledger.functions.text import all_non_empty
from pawledger.marts.measures import add_group_labels
from pawledger.schema import NOTICE_KEY
from pawledger.vocabulary import ADOPTION


def outcomes_by_age_source(notices: DataFrame) -> DataFrame:
    """Compute case counts and outcome rates per published age band and `age_source`.

    Only 'stated' ages come from the data. Imputed ages are labelled 'missing', 'unreadable',
    'no_year' (the year found cannot be parsed) or 'unborn' (the birth year is after the year found).
    """
    age_source = first_matching_label(
        {
            "missing": isnull("age"),
            "unreadable": extract_first_integer("age").isNull(),
            "no_year": age_years().isNull(),
            "unborn": age_years() < 0,
        },
        default="stated",
    )
    labelled = add_group_labels(clean(notices.withColumn("age_source", age_source)))
    group_counts = labelled.groupBy("age_group", "age_source").agg(*summed_counts())
    band_share = percent_of_group("total_cases", "age_group").alias("band_share")
    return group_counts.select(
        "age_group", "age_source", "total_cases", band_share, *outcome_rates()
    )


def duplicate_impact_by_region(notices: DataFrame) -> DataFrame:
    """Compute each jurisdiction's case count and adoption rate, both as published and deduplicated.

    A notice counts as adopted if any of its rows in the jurisdiction is. Rows without a key are not deduplicated.
    """
    key_counts = (
        cases(notices).groupBy("orgnm", NOTICE_KEY).agg(*outcome_counts([ADOPTION]))
    )
    distinct_counts = {
        name: F.sum(
            when(all_non_empty(NOTICE_KEY), least(name, lit(1))).otherwise(col(name))
        )
        for name in ("total_cases", "adopted")
    }
    return key_counts.groupBy("orgnm").agg(
        F.sum("total_cases").alias("total_cases"),
        distinct_counts["total_cases"].alias("distinct_cases"),
        percent(F.sum("adopted"), F.sum("total_cases")).alias("adoption_rate"),
        percent(distinct_counts["adopted"], distinct_counts["total_cases"]).alias(
            "distinct_adoption_rate"
        ),
    )
