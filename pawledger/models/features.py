"""Deduplicate notices for modelling and build the features available at intake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    first,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    when,
    xxhash64,
    year,
)

from pawledger.cleaning.backfill import backfilled_columns
from pawledger.functions.dates import is_valid_date
from pawledger.functions.notice import (
    age_group,
    age_years,
    found_on,
    is_mixed_breed,
    weight_kg,
)
from pawledger.functions.text import bigrams, extract_terms
from pawledger.schema import NOTICE_COLUMNS, NOTICE_KEY

FIRST_SCORED_YEAR = 2025

# Ages are recorded as a birth year; this marker means "under 60 days old".
NEWBORN_MARKER = "60일미만"

_AGE_CAP_YEARS = 12


def unambiguous_notices(notices: DataFrame) -> DataFrame:
    """Deduplicate and backfill notices and add `year`, dropping keys with conflicting rows or an invalid found date.

    Rows are compared by a 64-bit fingerprint, so columns that a model doesn't use are not shuffled.
    """
    fingerprint = xxhash64(*NOTICE_COLUMNS, *(isnull(name) for name in NOTICE_COLUMNS))
    return (
        notices.filter(isnotnull(NOTICE_KEY))
        .withColumn("fingerprint", fingerprint)
        .groupBy(NOTICE_KEY)
        .agg(
            (F.min("fingerprint") == F.max("fingerprint")).alias("all_alike"),
            *(first(name).alias(name) for name in NOTICE_COLUMNS if name != NOTICE_KEY),
        )
        .filter(col("all_alike") & is_valid_date("happendt"))
        .withColumns({**backfilled_columns(), "year": year(found_on())})
        .drop("all_alike")
    )


def life_stage() -> Column:
    """Return the capped age in whole years as a string, "newborn" for newborns, or null if unparseable."""
    capped_age = when(age_years() >= 0, least(age_years(), lit(_AGE_CAP_YEARS))).cast(
        "string"
    )
    return when(col("age").contains(NEWBORN_MARKER), "newborn").otherwise(capped_age)


def intake_tokens(**extra_features: Column) -> Column:
    """Return a token array of the intake features, each as `name=value`, and the terms in the remark.

    Bigrams are included to distinguish "no injury" from "injury". The state and the notice end date
    are excluded to avoid leakage, since they are not final at intake.
    """
    features = {
        "species": "upkindnm",
        "breed": "kindnm",
        "stage": life_stage(),
        "kind": concat_ws("/", "upkindnm", is_mixed_breed(), age_group()),
        "size": concat_ws("/", "upkindnm", floor(log2(weight_kg()))),
        "sex": "sexcd",
        "neutered": "neuteryn",
        "colour": "colornm",
        "region": "orgnm",
        "shelter": "careregno",
        **extra_features,
    }
    terms = extract_terms("specialmark")
    feature_tokens = array(
        *(concat_ws("", lit(f"{name}="), feature) for name, feature in features.items())
    )
    return concat(feature_tokens, terms, bigrams(terms))
