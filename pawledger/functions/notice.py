"""Fields derived from the string columns of a raw notice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, when

from pawledger.functions.columns import holds
from pawledger.functions.dates import parse_date_unchecked, is_valid_date
from pawledger.functions.labels import bucketize
from pawledger.functions.numbers import extract_first_decimal, extract_first_integer
from pawledger.vocabulary import AGE_BANDS, MIXED_BREED, UNKNOWN_AGE


def has_valid_period() -> Column:
    """Check that the notice's start and end dates are valid and in order. A row that passes is called a case."""
    return (
        is_valid_date("noticesdt")
        & is_valid_date("noticeedt")
        & (col("noticeedt") >= col("noticesdt"))
    )


def stay_days() -> Column:
    """Return a case's notice period in days. This is not the animal's actual length of stay."""
    return datediff(
        parse_date_unchecked("noticeedt"), parse_date_unchecked("noticesdt")
    )


def found_on() -> Column:
    """Return the date the animal was found. Assumes `happendt` has passed `is_valid_date`."""
    return parse_date_unchecked("happendt")


def age_years() -> Column:
    """Return the year found minus the birth year, or null if either is unparseable. Typos can make it negative."""
    return col("happenyear").try_cast("int").cast("bigint") - extract_first_integer(
        "age"
    )


def age_group() -> Column:
    """Return the age bucket, or 'Unknown' for missing, unparseable and negative ages."""
    return when(age_years() >= 0, bucketize(age_years(), AGE_BANDS)).otherwise(
        UNKNOWN_AGE
    )


def weight_kg() -> Column:
    """Extract the number in `weight`, assumed to be in kilograms, or null if it is unparseable."""
    return extract_first_decimal("weight")


def is_mixed_breed() -> Column:
    """Check whether the breed name indicates a mixed breed; false for a null breed."""
    return holds(col("kindnm").contains(MIXED_BREED))
