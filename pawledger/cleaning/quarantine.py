"""Quarantine invalid rows with a rejection reason so that they can be corrected."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from pawledger.cleaning.clean import cases
from pawledger.functions.dates import is_valid_date
from pawledger.functions.labels import first_matching_label
from pawledger.functions.text import empty_to_null
from pawledger.session import run_concurrently
from pawledger.storage.outputs import overwrite_parquet

log = logging.getLogger(__name__)


def rejection_reason() -> Column:
    """Return the label of the first failed validation check, or null for a valid row."""
    return first_matching_label(
        {
            "start_missing": empty_to_null("noticesdt").isNull(),
            "start_invalid": ~is_valid_date("noticesdt"),
            "end_missing": empty_to_null("noticeedt").isNull(),
            "end_invalid": ~is_valid_date("noticeedt"),
            "end_before_start": col("noticeedt") < col("noticesdt"),
        }
    )


def get_rejected_rows(notices: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their original values and a `reason` column."""
    return notices.withColumn("reason", rejection_reason()).filter(isnotnull("reason"))


def quarantine(notices: DataFrame, accepted_path: str, rejected_path: str) -> DataFrame:
    """Write accepted and rejected rows separately, reconcile row counts, and return the rejected rows."""
    spark = notices.sparkSession
    accepted, rejected = run_concurrently(
        spark,
        lambda: overwrite_parquet(cases(notices), accepted_path),
        lambda: overwrite_parquet(get_rejected_rows(notices), rejected_path),
    )
    input_count, accepted_count, rejected_count = run_concurrently(
        spark, notices.count, accepted.count, rejected.count
    )
    if accepted_count + rejected_count != input_count:
        raise RuntimeError(
            f"{accepted_count} accepted and {rejected_count} rejected rows don't add up to {input_count}"
        )
    log.info("accepted %d rows and quarantined %d", accepted_count, rejected_count)
    return rejected
