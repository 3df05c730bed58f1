"""Migrate notices from the legacy 22-column schema to the current schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
)

from pawledger.functions.columns import any_of
from pawledger.functions.text import empty_to_null
from pawledger.schema import NOTICE_COLUMNS, require_columns

NEWER_COLUMNS = ("happenyear", "careregno", "upkindnm")

# The legacy schema stores the species as a bracketed prefix on the breed.
_SPECIES_PREFIX = r"\A\[([^\]]+)\] *"


def backfilled_columns() -> dict[str, Column]:
    """Return column expressions for year, species and breed in the current schema."""
    return {
        "happenyear": coalesce(
            "happenyear", regexp_substr("happendt", lit(r"\A[0-9]{4}"))
        ),
        "upkindnm": coalesce(
            "upkindnm", empty_to_null(regexp_extract("kindnm", _SPECIES_PREFIX, 1))
        ),
        "kindnm": regexp_replace("kindnm", _SPECIES_PREFIX, ""),
    }


def backfill(notices: DataFrame) -> DataFrame:
    """Backfill a missing year from the date found and a missing species from the breed prefix.

    The prefix is always stripped from the breed, and `was_changed` flags rows that differ
    from the input. The three newer columns are optional in the input.
    """
    existing_columns = {name.lower() for name in notices.columns}
    aligned = notices.withColumns(
        {
            name: lit(None).cast("string")
            for name in NEWER_COLUMNS
            if name not in existing_columns
        }
    )
    require_columns(aligned, NOTICE_COLUMNS, "the backfill")
    derived_columns = backfilled_columns()
    return aligned.select(
        *(derived_columns.get(name, col(name)).alias(name) for name in NOTICE_COLUMNS),
        any_of(
            ~value.eqNullSafe(col(name)) for name, value in derived_columns.items()
        ).alias("was_changed"),
    )
