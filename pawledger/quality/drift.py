"""Detect distribution drift in the mart dimensions between stored data and a new delivery."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from pawledger.marts.measures import add_group_labels
from pawledger.operators.joins import join_null_safe
from pawledger.storage.workspace import materialize

DIMENSIONS = (
    "orgnm",
    "happenmonth",
    "upkindnm",
    "processstate",
    "is_mixed",
    "age_group",
    "detailed_trait",
    "legal_period_zone",
)
MAX_DISTANCE = 0.1

_CHECK_KEYS = ("happenyear", "dimension")


def detect_drift(
    stored: DataFrame, delivered: DataFrame, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Compare the distributions of two cleaned tables per year and dimension using total variation distance.

    `passed` is true if both sides have rows and the distance is at most `max_distance`. The comparison
    uses exact integer arithmetic, so a distance equal to the threshold passes.
    """
    stored_dims, delivered_dims = (
        add_group_labels(df).select(
            "happenyear", *DIMENSIONS, lit(is_stored).alias("is_stored")
        )
        for df, is_stored in ((stored, True), (delivered, False))
    )
    counts = materialize(
        stored_dims.unionByName(delivered_dims)
        .unpivot(["happenyear", "is_stored"], list(DIMENSIONS), "dimension", "value")
        .groupBy(*_CHECK_KEYS, "value")
        .agg(
            count_if("is_stored").alias("stored"),
            count_if(~col("is_stored")).alias("delivered"),
        ),
        "value-counts",
    )
    totals = counts.groupBy(*_CHECK_KEYS).agg(
        *(F.sum(side).alias(f"{side}_rows") for side in ("stored", "delivered"))
    )
    stored_rows, delivered_rows = (
        col(name).cast("decimal(18,0)") for name in ("stored_rows", "delivered_rows")
    )
    numerator = col("gap")
    denominator = 2 * stored_rows * delivered_rows
    threshold = Fraction(str(max_distance))
    return (
        join_null_safe(counts, materialize(totals, "value-totals"), _CHECK_KEYS)
        .groupBy(*_CHECK_KEYS, "stored_rows", "delivered_rows")
        .agg(
            count_if(col("stored") == 0).alias("new_values"),
            count_if(col("delivered") == 0).alias("lost_values"),
            F.sum(
                F.abs(col("stored") * delivered_rows - col("delivered") * stored_rows)
            ).alias("gap"),
        )
        .withColumn(
            "distance", try_divide(numerator.cast("double"), denominator.cast("double"))
        )
        .withColumn(
            "passed",
            (denominator > 0)
            & (numerator * threshold.denominator <= denominator * threshold.numerator),
        )
        .drop("gap")
    )
