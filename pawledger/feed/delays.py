"""Arrival latency metrics for the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, unix_micros

from pawledger.feed.versions import VERSION_ORDER, is_valid_version
from pawledger.functions.dates import MICROS_PER_DAY, utc_month
from pawledger.operators.ranking import lower_percentile, with_positions

_MICROS_PER_HOUR = MICROS_PER_DAY // 24


def monthly_delays(updates: DataFrame) -> DataFrame:
    """Aggregate version counts, redeliveries and arrival delays by the UTC month of `changed_at`.

    Delays are rounded down to whole hours, and their percentiles are exact. `after_month_end` counts
    the late-arriving versions that a month-end report would have missed.
    """
    message_counts = (
        updates.filter(is_valid_version())
        .groupBy(*VERSION_ORDER, "received_at")
        .count()
    )
    delay_hours = floor(
        (unix_micros("received_at") - unix_micros("changed_at")) / _MICROS_PER_HOUR
    )
    histogram = message_counts.groupBy(
        utc_month("changed_at").alias("month_start"), delay_hours.alias("hours")
    ).agg(
        count("*").alias("versions"),
        F.sum(col("count") - 1).alias("redeliveries"),
        count_if(utc_month("received_at") > utc_month("changed_at")).alias(
            "after_month_end"
        ),
    )
    return (
        with_positions(histogram, ["month_start"], "hours", "versions")
        .groupBy("month_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("versions", "redeliveries", "after_month_end")
            ),
            lower_percentile("hours", 50).alias("median_delay_hours"),
            lower_percentile("hours", 99).alias("p99_delay_hours"),
            F.max("hours").alias("max_delay_hours"),
        )
    )
