"""Monthly ledger that reconciles each shelter's opening and closing animal counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    day,
    explode,
    expr,
    last_day,
    sequence,
    struct,
    unix_date,
    unix_micros,
    when,
)

from pawledger.feed.versions import VERSION_ORDER, versions
from pawledger.functions.dates import MICROS_PER_DAY, utc_month
from pawledger.functions.outcomes import is_closed
from pawledger.operators.ordered import OrderedScan, scan_in_order
from pawledger.operators.ranking import global_aggregate
from pawledger.schema import NOTICE_KEY


def stays(updates: DataFrame) -> DataFrame:
    """Collapse a notice's consecutive open versions at the same shelter into one row per stay.

    A stay runs from `began_at` to `ended_at`, the time of the next state change. `was_closed` is true if that
    change closed the case and false if it transferred the animal. Both end fields are null for an ongoing stay.
    """

    def find_stay_boundaries(df: DataFrame, scan: OrderedScan) -> DataFrame:
        state = struct("is_closed", "careregno")
        state_changes = scan.neighbours(df, state).filter(
            ~col("previous").eqNullSafe(state)
        )
        return scan.neighbours(state_changes, struct("changed_at", "is_closed")).filter(
            ~col("is_closed")
        )

    notice_versions = versions(updates, "careregno", is_closed().alias("is_closed"))
    return scan_in_order(
        notice_versions, [NOTICE_KEY], VERSION_ORDER, find_stay_boundaries
    ).select(
        NOTICE_KEY,
        "careregno",
        col("changed_at").alias("began_at"),
        col("following.changed_at").alias("ended_at"),
        col("following.is_closed").alias("was_closed"),
    )


def monthly_ledger(updates: DataFrame) -> DataFrame:
    """Compute opening and closing balances, arrivals, closures, transfers and care days per shelter and UTC month.

    Ongoing stays are cut off at the feed's latest change. Stays are pre-aggregated by first and last
    month before being exploded into one row per month.
    """
    effective_end = coalesce(
        "ended_at", global_aggregate(versions(updates), F.max("changed_at"))
    )
    cohorts = (
        stays(updates)
        .withColumn("until", effective_end)
        .groupBy(
            "careregno",
            utc_month("began_at").alias("first_month"),
            utc_month("until").alias("last_month"),
        )
        .agg(
            count("*").alias("stays"),
            count_if("was_closed").alias("closed"),
            count_if(~col("was_closed")).alias("moved"),
            F.sum(_micros_into_month("began_at")).alias("before_start"),
            F.sum(_micros_into_month("until")).alias("before_end"),
        )
        .withColumn(
            "month_start",
            explode(sequence("first_month", "last_month", expr("INTERVAL 1 MONTH"))),
        )
    )
    month = col("month_start")
    stay_count = col("stays")
    is_first, is_last = (
        (month == col(name)).cast("int") for name in ("first_month", "last_month")
    )
    full_month_micros = stay_count.cast("decimal(19,0)") * (
        day(last_day(month)) * MICROS_PER_DAY
    )
    care_micros = when(is_last == 1, col("before_end")).otherwise(
        full_month_micros
    ) - is_first * col("before_start")
    return cohorts.groupBy("careregno", "month_start").agg(
        F.sum((1 - is_first) * stay_count).alias("carried_in"),
        F.sum(is_first * stay_count).alias("arrivals"),
        F.sum(is_last * col("closed")).alias("closings"),
        F.sum(is_last * col("moved")).alias("transfers_out"),
        F.sum(stay_count - is_last * (col("closed") + col("moved"))).alias(
            "carried_out"
        ),
        (F.sum(care_micros).cast("double") / MICROS_PER_DAY).alias("care_days"),
    )


def _micros_into_month(timestamp_col: str) -> Column:
    return (
        unix_micros(timestamp_col)
        - unix_date(utc_month(timestamp_col)) * MICROS_PER_DAY
    ).cast("decimal(19,0)")
