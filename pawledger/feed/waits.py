"""Actual wait times, derived from change feed timestamps because the raw table only has the notice period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lead,
    product,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from pawledger.feed.versions import (
    get_earliest_versions,
    version_order_struct,
    is_valid_version,
    versions,
)
from pawledger.functions.columns import holds
from pawledger.functions.dates import parse_date, utc_date, utc_month
from pawledger.functions.notice import has_valid_period, stay_days
from pawledger.functions.outcomes import is_closed, outcome_label
from pawledger.functions.text import contains_any
from pawledger.operators.ranking import (
    lower_percentile,
    global_aggregate,
    with_positions,
)
from pawledger.schema import NOTICE_KEY
from pawledger.vocabulary import (
    LEGAL_PERIOD_DAYS,
    MAIN_OUTCOMES,
    OVERDUE_DAYS,
    TRAIT_KEYWORDS,
)


def wait_times_by_outcome(updates: DataFrame) -> DataFrame:
    """Summarize the days from notice start to first closure, by species and outcome.

    Percentiles are exact and computed from a histogram of whole days.
    """
    first_closures = get_earliest_versions(
        versions(
            updates.filter(is_closed()),
            "upkindnm",
            outcome_label().alias("outcome"),
            "noticesdt",
            "noticeedt",
        )
    )
    histogram = (
        first_closures.withColumns({"wait": _days_after_start(), "period": stay_days()})
        .filter(has_valid_period() & (col("wait") >= 0))
        .groupBy("upkindnm", "outcome", "wait")
        .agg(count("*").alias("cases"), F.sum("period").alias("period_days"))
    )
    return (
        with_positions(histogram, ["upkindnm", "outcome"], "wait", "cases")
        .groupBy("upkindnm", "outcome")
        .agg(
            F.sum("cases").alias("total_cases"),
            (F.sum(col("wait") * col("cases")) / F.sum("cases")).alias("avg_wait_days"),
            (F.sum("period_days") / F.sum("cases")).alias("avg_notice_days"),
            lower_percentile("wait", 50).alias("median_wait_days"),
            lower_percentile("wait", 90).alias("p90_wait_days"),
        )
    )


def find_early_outcomes(
    updates: DataFrame, legal_days: int = LEGAL_PERIOD_DAYS
) -> DataFrame:
    """Return notices whose first adoption or euthanasia occurred while owners could still claim the animal.

    `has_medical_remark` flags a possible justification.
    """
    outcome_versions = versions(
        updates.filter(
            contains_any("processstate", [outcome.word for outcome in MAIN_OUTCOMES])
        ),
        "orgnm",
        "careregno",
        "noticesdt",
        outcome_label(MAIN_OUTCOMES).alias("status_group"),
        holds(contains_any("specialmark", TRAIT_KEYWORDS["Medical_Issue"])).alias(
            "has_medical_remark"
        ),
    )
    return (
        get_earliest_versions(outcome_versions)
        .select(
            NOTICE_KEY,
            "update_id",
            "orgnm",
            "careregno",
            "status_group",
            utc_date("changed_at").alias("decided_on"),
            _days_after_start().alias("days_after_start"),
            "has_medical_remark",
        )
        .filter(col("days_after_start") <= legal_days)
    )


def monthly_backlog(updates: DataFrame) -> DataFrame:
    """Count notices open at 00:00 UTC on the first of each month, by jurisdiction and case age.

    Versions are deduplicated to one per notice and month, and identical open intervals are aggregated
    before being exploded by month, so a frequently updated notice cannot cause data skew.
    """
    first_report_month = add_months(
        utc_month(timestamp_micros(unix_micros("changed_at") - 1)), 1
    )
    monthly_versions = (
        updates.filter(is_valid_version())
        .groupBy(NOTICE_KEY, first_report_month.alias("first_month"))
        .agg(
            F.max(version_order_struct("orgnm", is_closed().alias("is_closed"))).alias(
                "standing"
            ),
            F.min("changed_at").alias("earliest"),
        )
    )
    notice_window = Window.partitionBy(NOTICE_KEY).orderBy("first_month")
    last_report_month = add_months(lead("first_month").over(notice_window), -1)
    open_intervals = (
        monthly_versions.withColumns(
            {
                "opened_on": utc_date(F.min("earliest").over(notice_window)),
                "last_month": last_report_month,
            }
        )
        .filter(~col("standing.is_closed"))
        .groupBy(
            col("standing.orgnm").alias("orgnm"),
            "opened_on",
            "first_month",
            "last_month",
        )
        .count()
        .withColumn(
            "last_month", coalesce("last_month", utc_month(_latest_change(updates)))
        )
        .filter(col("first_month") <= col("last_month"))
    )
    days_open = datediff("as_of", "opened_on")

    def count_cases_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        open_intervals.withColumn(
            "as_of",
            explode(sequence("first_month", "last_month", expr("interval 1 month"))),
        )
        .groupBy("as_of", "orgnm")
        .agg(
            F.sum("count").alias("open_cases"),
            count_cases_if(days_open <= LEGAL_PERIOD_DAYS).alias("up_to_10_days"),
            count_cases_if(
                days_open.between(LEGAL_PERIOD_DAYS + 1, OVERDUE_DAYS)
            ).alias("from_11_to_20_days"),
            count_cases_if(days_open > OVERDUE_DAYS).alias("over_20_days"),
        )
    )


def cumulative_incidence(updates: DataFrame) -> DataFrame:
    """Estimate the probability of remaining open and the cumulative incidence of adoption and euthanasia.

    Uses the Aalen-Johansen estimator per species and day in care. Outcomes are competing risks, and
    notices that never close are right-censored at the feed's latest change.
    """
    lifecycles = (
        updates.filter(is_valid_version())
        .groupBy(NOTICE_KEY)
        .agg(
            F.min(version_order_struct("upkindnm")).alias("opening"),
            F.min(
                when(
                    is_closed(), version_order_struct(outcome_label().alias("outcome"))
                )
            ).alias("closing"),
        )
        .withColumn("ended_at", coalesce("closing.changed_at", _latest_change(updates)))
    )
    day_no = datediff(utc_date("ended_at"), utc_date("opening.changed_at"))
    daily_counts = lifecycles.groupBy(
        col("opening.upkindnm").alias("upkindnm"), day_no.alias("day_no")
    ).agg(
        count("*").alias("leaving"),
        count("closing").alias("closings"),
        *(
            count_if(col("closing.outcome") == outcome.label).alias(
                outcome.count_column
            )
            for outcome in MAIN_OUTCOMES
        ),
    )
    species_window = Window.partitionBy("upkindnm")
    cumulative_window = species_window.orderBy("day_no")
    at_risk = col("at_risk")
    survival_curve = (
        daily_counts.withColumn(
            "at_risk", F.sum("leaving").over(species_window.orderBy(desc("day_no")))
        )
        .filter(col("closings") > 0)
        .withColumn(
            "still_open", product(1 - col("closings") / at_risk).over(cumulative_window)
        )
        .withColumn(
            "open_before", lag("still_open", default=1.0).over(cumulative_window)
        )
    )
    incidences = [
        F.sum(col("open_before") * col(name) / at_risk)
        .over(cumulative_window)
        .alias(f"{name}_by")
        for name in (outcome.count_column for outcome in MAIN_OUTCOMES)
    ]
    return survival_curve.select(
        "upkindnm", "day_no", "at_risk", "closings", "still_open", *incidences
    )


def _days_after_start() -> Column:
    return datediff(utc_date("changed_at"), parse_date("noticesdt"))


def _latest_change(updates: DataFrame) -> Column:
    return global_aggregate(versions(updates), F.max("changed_at"))
