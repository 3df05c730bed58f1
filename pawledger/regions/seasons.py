"""Intake over time: holidays, monthly trends and spikes.

Cases are pre-aggregated by day or month, so windows and calendar joins process one row per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    month,
    sqrt,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from pawledger.cleaning.clean import cases
from pawledger.functions.dates import date_range, is_valid_date
from pawledger.functions.notice import found_on
from pawledger.functions.numbers import percent

BASELINE_DAYS = 28
MIN_SPIKE_CASES = 5
SPIKE_DEVIATIONS = 3.0


def count_daily_cases(notices: DataFrame, *keys: str) -> DataFrame:
    """Count the rows with a valid found date, grouped by `found_on` and the given keys."""
    counts = (
        notices.filter(is_valid_date("happendt"))
        .groupBy(*keys, "happendt")
        .agg(F.count("*").alias("total_cases"))
    )
    return counts.select(*keys, found_on().alias("found_on"), "total_cases")


def explode_holidays(holidays: DataFrame) -> DataFrame:
    """Explode each holiday period into one row per `found_on` date, so range joins become equi-joins."""
    return holidays.withColumn(
        "found_on", explode(date_range("start_date", "end_date"))
    )


def holiday_effect(notices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare mean daily cases in each holiday period with the non-holiday days of its start year."""
    daily_counts = count_daily_cases(cases(notices))
    holiday_dates = explode_holidays(holidays).withColumn(
        "new_year", trunc("start_date", "year")
    )
    year_end = date_sub(add_months("new_year", 12), 1)
    non_holiday_dates = (
        holiday_dates.select("new_year")
        .distinct()
        .withColumn("found_on", explode(date_range("new_year", year_end)))
        .join(holiday_dates.select("found_on"), "found_on", "left_anti")
    )
    # Treat each year's non-holiday dates as an extra period with a null ID.
    period_means = (
        holiday_dates.unionByName(non_holiday_dates, allowMissingColumns=True)
        .join(daily_counts, "found_on", "left")
        .fillna(0, ["total_cases"])
        .groupBy("new_year", "period_id", "period_name")
        .agg(
            F.count("*").cast("int").alias("period_days"),
            F.sum("total_cases").alias("total_cases"),
        )
        .withColumn("inside_mean", col("total_cases") / col("period_days"))
    )
    non_holiday_mean = F.max(when(isnull("period_id"), col("inside_mean"))).over(
        Window.partitionBy("new_year")
    )
    return (
        period_means.withColumn("outside_mean", non_holiday_mean)
        .withColumn("surge_ratio", try_divide("inside_mean", "outside_mean"))
        .filter(isnotnull("period_id"))
        .drop("new_year")
    )


def compute_monthly_trend(notices: DataFrame) -> DataFrame:
    """Return monthly cases per jurisdiction with previous-month, year-over-year and trailing 12-month metrics."""
    monthly_counts = (
        cases(notices)
        .filter(is_valid_date("happendt"))
        .groupBy("orgnm", trunc(found_on(), "month").alias("month_start"))
        .agg(F.count("*").alias("total_cases"))
    )
    month_window = Window.partitionBy("orgnm").orderBy(
        year("month_start") * 12 + month("month_start")
    )

    def sum_cases_between(start_offset: int, end_offset: int) -> Column:
        return coalesce(
            F.sum("total_cases").over(
                month_window.rangeBetween(start_offset, end_offset)
            ),
            lit(0),
        )

    return monthly_counts.withColumns(
        {
            "previous_month_cases": sum_cases_between(-1, -1),
            "year_ago_cases": sum_cases_between(-12, -12),
            "trailing_12_cases": sum_cases_between(-11, 0),
        }
    ).withColumn(
        "yearly_change",
        percent(col("total_cases") - col("year_ago_cases"), "year_ago_cases"),
    )


def detect_spikes(
    notices: DataFrame,
    holidays: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    min_cases: int = MIN_SPIKE_CASES,
    z_threshold: float = SPIKE_DEVIATIONS,
) -> DataFrame:
    """Return the days on which a jurisdiction's case count spikes above its rolling baseline.

    The count must be strictly more than `z_threshold` standard deviations above the mean of the
    preceding `baseline_days` days. Days without cases count as zero in the baseline.
    """
    baseline_window = (
        Window.partitionBy("orgnm")
        .orderBy(unix_date("found_on"))
        .rangeBetween(-baseline_days, -1)
    )
    count = col("total_cases").cast("double")
    daily_stats = (
        count_daily_cases(cases(notices), "orgnm")
        .withColumns(
            {
                "sum": F.sum(count).over(baseline_window),
                "squares": F.sum(count * count).over(baseline_window),
            }
        )
        .fillna(0, ["sum", "squares"])
    )
    # Scaling by the day count keeps both terms integral, so rounding cannot flag a day exactly at the threshold.
    scaled_diff = count * baseline_days - col("sum")
    scaled_variance = greatest(
        col("squares") * baseline_days - col("sum") * col("sum"), lit(0.0)
    )
    holiday_dates = (
        explode_holidays(holidays)
        .select("found_on", lit(True).alias("in_holiday"))
        .distinct()
    )
    return (
        daily_stats.filter(
            (count >= min_cases)
            & (scaled_diff > 0)
            & (scaled_diff * scaled_diff > scaled_variance * z_threshold**2)
        )
        .join(holiday_dates, "found_on", "left")
        .select(
            "orgnm",
            "found_on",
            "total_cases",
            (col("sum") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
            isnotnull("in_holiday").alias("in_holiday"),
        )
    )
