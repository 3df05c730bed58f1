"""Forecast a year of monthly intake per province."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    desc,
    explode,
    greatest,
    last_day,
    least,
    lit,
    ln,
    size,
    trunc,
)

from pawledger.functions.columns import holds
from pawledger.functions.dates import date_range
from pawledger.models.features import FIRST_SCORED_YEAR
from pawledger.operators.ranking import global_aggregate
from pawledger.regions.seasons import count_daily_cases, explode_holidays
from pawledger.storage.workspace import materialize

HOLIDAY_KINDS = ("festival", "holiday", "vacation")


def forecast_intake(
    notices: DataFrame,
    jurisdictions: DataFrame,
    holidays: DataFrame,
    year: int = FIRST_SCORED_YEAR,
) -> DataFrame:
    """Return forecast and actual monthly intake per province for `year`, training on earlier years only.

    A Poisson regression models national daily intake by month, weekday and holidays, with an offset
    for each year. Every row is counted; a few misdated rows only give their own year a low offset.
    The national forecast is allocated to provinces by their share of historical intake, since most
    are too small to estimate their own seasonality.
    """
    daily_intake = materialize(
        count_daily_cases(notices, "orgnm")
        .join(jurisdictions, "orgnm")
        .groupBy(
            "province", trunc("found_on", "month").alias("month_start"), "found_on"
        )
        .agg(F.sum("total_cases").alias("cases")),
        "daily-intake",
    )
    past_intake = daily_intake.filter(F.year("found_on") < year)
    months = lit([date(year, month, 1) for month in range(1, 13)])
    province_shares = (
        past_intake.groupBy("province")
        .agg(F.sum("cases").alias("cases"))
        .select(
            "province",
            (col("cases") / global_aggregate(past_intake, F.sum("cases"))).alias(
                "share"
            ),
        )
        .withColumn("month_start", explode(months))
    )
    actuals = daily_intake.groupBy("province", "month_start").agg(
        F.sum("cases").alias("actual_cases")
    )
    return (
        province_shares.join(
            _forecast_national_intake(past_intake, holidays, year), "month_start"
        )
        .join(actuals, ["province", "month_start"], "left")
        .fillna(0, ["actual_cases"])
        .select(
            "province",
            "month_start",
            "actual_cases",
            (col("share") * col("national")).alias("forecast_cases"),
        )
    )


def _forecast_national_intake(
    past_intake: DataFrame, holidays: DataFrame, year: int
) -> DataFrame:
    history = materialize(
        _with_calendar_features(_build_daily_history(past_intake), holidays),
        "intake-history",
    )
    recent_levels = (
        history.select(F.year("found_on").alias("year"), "level")
        .distinct()
        .orderBy(desc("year"))
        .take(2)
    )

    forecast_dates = past_intake.sparkSession.tvf.explode(
        date_range(lit(date(year, 1, 1)), lit(date(year, 12, 31)))
    )
    forecast_features = _with_calendar_features(
        forecast_dates.toDF("found_on"), holidays
    )
    if recent_levels:
        model = GeneralizedLinearRegression(
            family="poisson", offsetCol="level", regParam=1e-4, tol=1e-4
        ).fit(history)
        predictions = model.transform(
            forecast_features.withColumn(
                "level", lit(_extrapolate_level(dict(recent_levels)))
            )
        )
    else:
        predictions = forecast_features.withColumn("prediction", lit(0.0))
    by_month = predictions.groupBy(trunc("found_on", "month").alias("month_start"))
    return by_month.agg(F.sum("prediction").alias("national"))


def _build_daily_history(past_intake: DataFrame) -> DataFrame:
    """Build a zero-filled daily series for the years with data, from the first observed month to the last.

    `label` is the day's intake, and `level` is the log of that year's mean daily intake.
    """
    year_start = trunc("found_on", "year")
    start_date = greatest(
        "year_start", global_aggregate(past_intake, F.min("month_start"))
    )
    end_date = least(
        add_months("year_start", 12) - 1,
        last_day(global_aggregate(past_intake, F.max("month_start"))),
    )
    yearly_counts = past_intake.groupBy(year_start.alias("year_start")).agg(
        F.sum("cases").alias("cases")
    )
    date_spine = yearly_counts.withColumn(
        "days", date_range(start_date, end_date)
    ).select(
        explode("days").alias("found_on"),
        ln(col("cases") / size("days")).alias("level"),
    )
    daily_counts = past_intake.groupBy("found_on").agg(F.sum("cases").alias("label"))
    return date_spine.join(daily_counts, "found_on", "left").fillna(0, ["label"])


def _extrapolate_level(levels: dict[int, float]) -> float:
    """Extrapolate the latest year's growth, damping steeper changes more: a jump indicates the start of data collection."""
    last_year = max(levels)
    growth = levels[last_year] - levels.get(last_year - 1, levels[last_year])
    return levels[last_year] + growth * math.exp(-abs(growth))


def _with_calendar_features(days: DataFrame, holidays: DataFrame) -> DataFrame:
    holiday_counts = (
        explode_holidays(holidays)
        .groupBy("found_on")
        .pivot("period_kind", list(HOLIDAY_KINDS))
        .count()
    )
    features = [
        *(F.month("found_on") == month for month in range(1, 13)),
        *(F.weekday("found_on") == weekday for weekday in range(7)),
        *(holds(col(kind) > 0) for kind in HOLIDAY_KINDS),
    ]
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return days.join(holiday_counts, "found_on", "left").select(
        *days.columns, vector.alias("features")
    )
