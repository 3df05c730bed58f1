"""Daily shelter occupancy, measured as the number of animals under notice.

Date ranges are never exploded into days. Each contributes +1 on its first day and -1 on the day after
its last. Occupancy is the running sum of a shelter's net deltas, which have at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    stack,
    when,
)

from pawledger.cleaning.clean import cases
from pawledger.functions.dates import parse_date_unchecked
from pawledger.functions.outcomes import outcome_flags, outcome_rates, summed_counts
from pawledger.schema import NOTICE_KEY

# Load is bucketed in steps of 25% of capacity, capped at 200%.
_BANDS_PER_CAPACITY = 4
_TOP_BAND = 8


def known_capacities(shelters: DataFrame) -> DataFrame:
    """Return the `capacity` of each shelter that has reported one."""
    return shelters.filter(col("capacity") > 0).select("careregno", "capacity")


def occupancy_intervals(notices: DataFrame) -> DataFrame:
    """Return one row per shelter and maximal date interval with constant, positive occupancy."""
    daily_deltas = (
        _occupancy_deltas(_extract_stays(notices))
        .groupBy("careregno", "day")
        .agg(F.sum("change").alias("change"))
    )
    intervals = daily_deltas.filter(col("change") != 0).select(
        "careregno",
        col("day").alias("first_day"),
        date_sub(lead("day").over(_shelter_day_window()), 1).alias("last_day"),
        F.sum("change").over(_shelter_day_window()).alias("occupancy"),
    )
    return intervals.filter(col("occupancy") > 0)


def find_overcapacity_periods(notices: DataFrame, shelters: DataFrame) -> DataFrame:
    """Find periods of consecutive days on which a shelter's occupancy exceeded its capacity."""
    excess = col("occupancy") - col("capacity")
    over_capacity = (
        occupancy_intervals(notices)
        .join(known_capacities(shelters), "careregno")
        .filter(excess > 0)
    )
    window = _shelter_day_window("first_day")
    is_period_start = ~date_add(lag("last_day").over(window), 1).eqNullSafe(
        col("first_day")
    )
    return (
        over_capacity.withColumn("spell_no", count_if(is_period_start).over(window))
        .groupBy("careregno", "spell_no")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max("capacity").alias("capacity"),
            F.max("occupancy").alias("peak_occupancy"),
            F.sum(excess * (datediff("last_day", "first_day") + 1)).alias(
                "excess_animal_days"
            ),
        )
        .drop("spell_no")
    )


def outcomes_by_crowding(notices: DataFrame, shelters: DataFrame) -> DataFrame:
    """Compute outcome rates by the shelter's load band on the notice's last day.

    Band 4 starts at 100% of capacity and band 8 at 200%; the band is null if the capacity is unknown.
    Outcomes are unioned with the occupancy deltas into one timeline to avoid a range join.
    """
    stays = _extract_stays(notices)
    outcome_events = stays.select(
        "careregno", col("last_day").alias("day"), *outcome_flags()
    )
    timeline = (
        _occupancy_deltas(stays)
        .unionByName(outcome_events, allowMissingColumns=True)
        .groupBy("careregno", "day")
        .agg(F.sum("change").alias("change"), *summed_counts())
        .withColumn("occupancy", F.sum("change").over(_shelter_day_window()))
    )
    uncapped_band = expr(f"{_BANDS_PER_CAPACITY} * occupancy div capacity")
    load_band = (
        when(uncapped_band > _TOP_BAND, _TOP_BAND).otherwise(uncapped_band).cast("int")
    )
    return (
        timeline.filter(isnotnull("total_cases"))
        .join(known_capacities(shelters), "careregno", "left")
        .groupBy(load_band.alias("load_band"))
        .agg(*summed_counts())
        .select("load_band", "total_cases", *outcome_rates())
    )


def _extract_stays(notices: DataFrame) -> DataFrame:
    shelter_cases = cases(notices).dropna(subset=[NOTICE_KEY, "careregno"])
    return shelter_cases.withColumns(
        {
            "first_day": parse_date_unchecked("noticesdt"),
            "last_day": parse_date_unchecked("noticeedt"),
        }
    )


def _occupancy_deltas(stays: DataFrame) -> DataFrame:
    """Emit a `change` of +1 on the `day` an animal starts counting toward occupancy and -1 on the day it stops.

    Each notice is first deduplicated to one row per start day. Each interval is then clipped to start no
    earlier than the preceding ones end, so overlaps are not double-counted.
    """
    periods = stays.groupBy("careregno", NOTICE_KEY, "first_day").agg(
        date_add(F.max("last_day"), 1).alias("gone_on")
    )
    notice_window = Window.partitionBy("careregno", NOTICE_KEY).orderBy("first_day")
    preceding_window = notice_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        periods.withColumn(
            "counts_from",
            greatest("first_day", F.max("gone_on").over(preceding_window)),
        )
        .filter(col("counts_from") < col("gone_on"))
        .select(
            "careregno",
            stack(lit(2), "counts_from", lit(1), "gone_on", lit(-1)).alias(
                "day", "change"
            ),
        )
    )


def _shelter_day_window(date_column: str = "day") -> WindowSpec:
    return Window.partitionBy("careregno").orderBy(date_column)
