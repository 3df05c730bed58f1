"""Streaming counts that stay correct with duplicate, late and superseded records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, isnotnull, lit, when, window

from pawledger.cleaning.clean import cases
from pawledger.feed.versions import (
    VERSION_ORDER,
    VERSION_SCHEMA,
    is_valid_version,
    last_versions,
    to_signed_changelog,
    versions,
)
from pawledger.functions.dates import is_valid_date, utc_date
from pawledger.functions.notice import found_on
from pawledger.functions.outcomes import (
    is_closed,
    outcome_counts,
    outcome_rates,
    summed_counts,
)
from pawledger.schema import NOTICE_KEY
from pawledger.shelters.occupancy import known_capacities
from pawledger.storage.batches import batches_add_up
from pawledger.streaming.base import AggregatingJob, StreamJob, is_new_group


class DailyIntake(AggregatingJob):
    """Compute the exact distinct animal count and total records delivered per jurisdiction and date found.

    One aggregation keeps state for two grouping sets: one per animal and day, which detects new
    animals, and one per day, which holds the running record count.
    """

    source_table = "notices"
    source_columns = (NOTICE_KEY, "orgnm", "happendt", "noticesdt", "noticeedt")

    _DAY = ("orgnm", "found_on")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "orgnm string, found_on date, animals bigint, deliveries bigint"
        self.days = self._table("days", schema, self._DAY, self._combined)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        valid_df = cases(stream_df).filter(
            isnotnull(NOTICE_KEY) & is_valid_date("happendt")
        )
        dated_df = valid_df.withColumn("found_on", found_on())
        is_animal_level = grouping(NOTICE_KEY) == 0
        return dated_df.groupingSets(
            [[*self._DAY, NOTICE_KEY], self._DAY], *self._DAY, NOTICE_KEY
        ).agg(
            (is_animal_level & is_new_group()).cast("int").alias("animals"),
            when(~is_animal_level, count("*")).alias("deliveries"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.add(batch_id, self._combined(batch_df, self._DAY))

    def result(self) -> DataFrame:
        return self.days.read()

    @staticmethod
    def _combined(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("animals").alias("animals"), F.max("deliveries").alias("deliveries")
        )


class WeeklyOutcomes(AggregatingJob):
    """Aggregate case closures and their outcomes per province over seven-day windows that slide by one UTC day.

    Duplicate deliveries of a message count once; a version resent as a new message counts again.
    """

    source_table = "notice_updates"
    source_columns = (NOTICE_KEY, *VERSION_ORDER, "orgnm", "processstate")

    def __init__(self, spark: SparkSession, path: str, jurisdictions: DataFrame):
        super().__init__(spark, path)
        self._provinces = jurisdictions.select("orgnm", "province")
        schema = "week_start date, province string, total_cases bigint, adopted bigint, euthanised bigint"
        self.weeks = self._table(
            "weeks", schema, ["week_start", "province"], batches_add_up
        )

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        closed_df = stream_df.filter(is_valid_version() & is_closed())
        return closed_df.groupBy(*VERSION_ORDER, "orgnm", "processstate").agg(
            is_new_group().alias("is_new")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        day_window = window("changed_at", "1 day").alias("day")
        daily_counts = (
            batch_df.filter("is_new")
            .groupBy(day_window, "orgnm")
            .agg(*outcome_counts())
        )
        weekly_counts = (
            daily_counts.join(self._provinces, "orgnm", "left")
            .groupBy(window("day.start", "7 days", "1 day"), "province")
            .agg(*summed_counts())
        )
        self.weeks.add(
            batch_id, weekly_counts.withColumn("week_start", utc_date("window.start"))
        )

    def result(self) -> DataFrame:
        closure_count = col("total_cases").alias("closings")
        return self.weeks.read().select(
            "week_start", "province", closure_count, *outcome_rates()
        )


class ShelterCensus(StreamJob):
    """Track animals in care, closed cases and remaining capacity per shelter.

    Each batch looks up the previous state of its notices and writes only the count deltas.
    """

    source_table = "notice_updates"
    source_columns = (NOTICE_KEY, *VERSION_ORDER, "careregno", "processstate")

    def __init__(self, spark: SparkSession, path: str, shelters: DataFrame):
        super().__init__(spark, path)
        self._capacities = known_capacities(shelters)
        state_schema = f"{VERSION_SCHEMA}, careregno string, is_closed boolean"
        census_schema = "careregno string, in_care bigint, closed_cases bigint"
        self.standing = self._table(
            "standing",
            state_schema,
            [NOTICE_KEY],
            last_versions,
            looked_up_by=NOTICE_KEY,
        )
        self.census = self._table(
            "census", census_schema, ["careregno"], batches_add_up
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = versions(batch_df, "careregno", is_closed().alias("is_closed"))
        incoming = self.standing.add(batch_id, last_versions(updates))
        existing = self.standing.lookup(incoming.select(NOTICE_KEY), before=batch_id)
        candidates = incoming.withColumn("step", lit(batch_id)).unionByName(
            existing, allowMissingColumns=True
        )
        sign = col("sign")
        closed_flag = col("is_closed").cast("int")
        deltas = (
            to_signed_changelog(candidates, "step")
            .groupBy("careregno")
            .agg(
                F.sum(sign * (1 - closed_flag)).alias("in_care"),
                F.sum(sign * closed_flag).alias("closed_cases"),
            )
        )
        self.census.add(batch_id, deltas)

    def result(self) -> DataFrame:
        return (
            self.census.read()
            .filter(col("in_care") + col("closed_cases") > 0)
            .join(self._capacities, "careregno", "left")
            .select(
                "careregno",
                "in_care",
                "closed_cases",
                (col("capacity") - col("in_care")).alias("free_places"),
            )
        )
