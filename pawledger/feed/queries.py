"""Change feed jobs that read from a data directory and persist their tables to the output directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pawledger.feed import history, latest, waits
from pawledger.feed.delays import monthly_delays
from pawledger.feed.region_counts import RegionCounts
from pawledger.feed.versions import FeedTable, split_by_arrival_time
from pawledger.sources.tables import read_repartitioned, read_table
from pawledger.storage.workspace import new_output_path

_NUM_BATCHES = 3


def upsert_latest_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the raw table, keeping the latest version of each notice."""
    table = latest.LatestNotices(spark, new_output_path(spark, "latest-notices"))
    table.load(read_repartitioned(spark, data_dir, "notices"))
    return _replay_feed(table, _read_feed(spark, data_dir))


def refresh_region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly counts per jurisdiction as notices are closed, transferred or corrected."""
    return _replay_feed(
        RegionCounts(spark, new_output_path(spark, "region-counts")),
        _read_feed(spark, data_dir),
    )


def state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history table of each notice's state and shelter."""
    return _replay_feed(
        history.StateHistory(spark, new_output_path(spark, "state-history")),
        _read_feed(spark, data_dir),
    )


def snapshot_diff(
    spark: SparkSession, data_dir: str, since: datetime = latest.DEFAULT_SNAPSHOT_TIME
) -> DataFrame:
    """List notices added or changed since a cutoff (default: start of 2025), to audit published figures."""
    return latest.changes_since(_read_feed(spark, data_dir), since)


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state transition counts and the mean days before each transition."""
    return history.transitions(_read_feed(spark, data_dir))


def shelter_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transfer counts between shelters and the mean days before each transfer."""
    return history.transfers(_read_feed(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival latency per month, to determine when a month's figures can be considered final."""
    return monthly_delays(_read_feed(spark, data_dir))


def time_to_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual wait time for each outcome with the notice period."""
    return waits.wait_times_by_outcome(_read_feed(spark, data_dir))


def legal_period_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List animals adopted out or euthanised within the ten days in which owners can claim them."""
    return waits.find_early_outcomes(_read_feed(spark, data_dir))


def open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each jurisdiction's open case counts at the start of each month, by case age."""
    return waits.monthly_backlog(_read_feed(spark, data_dir))


def outcome_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative incidence of adoption and euthanasia by species and day in care."""
    return waits.cumulative_incidence(_read_feed(spark, data_dir))


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notice_updates")


def _replay_feed(table: FeedTable, updates: DataFrame) -> DataFrame:
    for batch_id, batch in enumerate(split_by_arrival_time(updates, _NUM_BATCHES)):
        table.apply(batch_id, batch)
    return table.read()
