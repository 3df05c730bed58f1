"""Incrementally update the `pawledger.feed` tables as change feed files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.feed.history import StateHistory
from pawledger.feed.latest import LatestNotices
from pawledger.feed.region_counts import RegionCounts
from pawledger.feed.versions import FeedTable
from pawledger.storage.batches import BatchTable
from pawledger.streaming.base import StreamJob


class TableUpdater(StreamJob):
    """Apply each micro-batch to a feed table stored in `backing_tables`."""

    source_table = "notice_updates"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: FeedTable,
        *backing_tables: BatchTable,
    ):
        super().__init__(spark, path)
        self.table = table
        self._tables.extend(backing_tables)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


def latest_notices(spark: SparkSession, path: str, notices: DataFrame) -> TableUpdater:
    """Build a job that maintains the latest version of each notice, seeded from `notices` on the first run."""
    table = LatestNotices(spark, path)
    table.load(notices)
    return TableUpdater(spark, path, table, table.notices, table.set_aside)


def state_history(spark: SparkSession, path: str) -> TableUpdater:
    """Build a job that maintains the history of each notice's state and shelter."""
    table = StateHistory(spark, path)
    return TableUpdater(spark, path, table, table.log, table.spells)


def region_counts(spark: SparkSession, path: str) -> TableUpdater:
    """Build a job that maintains counts by jurisdiction and intake month. Files may arrive out of order."""
    table = RegionCounts(spark, path)
    return TableUpdater(spark, path, table, table.standing, table.changes, table.counts)
