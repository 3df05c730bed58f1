"""Alerts from the change feed for overdue notices and failed adoptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from pawledger.feed.versions import (
    VERSION_ORDER,
    VERSION_SCHEMA,
    version_order_struct,
    versions,
)
from pawledger.functions.columns import holds
from pawledger.functions.dates import MICROS_PER_DAY, add_days
from pawledger.functions.outcomes import has_outcome, is_closed
from pawledger.schema import NOTICE_KEY
from pawledger.storage.batches import newest_batch_wins
from pawledger.storage.workspace import materialize, scratch_scope
from pawledger.streaming.base import StreamJob
from pawledger.vocabulary import ADOPTION, IN_CARE, OVERDUE_DAYS

RETURN_WINDOW_DAYS = 30


class OverdueAlerts(StreamJob):
    """Alert on each notice that has no outcome `days` after its first version.

    The clock is the maximum event time seen in the feed. An alert is written as soon as it reaches the
    due time, even if the notice has no new updates, and is retracted if a late version invalidates it.
    """

    source_table = "notice_updates"
    source_columns = (NOTICE_KEY, *VERSION_ORDER, "orgnm", "careregno", "processstate")

    def __init__(self, spark: SparkSession, path: str, days: int = OVERDUE_DAYS):
        super().__init__(spark, path)
        self._days = days
        lifecycle_schema = (
            f"{VERSION_SCHEMA}, orgnm string, careregno string, closed_at timestamp"
        )
        alert_schema = (
            f"{NOTICE_KEY} string, orgnm string, careregno string, "
            "opened_at timestamp, due_at timestamp, closed_at timestamp, stands boolean"
        )
        self.clock = self._table("clock", "micros bigint")
        layout = {"looked_up_by": NOTICE_KEY, "sorted_by": "changed_at"}
        self.courses = self._table(
            "courses",
            lifecycle_schema,
            [NOTICE_KEY],
            self._openings_and_closings,
            **layout,
        )
        self.alerts = self._table(
            "alerts",
            alert_schema,
            [NOTICE_KEY],
            newest_batch_wins,
            looked_up_by=NOTICE_KEY,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = versions(
            batch_df,
            "orgnm",
            "careregno",
            when(is_closed(), col("changed_at")).alias("closed_at"),
        )
        incoming = self.courses.add(
            batch_id, self._openings_and_closings(updates, [NOTICE_KEY])
        )
        self.clock.add(
            batch_id, updates.agg(unix_micros(F.max("changed_at")).alias("micros"))
        )
        prev_ts, current_ts = (
            timestamp_micros(lit(self._time_before(i)))
            for i in (batch_id, batch_id + 1)
        )

        # Filter on the stored column directly so predicate pushdown can skip files outside the time range.
        opened_at = col("changed_at")
        is_due = opened_at <= add_days(current_ts, -self._days)
        newly_due = self.courses.entries(before=batch_id).filter(
            is_due & (opened_at > add_days(prev_ts, -self._days))
        )
        with scratch_scope():
            affected = materialize(
                incoming.select(NOTICE_KEY).unionByName(newly_due.select(NOTICE_KEY)),
                "affected",
            )
            self.alerts.add(batch_id, self._verdicts(affected, is_due, batch_id))

    def _verdicts(
        self, affected: DataFrame, is_due: Column, batch_id: int
    ) -> DataFrame:
        """Return the alerts to raise, update or retract for the affected notices."""
        opened_at = col("changed_at")
        prev_alerts = self.alerts.lookup(affected, before=batch_id).select(
            NOTICE_KEY, col("stands").alias("stood")
        )
        alert_states = (
            self.courses.lookup(affected)
            .filter(is_due)
            .withColumns(
                {"opened_at": opened_at, "due_at": add_days(opened_at, self._days)}
            )
            .withColumn("stands", ~holds(col("closed_at") <= col("due_at")))
            .join(prev_alerts, NOTICE_KEY, "left")
        )
        return alert_states.filter(col("stands") | col("stood"))

    def result(self) -> DataFrame:
        return self.alerts.read().filter("stands").drop("stands")

    def _time_before(self, batch_id: int) -> int | None:
        return self.clock.entries(before=batch_id).agg(F.max("micros")).first()[0]

    @staticmethod
    def _openings_and_closings(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        first_version = F.min(version_order_struct("orgnm", "careregno")).alias(
            "opening"
        )
        lifecycles = df.groupBy(*keys).agg(
            first_version, F.min("closed_at").alias("closed_at")
        )
        return lifecycles.select(*keys, "opening.*", "closed_at")


class FailedAdoptions(StreamJob):
    """Match adoption messages with messages that show the animal returned to care within `days`.

    Messages can arrive out of order, so both types are retained. A match is written by the batch
    in which the second of its two messages arrives.
    """

    source_table = "notice_updates"
    source_columns = (NOTICE_KEY, *VERSION_ORDER, "careregno", "processstate")

    def __init__(self, spark: SparkSession, path: str, days: int = RETURN_WINDOW_DAYS):
        super().__init__(spark, path)
        self._days = days
        match_schema = (
            f"adoption_update_id bigint, comeback_update_id bigint, {NOTICE_KEY} string, "
            "adopted_at timestamp, back_at timestamp, careregno string"
        )
        message_schema = f"{VERSION_SCHEMA}, careregno string, is_adoption boolean"
        self.messages = self._table("messages", message_schema, looked_up_by=NOTICE_KEY)
        self.matches = self._table("matches", match_schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        relevant_df = batch_df.filter(
            has_outcome(ADOPTION) | (col("processstate") == IN_CARE)
        )
        updates = versions(
            relevant_df, "careregno", has_outcome(ADOPTION).alias("is_adoption")
        )
        with scratch_scope():
            old = materialize(
                self.messages.lookup(
                    updates.select(NOTICE_KEY).distinct(), before=batch_id
                ),
                "earlier",
            )
            new = self.messages.add(
                batch_id, updates.distinct().join(old, "update_id", "left_anti")
            )
            self.matches.add(
                batch_id,
                self._matches(new, new.unionByName(old)).unionByName(
                    self._matches(old, new)
                ),
            )

    def result(self) -> DataFrame:
        return self.matches.read()

    def _matches(
        self, adoption_candidates: DataFrame, return_candidates: DataFrame
    ) -> DataFrame:
        """Join on notice key and a time bucket `days` wide; a return falls in its adoption's bucket or the next."""
        time_bucket = floor(
            unix_micros("changed_at").cast("decimal(19,0)")
            / (self._days * MICROS_PER_DAY)
        )
        adoptions = adoption_candidates.filter("is_adoption").select(
            NOTICE_KEY,
            explode(array(time_bucket, time_bucket + 1)).alias("span"),
            col("update_id").alias("adoption_update_id"),
            col("changed_at").alias("adopted_at"),
        )
        returns = return_candidates.filter(~col("is_adoption")).select(
            NOTICE_KEY,
            time_bucket.alias("span"),
            col("update_id").alias("comeback_update_id"),
            col("changed_at").alias("back_at"),
            "careregno",
        )
        returned_at = col("back_at")
        is_within_window = (returned_at > col("adopted_at")) & (
            returned_at <= add_days("adopted_at", self._days)
        )
        return adoptions.join(returns, [NOTICE_KEY, "span"]).filter(is_within_window)
