"""Maintain the latest version of each notice and diff it against a point-in-time snapshot."""

from __future__ import annotations

import posixpath
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pawledger.feed.versions import (
    VERSION_ORDER,
    version_order_struct,
    is_valid_version,
    last_versions,
    versions,
)
from pawledger.functions.columns import with_pushdown_barrier, matching_condition_names
from pawledger.schema import NOTICE_COLUMNS, NOTICE_KEY, NOTICE_SCHEMA, TABLE_SCHEMAS
from pawledger.session import run_concurrently
from pawledger.storage.batches import BatchTable

DEFAULT_SNAPSHOT_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)

_VALUE_COLUMNS = tuple(name for name in NOTICE_COLUMNS if name != NOTICE_KEY)


class LatestNotices:
    """The raw notices table, kept current by upserts from the change feed.

    A notice's latest version replaces all rows with its key, regardless of arrival order. Rows that
    were never updated keep their initial values, with null `update_id` and `changed_at`.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{NOTICE_SCHEMA}, update_id bigint, changed_at timestamp"
        self.notices = BatchTable(
            spark,
            posixpath.join(path, "notices"),
            schema,
            [NOTICE_KEY],
            last_versions,
            batches_beat_loaded=True,
        )
        self.set_aside = BatchTable(
            spark, posixpath.join(path, "set_aside"), TABLE_SCHEMAS["notice_updates"]
        )

    def load(self, notices: DataFrame) -> None:
        """Load the initial snapshot of notices."""
        self.notices.load(
            notices.withColumns({name: lit(None) for name in VERSION_ORDER})
        )

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert a change feed batch, quarantining messages with a null key or `changed_at`."""
        run_concurrently(
            updates.sparkSession,
            lambda: self.notices.add(
                batch_id, last_versions(versions(updates, *_VALUE_COLUMNS))
            ),
            lambda: self.set_aside.add(batch_id, updates.filter(~is_valid_version())),
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the full table."""
        return self.notices.read()


def changes_since(
    updates: DataFrame, snapshot_time: datetime = DEFAULT_SNAPSHOT_TIME
) -> DataFrame:
    """Return notices added or changed relative to the versions received before `snapshot_time`."""
    version = version_order_struct(*_VALUE_COLUMNS)
    snapshots = (
        updates.filter(is_valid_version())
        .groupBy(NOTICE_KEY)
        .agg(
            F.max(when(col("received_at") < lit(snapshot_time), version)).alias("old"),
            F.max(version).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    changed_columns = matching_condition_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in _VALUE_COLUMNS}
    )
    return snapshots.select(
        NOTICE_KEY,
        when(old.isNull(), "added").otherwise("changed").alias("change_kind"),
        with_pushdown_barrier(
            when(old.isNotNull(), changed_columns).alias("changed_columns")
        ),
        old["processstate"].alias("old_state"),
        new["processstate"].alias("new_state"),
    ).filter(~col("changed_columns").eqNullSafe(""))
