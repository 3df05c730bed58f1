"""Version ordering and batching for the notice change feed.

Each message contains a full notice record. Messages can be late, out of order or duplicated, so
a notice's versions are ordered by event time (`changed_at`), never by arrival time.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from pawledger.operators.dedup import first_per_key, last_per_key
from pawledger.schema import NOTICE_KEY

VERSION_ORDER = ("changed_at", "update_id")
VERSION_SCHEMA = f"{NOTICE_KEY} string, changed_at timestamp, update_id bigint"


class FeedTable(Protocol):
    """A persisted table that is updated incrementally from the change feed."""

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        """Merge a change feed batch. Batch IDs must increase; reapplying an ID is a no-op."""

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""


def is_valid_version() -> Column:
    """Check that a message has a non-null notice key and `changed_at`."""
    return isnotnull(NOTICE_KEY) & isnotnull("changed_at")


def versions(updates: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the key, ordering columns and given columns of valid versions, without deduplicating."""
    return updates.filter(is_valid_version()).select(
        NOTICE_KEY, *VERSION_ORDER, *columns
    )


def version_order_struct(*columns: Column | str) -> Column:
    """Wrap the columns in a struct that sorts in version order, for use with `min` and `max`."""
    return struct(*VERSION_ORDER, *columns)


def get_earliest_versions(rows: DataFrame) -> DataFrame:
    """Return the earliest version of each notice."""
    return first_per_key(rows, [NOTICE_KEY], VERSION_ORDER)


def last_versions(rows: DataFrame, keys: Sequence[str] = (NOTICE_KEY,)) -> DataFrame:
    """Return the latest version per key. Also the merge function for tables with one version per notice."""
    return last_per_key(rows, keys, VERSION_ORDER)


def to_signed_changelog(candidates: DataFrame, batch_column: str) -> DataFrame:
    """Convert batched versions into a changelog of additions and retractions for incremental aggregation.

    `candidates` must have at most one version per notice and batch; a null batch marks prior state.
    A version newer than those in all earlier batches is emitted with `sign` 1, and the version it
    replaces is retracted in the same batch with `sign` -1. Stale, late-arriving versions are ignored.
    """
    value_columns = [
        name
        for name in candidates.columns
        if name not in (NOTICE_KEY, batch_column, *VERSION_ORDER)
    ]
    preceding_window = (
        Window.partitionBy(NOTICE_KEY)
        .orderBy(batch_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new, old = col("new"), col("old")
    return (
        candidates.withColumn("new", version_order_struct(*value_columns))
        .withColumn("old", F.max(new).over(preceding_window))
        .filter(isnotnull(batch_column) & (old.isNull() | (new > old)))
        .select(
            batch_column,
            explode(create_map(lit(1), new, lit(-1), old)).alias("sign", "version"),
        )
        .filter(isnotnull("version"))
        .select(batch_column, "sign", "version.*")
    )


def split_by_arrival_time(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into `num_batches` batches covering equal, consecutive ranges of `received_at`."""
    min_ts, max_ts = updates.agg(
        unix_micros(F.min("received_at")), unix_micros(F.max("received_at"))
    ).first()
    if min_ts is None:
        return []
    bounds = [
        timestamp_micros(lit(min_ts + (max_ts + 1 - min_ts) * i // num_batches))
        for i in range(num_batches + 1)
    ]
    received_at = col("received_at")
    return [
        updates.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(bounds)
    ]
