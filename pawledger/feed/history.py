"""State and shelter history of each notice (SCD Type 2), and transition statistics."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from pawledger.feed.versions import VERSION_ORDER, VERSION_SCHEMA, versions
from pawledger.functions.dates import MICROS_PER_DAY
from pawledger.functions.numbers import percent_of_group
from pawledger.functions.text import all_non_empty
from pawledger.operators.ordered import OrderedScan, scan_in_order
from pawledger.schema import NOTICE_KEY
from pawledger.storage.batches import BatchTable, newest_batch_wins
from pawledger.storage.workspace import materialize, scratch_scope
from pawledger.vocabulary import UNKNOWN_STATE

_TRACKED_COLUMNS = ("processstate", "careregno")
_INTERVAL_SCHEMA = (
    f"{NOTICE_KEY} string, spell_no int, processstate string, careregno string, "
    "valid_from timestamp, valid_to timestamp, is_current boolean, version_count bigint"
)


def spells(updates: DataFrame) -> DataFrame:
    """Collapse each notice's consecutive versions with the same state and shelter into validity intervals."""

    def build_intervals(df: DataFrame, scan: OrderedScan) -> DataFrame:
        df = df.withColumn("tracked", struct(*_TRACKED_COLUMNS))
        df = scan.neighbours(df, struct("tracked", "changed_at"))
        is_interval_start = ~col("previous.tracked").eqNullSafe(col("tracked"))
        is_current = bool_or(isnull("following"))
        return (
            scan.running_sum(df, "spell_no", is_interval_start.cast("int"))
            .groupBy(
                NOTICE_KEY,
                col("spell_no").cast("int").alias("spell_no"),
                *_TRACKED_COLUMNS,
            )
            .agg(
                F.min("changed_at").alias("valid_from"),
                when(~is_current, F.max("following.changed_at")).alias("valid_to"),
                is_current.alias("is_current"),
                count("*").alias("version_count"),
            )
        )

    return scan_in_order(
        versions(updates, *_TRACKED_COLUMNS),
        [NOTICE_KEY],
        VERSION_ORDER,
        build_intervals,
    )


class StateHistory:
    """Incrementally maintained SCD Type 2 table of the intervals produced by `spells`.

    A late-arriving version can split any interval, so a narrow log of all versions is also stored and
    used to recompute the intervals of the notices in each batch. A notice's interval count never
    decreases, so the upsert overwrites all of its existing rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        log_schema = f"{VERSION_SCHEMA}, processstate string, careregno string"
        self.log = BatchTable(
            spark, posixpath.join(path, "versions"), log_schema, looked_up_by=NOTICE_KEY
        )
        self.spells = BatchTable(
            spark,
            posixpath.join(path, "spells"),
            _INTERVAL_SCHEMA,
            [NOTICE_KEY, "spell_no"],
            newest_batch_wins,
        )

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        """Merge a change feed batch into the history."""
        batch_versions = self.log.add(batch_id, versions(updates, *_TRACKED_COLUMNS))
        prior_versions = self.log.lookup(
            batch_versions.select(NOTICE_KEY).distinct(), before=batch_id
        )
        with scratch_scope():
            # `spells` reads its input more than once, so materialize it to avoid rescanning the whole log.
            self.spells.add(
                batch_id,
                spells(
                    materialize(
                        batch_versions.unionByName(prior_versions), "affected-versions"
                    )
                ),
            )

    def read(self) -> DataFrame:
        """Return the current snapshot of the history table."""
        return self.spells.read()


def transitions(updates: DataFrame) -> DataFrame:
    """Count state transitions and compute the mean days spent in the previous state."""
    stats = _transition_stats(updates, coalesce("processstate", lit(UNKNOWN_STATE)))
    return stats.select(
        col("origin").alias("from_state"),
        col("target").alias("to_state"),
        col("moves").alias("transitions"),
        "notice_count",
        percent_of_group("moves", "origin").alias("from_share"),
        "avg_days",
    )


def transfers(updates: DataFrame) -> DataFrame:
    """Count shelter transfers and compute the mean days spent in the previous shelter.

    Versions with a null or empty shelter are ignored, so the previous shelter carries forward.
    """
    stats = _transition_stats(
        updates.filter(all_non_empty("careregno")), col("careregno")
    )
    return stats.withColumnsRenamed(
        {"origin": "from_shelter", "target": "to_shelter", "moves": "transfers"}
    )


def _transition_stats(updates: DataFrame, tracked_column: Column) -> DataFrame:
    """Compute the count, distinct notices and mean elapsed days for each transition of a non-null column."""

    def find_transitions(df: DataFrame, scan: OrderedScan) -> DataFrame:
        change_points = scan.neighbours(df, col("target")).filter(
            ~col("previous").eqNullSafe(col("target"))
        )
        return scan.neighbours(change_points, struct("target", "changed_at")).filter(
            isnotnull("previous")
        )

    elapsed_days = (
        unix_micros("changed_at") - unix_micros("previous.changed_at")
    ) / MICROS_PER_DAY
    targets = materialize(
        versions(updates, tracked_column.alias("target")), "version-targets"
    )
    return (
        scan_in_order(targets, [NOTICE_KEY], VERSION_ORDER, find_transitions)
        .groupBy(col("previous.target").alias("origin"), "target")
        .agg(
            count("*").alias("moves"),
            count_distinct(NOTICE_KEY).alias("notice_count"),
            avg(elapsed_days).alias("avg_days"),
        )
    )
