"""Incrementally maintained monthly counts for the jurisdiction data mart."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lead, lit

from pawledger.feed.versions import (
    VERSION_SCHEMA,
    last_versions,
    to_signed_changelog,
    versions,
)
from pawledger.functions.columns import holds
from pawledger.functions.dates import utc_month
from pawledger.functions.notice import has_valid_period
from pawledger.functions.outcomes import count_columns, outcome_flags, summed_counts
from pawledger.operators.ranking import global_aggregate
from pawledger.schema import NOTICE_KEY
from pawledger.storage.batches import BatchTable, batches_add_up, newest_batch_wins
from pawledger.storage.workspace import materialize, scratch_scope
from pawledger.vocabulary import OUTCOMES

_REGION_MONTH_KEYS = ("batch_month", "orgnm")
_NOTICE_MONTH_KEYS = (NOTICE_KEY, "batch_month")
_COUNTS = count_columns(OUTCOMES)


class RegionCounts:
    """Case and outcome counts per jurisdiction as of the end of each UTC arrival month.

    Alongside the totals and monthly deltas, a narrow state table stores each notice's latest version per
    month, so its earlier contribution can be retracted when it closes, is transferred or becomes invalid.
    """

    def __init__(self, spark: SparkSession, path: str):
        state_schema = f"{VERSION_SCHEMA}, batch_month date, orgnm string, processstate string, is_case boolean"
        counts_schema = "batch_month date, orgnm string, " + ", ".join(
            f"{name} bigint" for name in _COUNTS
        )
        self.standing = BatchTable(
            spark,
            posixpath.join(path, "standing"),
            state_schema,
            _NOTICE_MONTH_KEYS,
            last_versions,
            looked_up_by=NOTICE_KEY,
        )
        self.changes = BatchTable(
            spark,
            posixpath.join(path, "changes"),
            counts_schema,
            _REGION_MONTH_KEYS,
            batches_add_up,
        )
        self.counts = BatchTable(
            spark,
            posixpath.join(path, "counts"),
            counts_schema,
            _REGION_MONTH_KEYS,
            newest_batch_wins,
        )

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        """Merge a change feed batch. Batches may cover any months and arrive in any order.

        Replaces the previous contributions of the batch's notices with their current ones, then
        recomputes the totals from the batch's earliest month onward.
        """
        batch_month = utc_month("received_at").alias("batch_month")
        incoming = versions(
            updates,
            batch_month,
            "orgnm",
            "processstate",
            has_valid_period().alias("is_case"),
        )
        batch_versions = self.standing.add(
            batch_id, last_versions(incoming, _NOTICE_MONTH_KEYS)
        )
        with scratch_scope():
            prior = materialize(
                self.standing.lookup(
                    batch_versions.select(NOTICE_KEY), before=batch_id
                ),
                "known-versions",
            )
            merged = last_versions(
                batch_versions.unionByName(prior), _NOTICE_MONTH_KEYS
            )
            # Add zero deltas so that months with no count changes still appear in the output.
            zero_deltas = batch_versions.select(
                *_REGION_MONTH_KEYS, *(lit(0).alias(name) for name in _COUNTS)
            )
            deltas = (
                _signed_counts(merged, 1)
                .unionByName(_signed_counts(prior, -1))
                .unionByName(zero_deltas)
            )
            self.changes.add(
                batch_id,
                deltas.groupBy(*_REGION_MONTH_KEYS).agg(*summed_counts(OUTCOMES)),
            )
        first_month = global_aggregate(batch_versions, F.min("batch_month"))
        self.counts.add(
            batch_id,
            _running_totals(self.changes.entries()).filter(
                col("batch_month") >= first_month
            ),
        )

    def read(self) -> DataFrame:
        """Return the counts for each month and jurisdiction with at least one case."""
        return self.counts.read().filter(col("total_cases") > 0)


def _signed_counts(monthly_versions: DataFrame, sign: int) -> DataFrame:
    flags = (
        to_signed_changelog(monthly_versions, "batch_month")
        .filter("is_case")
        .select(*_REGION_MONTH_KEYS, "sign", *outcome_flags(OUTCOMES))
    )
    return flags.select(
        *_REGION_MONTH_KEYS,
        *((sign * col("sign") * col(name)).alias(name) for name in _COUNTS),
    )


def _running_totals(deltas: DataFrame) -> DataFrame:
    """Compute running totals per jurisdiction and forward-fill them until its next delta."""
    region_window = Window.partitionBy("orgnm").orderBy("batch_month")
    totals = (
        deltas.groupBy(*_REGION_MONTH_KEYS)
        .agg(*summed_counts(OUTCOMES))
        .withColumns({name: F.sum(name).over(region_window) for name in _COUNTS})
        .withColumn("next_change", lead("batch_month").over(region_window))
        .withColumn("months", global_aggregate(deltas, collect_set("batch_month")))
    )
    valid_from = col("batch_month")
    valid_to = col("next_change")
    fill_months = F.filter(
        "months", lambda month: (month >= valid_from) & ~holds(month >= valid_to)
    )
    return totals.select(explode(fill_months).alias("batch_month"), "orgnm", *_COUNTS)
