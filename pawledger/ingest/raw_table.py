"""The raw notices table, loaded incrementally from newly landed API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from pawledger.operators.dedup import first_per_key
from pawledger.schema import NOTICE_KEY, NOTICE_SCHEMA
from pawledger.sources.pages import page_records
from pawledger.storage.batches import BatchTable
from pawledger.storage.workspace import materialize, scratch_scope


class RawTable:
    """An append-only table of raw notices; `page_id` identifies a row's source page, if any."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, f"page_id bigint, {NOTICE_SCHEMA}")

    def load(self, notices: DataFrame) -> None:
        """Write the initial load of notices."""
        self._table.load(notices.withColumn("page_id", lit(None)))

    def append_new(self, pages: DataFrame) -> DataFrame:
        """Append the first record of each notice not already in the table and return the inserted rows.

        Only the table's key column is read, it is not shuffled for a small batch, and no file is
        rewritten. Idempotent: replaying the same pages, even after an interruption, adds no duplicates.
        """
        records = (
            page_records(pages)
            .filter(isnotnull(NOTICE_KEY))
            .drop("run_id", "request_year", "page_no")
        )
        with scratch_scope():
            staged = materialize(
                first_per_key(records, [NOTICE_KEY], ["page_id", "record_no"]),
                "offered-notices",
            )
            existing = (
                self.read()
                .select(NOTICE_KEY)
                .distinct()
                .join(staged.select(NOTICE_KEY), NOTICE_KEY, "left_semi")
            )
            return self._table.add(
                self._table.next_batch_id(),
                staged.join(existing, NOTICE_KEY, "left_anti"),
            )

    def read(self) -> DataFrame:
        """Return all rows in the table."""
        return self._table.read()
