"""Convert landed API pages into the raw CSV delivery."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, lit

from pawledger.ingest.deliveries import BYTES_PER_MB, VOLUME_TARGET_MB
from pawledger.ingest.page_log import RUN_YEAR_KEYS
from pawledger.operators.dedup import first_per_key, last_per_key
from pawledger.schema import NOTICE_KEY
from pawledger.sources.csv_folder import write_notices_csv
from pawledger.sources.pages import (
    explode_records,
    parse_pages,
    record_columns,
    record_type,
)
from pawledger.storage.files import Folder
from pawledger.storage.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

_PAGE_METADATA_COLUMNS = (
    "page_id",
    *RUN_YEAR_KEYS,
    "page_no",
    "num_rows",
    "page_status",
    "record_count",
)
_ARRIVAL_ORDER = (*RUN_YEAR_KEYS, "page_no", "record_no")


@dataclass(frozen=True)
class DeliverySummary:
    """Row count and size of a CSV delivery, compared with the volume target."""

    rows: int
    size_bytes: int
    target_mb: float

    @property
    def size_mb(self) -> float:
        """The output size in MiB (1,048,576 bytes)."""
        return self.size_bytes / BYTES_PER_MB

    @property
    def meets_target(self) -> bool:
        """Whether the output is non-empty and reaches the target size."""
        return self.rows > 0 and self.size_mb >= self.target_mb

    def __str__(self) -> str:
        status = "meets" if self.meets_target else "misses"
        return f"{self.rows:,} rows in {self.size_bytes:,} bytes, which {status} the target of {self.target_mb:g} MB"


def collect_to_csv(
    pages: DataFrame,
    path: str,
    target_mb: float = VOLUME_TARGET_MB,
    byte_order_mark: bool = False,
) -> DeliverySummary:
    """Write deduplicated notices as CSV, overwriting existing output, and report the volume.

    Reads only the pages selected by `pages_to_read` and keeps the first record per notice, ordered by run,
    year and page. Records without a notice number share one key. Writes nothing if there are no records.
    """
    spark = pages.sparkSession
    with scratch_scope():
        parsed_pages = parse_pages(pages, record_type()).select(
            *_PAGE_METADATA_COLUMNS, "records"
        )
        parsed_pages = materialize(parsed_pages, "parsed-pages")
        selected_page_ids = materialize(pages_to_read(parsed_pages), "pages-to-read")
        if selected_page_ids.isEmpty():
            summary = DeliverySummary(0, 0, target_mb)
        else:
            records = explode_records(
                parsed_pages.join(selected_page_ids, "page_id", "left_semi")
            )
            notices = first_per_key(
                records.select(*_ARRIVAL_ORDER, *record_columns()),
                [NOTICE_KEY],
                _ARRIVAL_ORDER,
            )
            write_metrics = Observation()
            write_notices_csv(
                notices.observe(write_metrics, count("*").alias("rows")),
                path,
                byte_order_mark,
            )
            summary = DeliverySummary(
                write_metrics.get["rows"], Folder(spark, path).size("part-*"), target_mb
            )
    log.log(
        logging.INFO if summary.meets_target else logging.WARNING,
        "collected %s",
        summary,
    )
    return summary


def pages_to_read(parsed_pages: DataFrame) -> DataFrame:
    """Return the `page_id` of each non-empty page reachable by pagination within its run and year.

    Pagination starts at page 1, uses the latest attempt for each page, and stops at the first page that
    is missing, failed or not full. That page is found by aggregation: it has the lowest page number
    that is 1 or follows a full page, and is not itself full.
    """
    latest_attempts = last_per_key(
        parsed_pages.select(*_PAGE_METADATA_COLUMNS).filter("page_no >= 1"),
        [*RUN_YEAR_KEYS, "page_no"],
        ["page_id"],
    )
    is_full = col("page_status").isin("empty", "full") & (
        col("record_count") >= col("num_rows")
    )
    page_no = col("page_no").cast("bigint")
    end_pages = (
        latest_attempts.withColumn(
            "end_page", explode(array(lit(1), page_no, page_no + 1))
        )
        .groupBy(*RUN_YEAR_KEYS, "end_page")
        .agg(bool_or(is_full & (col("end_page") == page_no)).alias("is_full"))
        .filter(~col("is_full"))
        .groupBy(*RUN_YEAR_KEYS)
        .agg(F.min("end_page").alias("end_page"))
    )
    reachable_pages = latest_attempts.join(end_pages, list(RUN_YEAR_KEYS)).filter(
        page_no <= col("end_page")
    )
    return reachable_pages.filter(col("record_count") > 0).select("page_id")
