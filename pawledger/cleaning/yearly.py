"""Partition the cleaned table by year so that each year can be reloaded independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pawledger.functions.outcomes import outcome_counts
from pawledger.storage.outputs import overwrite_parquet, overwrite_partition
from pawledger.storage.workspace import materialize
from pawledger.vocabulary import ADOPTION

_MONTH_KEYS = ("happenyear", "happenmonth")


def write_partitioned_by_year(cleaned: DataFrame, path: str) -> DataFrame:
    """Write the cleaned table partitioned by `happenyear`, and return the written table."""
    return overwrite_parquet(cleaned, path, partition_by=["happenyear"])


def overwrite_year_partition(cleaned: DataFrame, path: str, year: int) -> DataFrame:
    """Overwrite the table's `year` partition with the matching rows from `cleaned`.

    Returns, per year and month, the row counts before and after the overwrite and the new adoption count.
    """

    def read_monthly_counts(is_after: bool) -> DataFrame:
        table = cleaned.sparkSession.read.schema(cleaned.schema).parquet(path)
        return (
            table.groupBy(*_MONTH_KEYS)
            .agg(*outcome_counts([ADOPTION]))
            .withColumn("is_after", lit(is_after))
        )

    counts_before = materialize(read_monthly_counts(is_after=False), "rows-before")
    overwrite_partition(cleaned, path, "happenyear", year)
    is_after = col("is_after")
    return (
        counts_before.unionByName(read_monthly_counts(is_after=True))
        .groupBy(*_MONTH_KEYS)
        .agg(
            F.sum(when(is_after, 0).otherwise(col("total_cases"))).alias("rows_before"),
            F.sum(when(is_after, col("total_cases")).otherwise(0)).alias("rows_after"),
            F.sum(when(is_after, col("adopted")).otherwise(0)).alias("adopted_after"),
        )
    )
