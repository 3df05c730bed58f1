"""Top-k rankings, global aggregates, and exact order statistics from histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, when

from pawledger.functions.columns import ColumnOrName
from pawledger.operators.joins import join_null_safe
from pawledger.storage.workspace import materialize


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first `k` rows in the given order, numbered from 1 in `rank_no`."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("rank_no", row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_no`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, each task keeps only `k` rows
    per group before the shuffle, so a large group does not overload a single task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery for use in another table's expressions."""
    return df.agg(aggregate).scalar()


def with_positions(
    histogram: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add per-group total and cumulative weights to histogram bins, ordered by `value`.

    `observations` is the group's total weight, and `at_most` is the cumulative weight up to and
    including this value. A single task sorts each group's bins, so use this only for
    low-cardinality values such as days.
    """
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "observations": F.sum(weight).over(window),
            "at_most": F.sum(weight).over(window.orderBy(value)),
        }
    )


def with_positions_in_slices(
    histogram: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Like `with_positions`, for high-cardinality values where each observation may have its own bin.

    Bins are range-partitioned into slices of similar size, and only the slice totals are sorted in one task.
    """
    bins = materialize(
        histogram.repartitionByRange(*keys, value).withColumn(
            "_slice", spark_partition_id()
        ),
        "bars",
    )
    slice_totals = with_positions(
        bins.groupBy(*keys, "_slice").agg(F.sum(weight).alias("_total")),
        keys,
        "_slice",
        "_total",
    )
    slice_running_sum = F.sum(weight).over(
        Window.partitionBy(*keys, "_slice").orderBy(value)
    )
    joined = join_null_safe(bins, slice_totals, [*keys, "_slice"])
    return joined.withColumn(
        "at_most", col("at_most") - col("_total") + slice_running_sum
    ).drop("_slice", "_total")


def lower_percentile(value: str, percent: int) -> Column:
    """Aggregate `with_positions` output to the smallest value whose cumulative share reaches `percent`."""
    return F.min(
        when(col("at_most") * 100 >= col("observations") * percent, col(value))
    )


def median(value: str) -> Column:
    """Aggregate `with_positions` output to the median, averaging the middle two values for an even count."""
    upper_median = F.min(when(col("at_most") * 2 > col("observations"), col(value)))
    return (lower_percentile(value, 50) + upper_median) / 2
