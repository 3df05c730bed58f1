"""Skew-aware lag, lead and running sums per key.

A window partitioned by a key sorts all of the key's rows in one task. `scan_in_order` does that
only for non-hot keys. Rows with hot keys are range-partitioned into slices that are processed in
parallel, and only the boundary rows of each slice are shuffled together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    spark_partition_id,
    struct,
    when,
)

from pawledger.operators.joins import find_hot_keys, join_null_safe

_SLICE_COLUMN = "_slice"


class OrderedScan:
    """Ordered per-key operations, implemented with standard window functions."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self._keys = keys
        self._order = order

    def _window(self, *extra_keys: Column | str) -> WindowSpec:
        return Window.partitionBy(*self._keys, *extra_keys).orderBy(*self._order)

    def neighbours(self, df: DataFrame, value: Column) -> DataFrame:
        """Add `previous` and `following`: the lag and lead of `value` per key, null at the boundaries."""
        window = self._window()
        return df.withColumns(
            {"previous": lag(value).over(window), "following": lead(value).over(window)}
        )

    def running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum of a non-null value per key, including the current row."""
        return df.withColumn(
            name, F.sum(value).over(_cumulative_window(self._window()))
        )


class _SlicedScan(OrderedScan):
    """An `OrderedScan` for range-partitioned rows tagged with a slice ID."""

    def neighbours(self, df: DataFrame, value: Column) -> DataFrame:
        wrapped = struct(value.alias("value"))
        slice_window = self._window(_SLICE_COLUMN)
        df = df.withColumns(
            {
                "_before": lag(wrapped).over(slice_window),
                "_after": lead(wrapped).over(slice_window),
            }
        )
        # Interior rows stay partitioned by slice; the first and last rows of a key's slices share a partition.
        boundary_window = self._window(
            when(isnotnull("_before") & isnotnull("_after"), col(_SLICE_COLUMN))
        )
        return df.withColumns(
            {
                "previous": coalesce("_before", lag(wrapped).over(boundary_window))[
                    "value"
                ],
                "following": coalesce("_after", lead(wrapped).over(boundary_window))[
                    "value"
                ],
            }
        ).drop("_before", "_after")

    def running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        slice_window = self._window(_SLICE_COLUMN)
        full_slice_window = Window.partitionBy(*self._keys, _SLICE_COLUMN)
        df = df.withColumns(
            {
                name: F.sum(value).over(_cumulative_window(slice_window)),
                "_is_last": isnull(lead(_SLICE_COLUMN).over(slice_window)),
            }
        )
        # The last row of each slice holds its total. Sum the preceding slices' totals to get its offset.
        last_row_window = self._window(when(~col("_is_last"), col(_SLICE_COLUMN)))
        df = df.withColumn(
            "_carry",
            when(
                col("_is_last"),
                F.sum(name).over(_cumulative_window(last_row_window)) - col(name),
            ),
        )
        return df.withColumn(
            name, col(name) + F.max("_carry").over(full_slice_window)
        ).drop("_is_last", "_carry")


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, OrderedScan], DataFrame],
) -> DataFrame:
    """Apply `transform` to the distinct rows. `order` must sort them without ties within each key.

    `transform` is called once for non-hot keys and once for hot keys, and the results are unioned.
    Between calls to the `OrderedScan` it may filter rows and add columns, but must not drop columns.
    """
    hot_keys = find_hot_keys(df, keys)
    non_hot = (
        join_null_safe(df, hot_keys, keys, "left_anti").repartition(*keys).distinct()
    )
    # A row's range partition is determined by its own values, so a retried task assigns it the same slice.
    sliced = (
        join_null_safe(df, hot_keys, keys, "left_semi")
        .distinct()
        .repartitionByRange(*keys, *order)
        .withColumn(_SLICE_COLUMN, spark_partition_id())
    )
    return transform(non_hot, OrderedScan(keys, order)).unionByName(
        transform(sliced, _SlicedScan(keys, order)).drop(_SLICE_COLUMN)
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
