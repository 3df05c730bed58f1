"""Deduplicate rows by key.

These operators use aggregations, so partial aggregation leaves one row per key in each task before the
shuffle. Even a heavily skewed key, such as null, shuffles one row per task. Null is treated as a regular key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extras: Column
) -> DataFrame:
    """Return the first row per key by the `order` columns, plus any named per-key aggregates."""
    return _pick_per_key(F.min, rows, keys, order, extras)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extras: Column
) -> DataFrame:
    """Return the last row per key by the `order` columns, plus any named per-key aggregates."""
    return _pick_per_key(F.max, rows, keys, order, extras)


def deduplicate_keep_first(
    rows: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key and count the dropped duplicates in `dropped_rows`.

    The input is returned unchanged if it lacks the key column.
    """
    key_column = next(
        (name for name in rows.columns if name.lower() == key.lower()), None
    )
    if key_column is None:
        return rows
    return first_per_key(rows, [key_column], order, dropped_rows=count("*") - 1)


def _pick_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extras: dict[str, Column],
) -> DataFrame:
    # The remaining columns follow the sort columns in the struct, so ties break deterministically on a retry.
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(struct(*order, *other_columns)).alias("_picked"),
        *(aggregate.alias(name) for name, aggregate in extras.items()),
    )
    return aggregated.select(*keys, "_picked.*", *extras).select(*rows.columns, *extras)
