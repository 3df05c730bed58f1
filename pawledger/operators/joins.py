"""Null-safe and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, desc

HOT_KEY_ROWS_SETTING = "spark.pawledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# A key that is not among the 1,000 most frequent has less than a thousandth of the rows.
MAX_HOT_KEYS = 1_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot (too large for one task)."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` keys above the hot-key threshold, with a broadcast hint.

    These keys only determine which branch of an operator handles a row and never affect the result.
    If there are none, adaptive execution prunes the hot-key branch from the plan.
    """
    threshold = hot_key_rows(df.sparkSession)
    key_counts = (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > threshold)
    )
    return broadcast(
        key_counts.orderBy(desc("_rows"), *keys).limit(MAX_HOT_KEYS).select(*keys)
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup table of any size with one row per key, using null-safe equality.

    Facts with a hot key avoid the shuffle: their lookup rows, at most `MAX_HOT_KEYS`, are
    broadcast. All other facts use a regular join. `how` is 'inner' or 'left'.
    """
    hot_keys = find_hot_keys(facts, keys)
    hot_facts = join_null_safe(facts, hot_keys, keys, "left_semi")
    hot_lookup = broadcast(join_null_safe(lookup, hot_keys, keys, "left_semi"))
    other_facts = join_null_safe(facts, hot_keys, keys, "left_anti")
    return join_null_safe(other_facts, lookup, keys, how).unionByName(
        join_null_safe(hot_facts, hot_lookup, keys, how)
    )
