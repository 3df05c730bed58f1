"""Salted joins for skewed data, where one key (e.g. a duplicate group or common shingle) can hold a third of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pawledger.operators.joins import hot_key_rows

# Any key outside the top 262,144 accounts for less than 1/262,144 of the load. Each salted key takes 16 bytes.
MAX_SALTED_KEYS = 1 << 18


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    load: Column | None = None,
    dealt_by: str = "key",
    hint: str | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their fact rows across tasks.

    `load` is an expression over `lookup` that estimates a key's fact volume in narrow rows; if omitted,
    the fact rows are counted. A hot key gets one salt per `hot_key_rows` rows, and only hot keys have their
    lookup rows replicated. A fact row's salt is a hash of its `dealt_by` column, so task retries are deterministic.
    The side that provides the load is scanned more than once and should be materialized. `hint` names a join strategy.
    """
    if how not in ("inner", "left"):
        raise ValueError(
            "copying lookup rows is only right for an inner or a left join"
        )

    def join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        return left.join(right.hint(hint) if hint else right, list(on), how)

    # The hash is only used to look up the salt count. Rows still match on the join keys themselves.
    key_hash = xxhash64(*join_keys).alias("_route")
    key_loads = (
        facts.groupBy(key_hash).count()
        if load is None
        else lookup.select(key_hash, load.alias("count"))
    )
    skew_threshold = hot_key_rows(facts.sparkSession)
    hot_keys = key_loads.filter(col("count") > skew_threshold)
    if hot_keys.isEmpty():
        return join(facts, lookup, *join_keys)
    salt_counts = hot_keys.groupBy("_route").agg(
        ceil(F.max("count") / skew_threshold).alias("_salts")
    )
    salt_counts = broadcast(
        salt_counts.orderBy(desc("_salts"), "_route").limit(MAX_SALTED_KEYS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(salt_counts, "_route", "left")
            .withColumn("_salt", salt)
            .drop("_route", "_salts")
        )

    num_salts = coalesce("_salts", lit(1))
    fact_salt = pmod(xxhash64(dealt_by), num_salts)
    lookup_salts = explode(sequence(lit(0), num_salts - 1))
    return join(
        add_salt(facts, fact_salt), add_salt(lookup, lookup_salts), *join_keys, "_salt"
    ).drop("_salt")
