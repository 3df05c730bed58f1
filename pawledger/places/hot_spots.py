"""The places where animals are found most often."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    floor,
    from_json,
    inline,
    lit,
    spark_partition_id,
    struct,
    to_json,
    trim,
)

from pawledger.cleaning.clean import cases
from pawledger.functions.numbers import percent
from pawledger.functions.text import all_non_empty, normalize_spaces
from pawledger.operators.joins import join_null_safe
from pawledger.operators.ranking import top_k_per_group

TOP_PLACES = 10

_PLACE_TYPE = "orgnm string, happenplace string"
_SKETCHES_PER_MERGE = 256


def top_places(notices: DataFrame, k: int = TOP_PLACES) -> DataFrame:
    """Return each jurisdiction's exact top `k` places, with their share of its cases that have a place."""
    place_counts = (
        cases(notices)
        .filter(all_non_empty(trim("happenplace")))
        .groupBy("orgnm", normalize_spaces("happenplace").alias("place"))
        .agg(count("*").alias("total_cases"))
    )
    ranked_places = top_k_per_group(
        place_counts, ["orgnm"], [desc("total_cases"), "place"], k
    )
    region_totals = place_counts.groupBy("orgnm").agg(
        F.sum("total_cases").alias("region_cases")
    )
    return join_null_safe(ranked_places, region_totals, ["orgnm"]).select(
        "orgnm",
        "rank_no",
        "place",
        "total_cases",
        percent("total_cases", "region_cases").alias("case_share"),
    )


def frequent_places(notices: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find places with at least `min_share` of cases nationwide, in one pass and without shuffling places.

    Each task builds a frequent-items sketch. With m counters the count error is at most 3.5 / m
    of the rows, and m is chosen to make that a quarter of `min_share`. A threshold of three quarters
    of `min_share` then reports every place above `min_share` and none below half of it.
    """
    num_counters = lit(math.ceil(4 * 3.5 / min_share))
    cases_with_place = cases(notices).filter(all_non_empty("orgnm", "happenplace"))
    place_key = to_json(struct("orgnm", "happenplace"))
    # Merge sketches in two stages so that no single task receives all of them.
    # The final stage groups by a constant because Spark fails when merging zero sketches.
    merged_sketch = (
        cases_with_place.withColumn(
            "merge_group", floor(spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", place_key, num_counters).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        .groupBy(lit("nation"))
        .agg(
            call_function("approx_top_k_combine", "sketch", num_counters).alias(
                "sketch"
            ),
            F.sum("rows").alias("rows"),
        )
    )
    return (
        merged_sketch.select(
            inline(call_function("approx_top_k_estimate", "sketch", num_counters)),
            "rows",
        )
        .filter(col("count") >= col("rows") * (0.75 * min_share))
        .withColumn("place", from_json("item", _PLACE_TYPE))
        .select(
            "place.*",
            col("count").alias("estimated_cases"),
            col("rows").alias("total_rows"),
        )
    )
