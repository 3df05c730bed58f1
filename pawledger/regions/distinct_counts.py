"""Approximate distinct counts of animals and found locations using mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    substring,
    when,
    xxhash64,
)

from pawledger.functions.dates import is_valid_date
from pawledger.functions.labels import cube_level

# 2^14 registers give a standard error of 0.8%, so a 5% tolerance covers six standard errors.
_HLL_LG_CONFIG_K = 14
_SKETCH_COLUMNS = {"animals": "desertionno", "places": "happenplace"}


def build_hll_sketches(notices: DataFrame) -> DataFrame:
    """Return the row count and HLL sketches of animals and places for each jurisdiction and found year."""

    def build_sketch(column: str) -> Column:
        # Hash the values first so that empty strings, which sketches otherwise ignore, are counted.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _HLL_LG_CONFIG_K
        )

    return (
        notices.filter(is_valid_date("happendt"))
        .groupBy(
            "orgnm", substring("happendt", 1, 4).try_cast("int").alias("found_year")
        )
        .agg(
            count("*").alias("total_rows"),
            *(
                build_sketch(column).alias(name)
                for name, column in _SKETCH_COLUMNS.items()
            ),
        )
    )


def estimate(sketches: DataFrame) -> DataFrame:
    """Merge sketches from one or more batches and estimate distinct counts by jurisdiction, year, both and overall."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _SKETCH_COLUMNS
    ]
    breakdown = cube_level("region_year", "region", "year", "all").alias("breakdown")
    return (
        sketches.cube("orgnm", "found_year")
        .agg(breakdown, F.sum("total_rows").alias("total_rows"), *estimates)
        .select("breakdown", "orgnm", "found_year", "total_rows", *_SKETCH_COLUMNS)
    )
