"""Weight distributions, outlier detection and outcomes by weight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    translate,
    when,
)

from pawledger.cleaning.clean import cases
from pawledger.functions.notice import age_group, weight_kg
from pawledger.functions.numbers import extract_first_decimal
from pawledger.functions.outcomes import outcome_counts, outcome_rates, summed_counts
from pawledger.operators.joins import join_lookup
from pawledger.operators.ranking import median, with_positions_in_slices
from pawledger.schema import NOTICE_KEY
from pawledger.storage.workspace import materialize

OUTLIER_FACTOR = 10.0
MIN_PEERS = 20

_QUANTILES = {"p05_kg": 0.05, "p50_kg": 0.5, "p95_kg": 0.95}
_PEER_KEYS = ("upkindnm", "kindnm", "age_group")
_PEER_GROUPS = {
    "breed_and_age": _PEER_KEYS,
    "species_and_age": ("upkindnm", "age_group"),
    "species": ("upkindnm",),
}
_GRAMS_PER_KG = 1_000


def outcomes_by_decile(notices: DataFrame) -> DataFrame:
    """Compute outcome rates by exact weight decile within each species.

    Equal weights share a decile. Cases with a missing or unparseable weight get a null decile.
    """
    histogram = (
        cases(notices)
        .groupBy("upkindnm", weight_kg().alias("kg"))
        .agg(*outcome_counts())
    )
    weight_counts = histogram.withColumn(
        "weighed", when(isnotnull("kg"), col("total_cases"))
    )
    decile = expr("1 + 10 * (at_most - weighed) div observations").cast("int")
    return (
        with_positions_in_slices(weight_counts, ["upkindnm"], "kg", "weighed")
        .groupBy("upkindnm", decile.alias("decile"))
        .agg(F.min("kg").alias("min_kg"), F.max("kg").alias("max_kg"), *summed_counts())
        .select(
            "upkindnm", "decile", "min_kg", "max_kg", "total_cases", *outcome_rates()
        )
    )


def usual_weights(notices: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate each breed's 5th, 50th and 95th weight percentiles, within a relative rank error of 1 / `accuracy`."""
    breeds = (
        cases(notices)
        .withColumn("kg", weight_kg())
        .groupBy("upkindnm", "kindnm")
        .agg(
            count("kg").alias("total_cases"),
            percentile_approx("kg", list(_QUANTILES.values()), accuracy).alias("kg"),
        )
    )
    quantiles = [get("kg", index).alias(name) for index, name in enumerate(_QUANTILES)]
    return breeds.filter(col("total_cases") > 0).select(
        "upkindnm", "kindnm", "total_cases", *quantiles
    )


def find_weight_outliers(
    notices: DataFrame, factor: float = OUTLIER_FACTOR, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Return cases whose weight is above `factor` times, or below 1 / `factor` of, the peer group median.

    Peers share a species, breed and age group. Groups smaller than `min_peers` fall back to species and
    age group, then to species alone, so every case with a weight is checked; `peers` names the grouping
    used. Even a few outliers can distort a published mean. `suggested_kg` treats a comma as the decimal
    separator or, failing that, the value as grams, provided the result is a plausible weight.
    """
    parsed = cases(notices).withColumns({"age_group": age_group(), "kg": weight_kg()})
    weights = materialize(
        parsed.select(NOTICE_KEY, *_PEER_KEYS, "weight", "kg"), "weights"
    ).filter(isnotnull("kg"))

    def null_if_outlier(kg: Column) -> Column:
        return when(
            (kg <= col("median_kg") * factor) & (kg * factor >= col("median_kg")), kg
        )

    decimal_comma_kg = extract_first_decimal(translate("weight", ",", "."))
    suggested_kg = coalesce(
        null_if_outlier(decimal_comma_kg), null_if_outlier(col("kg") / _GRAMS_PER_KG)
    )
    return (
        join_lookup(
            weights,
            materialize(_peer_medians(weights, min_peers), "median-weights"),
            _PEER_KEYS,
        )
        .filter(null_if_outlier(col("kg")).isNull())
        .select(
            NOTICE_KEY,
            *_PEER_KEYS,
            "weight",
            "kg",
            "peers",
            "median_kg",
            suggested_kg.alias("suggested_kg"),
        )
    )


def _peer_medians(weights: DataFrame, min_peers: int) -> DataFrame:
    """Return the median weight of the most specific sufficiently large peer group per species, breed and age group."""
    groups = posexplode(
        array(*(array(*columns) for columns in _PEER_GROUPS.values()))
    ).alias("width", "group")
    weight_counts = materialize(
        weights.groupBy(*_PEER_KEYS, "kg").count(), "weight-counts"
    )
    histograms = (
        weight_counts.select("*", groups)
        .groupBy("width", "group", "kg")
        .agg(F.sum("count").alias("count"))
    )
    medians = (
        with_positions_in_slices(histograms, ["width", "group"], "kg", "count")
        .filter(
            (col("observations") >= min_peers) | (col("width") == len(_PEER_GROUPS) - 1)
        )
        .groupBy("width", "group")
        .agg(median("kg").alias("median_kg"))
    )
    candidates = (
        weight_counts.select(*_PEER_KEYS)
        .distinct()
        .select("*", groups)
        .join(medians, ["width", "group"])
    )
    return candidates.groupBy(*_PEER_KEYS).agg(
        get(lit(list(_PEER_GROUPS)), F.min("width")).alias("peers"),
        min_by("median_kg", "width").alias("median_kg"),
    )
