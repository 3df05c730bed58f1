"""Compare jurisdictions and provinces.

Cases are pre-aggregated by jurisdiction before any join, so high-volume jurisdictions cause no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    covar_pop,
    desc,
    grouping,
    lit,
    rank,
    stddev_pop,
    try_divide,
    when,
)

from pawledger.cleaning.clean import cases
from pawledger.functions.labels import first_matching_label
from pawledger.functions.numbers import percent, percent_of_group
from pawledger.functions.outcomes import (
    count_columns,
    outcome_counts,
    outcome_rates,
    summed_counts,
)
from pawledger.functions.text import first_word
from pawledger.operators.ranking import global_aggregate, top_k
from pawledger.vocabulary import ADOPTION

TOP_REGIONS = 15


def top_regions_by_cases(notices: DataFrame, k: int = TOP_REGIONS) -> DataFrame:
    """Return the top `k` jurisdictions by case count with their share of all cases, breaking ties by ascending name."""
    counts = cases(notices).groupBy("orgnm").agg(count("*").alias("total_cases"))
    share = percent("total_cases", global_aggregate(counts, F.sum("total_cases")))
    return top_k(counts, [desc("total_cases"), "orgnm"], k).select(
        "rank_no", "orgnm", "total_cases", share.alias("case_share")
    )


def rollup_outcomes(notices: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Roll up case counts and outcome rates at the jurisdiction, province and national levels.

    Jurisdictions missing from the lookup get a null province. `parent_share` is the share of the parent area's cases.
    """
    region_counts = cases(notices).groupBy("orgnm").agg(*outcome_counts())
    level = first_matching_label(
        {"nation": grouping("province") == 1, "province": grouping("orgnm") == 1},
        "jurisdiction",
    )
    area_counts = (
        region_counts.join(jurisdictions, "orgnm", "left")
        .rollup("province", "orgnm")
        .agg(level.alias("area_level"), *summed_counts())
    )
    parent_key = when(col("area_level") == "jurisdiction", col("province"))
    share = when(
        col("area_level") != "nation",
        percent_of_group("total_cases", "area_level", parent_key),
    )
    return area_counts.select(
        "area_level",
        "province",
        "orgnm",
        "total_cases",
        share.alias("parent_share"),
        *outcome_rates(),
    )


def flows_between_provinces(notices: DataFrame) -> DataFrame:
    """Aggregate cases by the province responsible for the animal and the province of its shelter."""
    flows = (
        cases(notices)
        .groupBy(
            first_word("orgnm").alias("from_province"),
            first_word("careaddr").alias("to_province"),
        )
        .agg(*outcome_counts(), count_distinct("careregno").alias("shelter_count"))
    )
    share = percent_of_group("total_cases", "from_province")
    return flows.select(
        "from_province",
        "to_province",
        "total_cases",
        "shelter_count",
        share.alias("origin_share"),
        *outcome_rates(),
    )


def province_rates_per_capita(
    notices: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Compute cases per 100,000 residents and adoption rate by province, using jurisdictions with a known population."""
    provinces = (
        _counts_with_population(notices, jurisdictions)
        .groupBy("province")
        .agg(*_area_aggregates())
    )
    per_100k = col("total_cases") * 100_000.0 / col("population")
    return provinces.select(
        "province",
        "population",
        "total_cases",
        per_100k.alias("cases_per_100k"),
        *outcome_rates([ADOPTION]),
    )


def intake_adoption_correlation(
    notices: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Compute the Pearson and Spearman correlations between cases per capita and adoption rate.

    Returns two rows, one across jurisdictions and one across provinces. Areas with no cases are excluded.
    """
    level = first_matching_label({"province": grouping("orgnm") == 1}, "jurisdiction")
    observations = (
        _counts_with_population(notices, jurisdictions)
        .groupingSets([["province", "orgnm"], ["province"]], "province", "orgnm")
        .agg(level.alias("area_level"), *_area_aggregates())
        .filter(col("total_cases") > 0)
        .withColumns(
            {
                "x": col("total_cases") / col("population"),
                "y": col("adopted") / col("total_cases"),
            }
        )
        .withColumns({"x_rank": _mean_rank("x"), "y_rank": _mean_rank("y")})
    )
    correlations = observations.groupBy("area_level").agg(
        count("*").alias("areas"),
        _correlation("x", "y").alias("pearson"),
        _correlation("x_rank", "y_rank").alias("spearman"),
    )
    levels = notices.sparkSession.tvf.explode(lit(["jurisdiction", "province"])).toDF(
        "area_level"
    )
    return levels.join(correlations, "area_level", "left").fillna(0, ["areas"])


def _counts_with_population(notices: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    region_counts = cases(notices).groupBy("orgnm").agg(*outcome_counts([ADOPTION]))
    populated_regions = jurisdictions.filter(col("population") > 0)
    return populated_regions.join(region_counts, "orgnm", "left").fillna(
        0, count_columns([ADOPTION])
    )


def _area_aggregates() -> list[Column]:
    return [F.sum("population").alias("population"), *summed_counts([ADOPTION])]


def _mean_rank(column: str) -> Column:
    rank_window = Window.partitionBy("area_level").orderBy(column)
    return (rank().over(rank_window) + count("*").over(rank_window)) / 2


def _correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null where `corr` would divide by zero (one row or a constant column)."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
