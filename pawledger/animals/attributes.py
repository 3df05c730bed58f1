"""Outcomes by species, breed, age, sex, neuter status and colour."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    grouping,
    isnotnull,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from pawledger.cleaning.clean import cases
from pawledger.functions.columns import all_of
from pawledger.functions.labels import cube_level
from pawledger.functions.notice import age_group, stay_days, weight_kg
from pawledger.functions.numbers import percent_of_group
from pawledger.functions.outcomes import (
    has_outcome,
    outcome_counts,
    outcome_label,
    outcome_rates,
    summed_counts,
)
from pawledger.functions.text import empty_to_null
from pawledger.operators.ranking import global_aggregate
from pawledger.storage.workspace import materialize
from pawledger.vocabulary import ADOPTION, EUTHANASIA, NATURAL_DEATH, OUTCOMES

# Sorted by code point. This also determines the order of items in an association rule.
ATTRIBUTES = ("age_group", "colornm", "kindnm", "neuteryn", "sexcd", "upkindnm")


def stats_by_breed(notices: DataFrame) -> DataFrame:
    """Compute mean weight, mean notice duration and outcome rates per species, breed and age group."""
    outcomes = (ADOPTION, EUTHANASIA, NATURAL_DEATH)
    keys = ("upkindnm", "kindnm", "age_group")
    means = (
        avg(weight_kg()).alias("avg_weight"),
        avg(stay_days()).alias("avg_stay_days"),
    )
    return (
        _cases_with_age(notices)
        .groupBy(*keys)
        .agg(*outcome_counts(outcomes), *means)
        .select(
            *keys,
            "total_cases",
            "avg_weight",
            "avg_stay_days",
            *outcome_rates(outcomes),
        )
    )


def outcome_rates_by_sex_and_neuter_status(notices: DataFrame) -> DataFrame:
    """Compute outcome rates by sex, by neuter status, by both and overall."""
    keys = ("sexcd", "neuteryn")
    base_counts = cases(notices).groupBy(*keys).agg(*outcome_counts())
    cubed = base_counts.cube(*keys).agg(
        cube_level("both", "sex", "neuter", "all").alias("breakdown"), *summed_counts()
    )
    share = percent_of_group("total_cases", "breakdown")
    return cubed.select(
        "breakdown", *keys, "total_cases", share.alias("case_share"), *outcome_rates()
    )


def effect_sizes(notices: DataFrame) -> DataFrame:
    """Measure each attribute's association with adoption (chi-square, Cramer's V) and notice duration (eta squared)."""
    stay = col("stay")
    levels = materialize(
        _cases_with_age(notices)
        .withColumns(
            {"is_adopted": has_outcome(ADOPTION).cast("int"), "stay": stay_days()}
        )
        .unpivot(["is_adopted", "stay"], list(ATTRIBUTES), "factor", "level")
        .groupBy("factor", "level")
        .agg(
            F.count("*").alias("rows"),
            F.sum("is_adopted").alias("adopted"),
            F.sum(stay).alias("days"),
            (var_pop(stay) * F.count("*")).alias("stay_within"),
        ),
        "factor-levels",
    )

    def between_group_ss(sum_column: str) -> Column:
        # Every factor partitions the same cases, so all factors share one grand mean.
        grand_mean = global_aggregate(levels, F.sum(sum_column) / F.sum("rows"))
        return col("rows") * (col(sum_column) / col("rows") - grand_mean) ** 2

    # For a binary outcome, chi-square is the between-group sum of squares divided by the outcome variance.
    adoption_rate = F.sum("adopted") / F.sum("rows")
    chi_square = try_divide(
        F.sum("adoption_between"), adoption_rate * (1 - adoption_rate)
    )
    return (
        levels.withColumns(
            {
                "adoption_between": between_group_ss("adopted"),
                "stay_between": between_group_ss("days"),
            }
        )
        .groupBy("factor")
        .agg(
            F.count("*").alias("level_count"),
            chi_square.alias("adoption_chi_square"),
            sqrt(chi_square / F.sum("rows")).alias("adoption_cramers_v"),
            try_divide(
                F.sum("stay_between"), F.sum("stay_between") + F.sum("stay_within")
            ).alias("stay_eta_squared"),
        )
    )


def association_rules(
    notices: DataFrame, min_support: float = 0.005, min_lift: float = 1.2
) -> DataFrame:
    """Mine association rules from attribute values to outcomes that meet `min_support` and `min_lift`.

    A case has at most one value per attribute, so a cube over the distinct combinations counts
    every itemset exactly, in one pass over the notices. Both threshold checks use decimal arithmetic.
    """
    labelled_cases = _cases_with_age(notices).withColumn("outcome", outcome_label())
    combinations = materialize(
        labelled_cases.groupBy(
            *(empty_to_null(name).alias(name) for name in ATTRIBUTES)
        ).agg(
            F.count("*").alias("total_cases"),
            *(
                count_if(col("outcome") == outcome.label).alias(outcome.count_column)
                for outcome in OUTCOMES
            ),
        ),
        "attribute-combinations",
    )
    counts_by_outcome = map_from_arrays(
        lit([outcome.label for outcome in OUTCOMES]),
        array(*(F.sum(outcome.count_column) for outcome in OUTCOMES)),
    )
    sums = (
        F.sum("total_cases").alias("total_cases"),
        counts_by_outcome.alias("by_outcome"),
    )
    has_all_values = all_of(
        (grouping(name) == 1) | isnotnull(name) for name in ATTRIBUTES
    )
    candidates = (
        combinations.cube(*ATTRIBUTES)
        .agg(*sums, has_all_values.alias("is_item_set"))
        .filter("is_item_set")
        .withColumn("all", global_aggregate(combinations, struct(*sums)))
        .select(
            concat_ws(
                " & ", *(concat(lit(f"{name}="), name) for name in ATTRIBUTES)
            ).alias("conditions"),
            "total_cases",
            "all",
            explode("by_outcome").alias("outcome", "rule_cases"),
        )
    )
    antecedent_cases, rule_cases, all_cases, outcome_cases = (
        count.cast("decimal(15,0)")
        for count in (
            col("total_cases"),
            col("rule_cases"),
            col("all.total_cases"),
            col("all.by_outcome")[col("outcome")],
        )
    )
    confidence = col("rule_cases") / col("total_cases")
    return (
        candidates.filter((col("conditions") != "") & (rule_cases > 0))
        .filter(rule_cases >= all_cases * Decimal(str(min_support)))
        .filter(
            rule_cases * all_cases
            >= antecedent_cases * outcome_cases * Decimal(str(min_lift))
        )
        .select(
            "conditions",
            "outcome",
            "total_cases",
            "rule_cases",
            confidence.alias("confidence"),
            (confidence * all_cases / outcome_cases).alias("lift"),
        )
    )


def _cases_with_age(notices: DataFrame) -> DataFrame:
    return cases(notices).withColumn("age_group", age_group())
