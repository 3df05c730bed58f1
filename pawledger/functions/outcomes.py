"""Case outcome predicates, counts and rates derived from `processstate`.

Counts are additive and rates are not, so jobs aggregate with `outcome_counts`, roll up with
`summed_counts` and compute `outcome_rates` last. Outcomes are counted independently: a state that
matches two outcomes counts toward both, and a null state counts toward none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from pawledger.functions.columns import holds
from pawledger.functions.labels import classify_by_keywords
from pawledger.functions.numbers import percent
from pawledger.vocabulary import (
    CLOSED_PREFIX,
    MAIN_OUTCOMES,
    OTHER_OUTCOME,
    OUTCOMES,
    Outcome,
)


def has_outcome(outcome: Outcome) -> Column:
    """Check whether the state contains the outcome's keyword; false for a null state."""
    return holds(col("processstate").contains(outcome.word))


def is_closed() -> Column:
    """Check whether the state marks the case as closed; false for a null state."""
    return holds(col("processstate").startswith(CLOSED_PREFIX))


def outcome_label(outcomes: Sequence[Outcome] = OUTCOMES) -> Column:
    """Return the label of the first outcome that matches the state, or 'Other' if none match."""
    return classify_by_keywords(
        "processstate",
        {outcome.label: [outcome.word] for outcome in outcomes},
        OTHER_OUTCOME,
    )


def count_columns(outcomes: Sequence[Outcome] = MAIN_OUTCOMES) -> list[str]:
    """Return the names of the columns produced by `outcome_counts`."""
    return ["total_cases", *(outcome.count_column for outcome in outcomes)]


def outcome_counts(outcomes: Sequence[Outcome] = MAIN_OUTCOMES) -> list[Column]:
    """Return aggregate expressions for `total_cases` and the case count of each outcome."""
    per_outcome = [
        count_if(has_outcome(outcome)).alias(outcome.count_column)
        for outcome in outcomes
    ]
    return [count("*").alias("total_cases"), *per_outcome]


def outcome_flags(outcomes: Sequence[Outcome] = MAIN_OUTCOMES) -> list[Column]:
    """Return row-level 0/1 indicators with the same column names as `outcome_counts`."""
    per_outcome = [
        has_outcome(outcome).cast("int").alias(outcome.count_column)
        for outcome in outcomes
    ]
    return [lit(1).alias("total_cases"), *per_outcome]


def summed_counts(outcomes: Sequence[Outcome] = MAIN_OUTCOMES) -> list[Column]:
    """Return aggregate expressions that roll up the `outcome_counts` columns to a coarser grain."""
    return [F.sum(name).alias(name) for name in count_columns(outcomes)]


def outcome_rates(outcomes: Sequence[Outcome] = MAIN_OUTCOMES) -> list[Column]:
    """Compute the unrounded percentage of each outcome from the `outcome_counts` columns."""
    return [
        percent(outcome.count_column, "total_cases").alias(outcome.rate_column)
        for outcome in outcomes
    ]
