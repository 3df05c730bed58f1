"""Estimate the adoption odds ratio of each attribute, controlling for the others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pawledger.cleaning.clean import cases
from pawledger.functions.columns import holds
from pawledger.functions.notice import age_group, is_mixed_breed
from pawledger.functions.outcomes import is_closed, outcome_counts
from pawledger.sources.tables import literal_table
from pawledger.vocabulary import ADOPTION, AGE_BANDS, CAT, OTHER_SPECIES, UNKNOWN_AGE

_SCHEMA = "term string, odds_ratio double, total_cases bigint"
_MAX_NEWTON_STEPS = 200
_TOLERANCE = 1e-11


def compute_odds_ratios(notices: DataFrame) -> DataFrame:
    """Compute odds ratios from a logistic regression over closed cases, with a unit ridge penalty on the indicators.

    The indicators have 96 possible combinations, whose counts are sufficient statistics for the
    likelihood. One aggregation therefore replaces a scan of the notices per solver iteration.
    The result is empty unless there are both adopted and non-adopted cases.
    """
    indicators = _indicator_columns()
    count_rows = (
        cases(notices)
        .filter(is_closed())
        .withColumn("age_group", age_group())
        .groupBy(
            *(holds(condition).alias(term) for term, condition in indicators.items())
        )
        .agg(*outcome_counts([ADOPTION]))
        .collect()
    )
    table = np.array(count_rows, dtype=float).reshape(-1, len(indicators) + 2)
    design = np.insert(table[:, :-2], 0, 1.0, axis=1)
    totals = table[:, -2]
    adopted = table[:, -1]
    if not 0 < adopted.sum() < totals.sum():
        return literal_table(notices.sparkSession, [], _SCHEMA)
    odds_ratios = np.exp(_fit_ridge_logistic(design, totals, adopted))
    rows = zip(
        ["intercept", *indicators],
        odds_ratios.tolist(),
        (totals @ design).astype(int).tolist(),
    )
    return literal_table(notices.sparkSession, list(rows), _SCHEMA)


def _indicator_columns() -> dict[str, Column]:
    (baby_label, _), _, (senior_label, _) = AGE_BANDS
    return {
        "cat": col("upkindnm") == CAT,
        "other_species": col("upkindnm") == OTHER_SPECIES,
        "mixed": is_mixed_breed(),
        "baby": col("age_group") == baby_label,
        "senior": col("age_group") == senior_label,
        "unknown_age": col("age_group") == UNKNOWN_AGE,
        "female": col("sexcd") == "F",
        "neutered": col("neuteryn") == "Y",
    }


def _fit_ridge_logistic(
    design: np.ndarray, totals: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit grouped data by Newton's method, capping the step norm at 1. The intercept (column 0) is not penalised."""
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (successes - totals * probabilities) - penalty @ coefficients
        )
        hessian = (
            design.T * (totals * probabilities * (1 - probabilities))
        ) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.linalg.norm(step)
        coefficients += step / max(1.0, step_norm)
        if step_norm < _TOLERANCE:
            break
    return coefficients
