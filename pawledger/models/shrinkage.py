"""Empirical Bayes adoption rates for fair ranking: small shelters' rates shrink towards the prior mean."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit

from pawledger.cleaning.clean import cases
from pawledger.functions.numbers import percent
from pawledger.functions.outcomes import outcome_counts
from pawledger.operators.ranking import global_aggregate
from pawledger.storage.workspace import materialize
from pawledger.vocabulary import ADOPTION

# Number of rising factorial terms computed directly; beyond this, Stirling's series is accurate to 1e-13.
_EXACT_TERMS = 32

# Initial search grid for the prior strength, as natural logarithms of alpha + beta.
_LOG_STRENGTHS = np.arange(-25.0, 40.0, 0.5)


def compute_smoothed_rates(notices: DataFrame) -> DataFrame:
    """Compute each shelter's posterior mean adoption rate under a beta prior fitted to all shelters' counts.

    If there is no finite maximum likelihood estimate, as when the counts show no overdispersion, the
    prior is null and every shelter gets the overall rate.
    """
    counts = (
        cases(notices)
        .filter(isnotnull("careregno"))
        .groupBy("careregno")
        .agg(*outcome_counts([ADOPTION]))
    )
    shelters = materialize(counts, "shelter-counts")
    alpha, beta = fit_prior(shelters) or (None, None)
    if alpha is None:
        rate = global_aggregate(
            shelters, percent(F.sum("adopted"), F.sum("total_cases"))
        )
    else:
        rate = percent(col("adopted") + alpha, col("total_cases") + alpha + beta)
    return shelters.withColumns(
        {
            "prior_alpha": lit(alpha).cast("double"),
            "prior_beta": lit(beta).cast("double"),
            "smoothed_rate": rate,
        }
    )


def fit_prior(shelters: DataFrame) -> tuple[float, float] | None:
    """Return the alpha and beta that maximise the beta-binomial likelihood of `adopted` out of `total_cases`.

    The likelihood depends only on histograms of the adopted, non-adopted and total counts per shelter.
    Counts that sum to at most N have fewer than sqrt(2N) + 1 distinct values, so these histograms stay
    below half a million bins even for 10^11 cases, regardless of the number of shelters.
    """
    not_adopted = col("total_cases") - col("adopted")
    bins = (
        shelters.withColumns(
            {
                "others": not_adopted,
                "is_mixed": (col("adopted") > 0) & (not_adopted > 0),
            }
        )
        .unpivot(["is_mixed"], ["adopted", "others", "total_cases"], "kind", "cases")
        .groupBy("kind", "cases")
        .agg(count("*").alias("shelters"), bool_or("is_mixed").alias("any_mixed"))
        .collect()
    )
    if not any(row.any_mixed for row in bins):
        return None
    return _maximise_likelihood(
        *(
            _Histogram([(row.cases, row.shelters) for row in bins if row.kind == kind])
            for kind in ("adopted", "others", "total_cases")
        )
    )


class _Histogram:
    """A histogram of counts that sums log(a (a + 1) ... (a + count - 1)), and its derivative in a, over shelters."""

    def __init__(self, bins: list[tuple[int, int]]):
        counts, self._shelters = np.array(sorted(bins)).T
        self._head = np.minimum(counts, _EXACT_TERMS)
        self._tail = counts - self._head
        self.cases = float(counts @ self._shelters)

    def log_rising(self, a: float) -> float:
        low = a + _EXACT_TERMS
        high = a + _EXACT_TERMS + self._tail
        series = (
            (1 / high - 1 / low) / 12
            - (high**-3 - low**-3) / 360
            + (high**-5 - low**-5) / 1260
        )
        tail = (
            (low - 0.5) * np.log1p(self._tail / low)
            + self._tail * (np.log(high) - 1)
            + series
        )
        return self._total(np.log(a + np.arange(_EXACT_TERMS)), tail)

    def slope(self, a: float) -> float:
        low = a + _EXACT_TERMS
        high = a + _EXACT_TERMS + self._tail
        series = (
            (1 / low - 1 / high) / 2
            + (low**-2 - high**-2) / 12
            - (low**-4 - high**-4) / 120
        )
        return self._total(
            1 / (a + np.arange(_EXACT_TERMS)), np.log1p(self._tail / low) + series
        )

    def _total(self, head_terms: np.ndarray, tail: np.ndarray) -> float:
        return float(
            self._shelters @ (np.append(0.0, np.cumsum(head_terms))[self._head] + tail)
        )


def _maximise_likelihood(
    successes: _Histogram, failures: _Histogram, totals: _Histogram
) -> tuple[float, float] | None:
    """Maximise the profile likelihood over the prior strength alpha + beta; each strength has a unique optimal mean."""

    def solve_prior(log_strength: float) -> tuple[float, float]:
        strength = math.exp(log_strength)
        mean = _bisect_decreasing(
            lambda m: successes.slope(m * strength)
            - failures.slope((1 - m) * strength),
            0.0,
            1.0,
        )
        return mean * strength, (1 - mean) * strength

    def log_likelihood(log_strength: float) -> float:
        alpha, beta = solve_prior(log_strength)
        return (
            successes.log_rising(alpha)
            + failures.log_rising(beta)
            - totals.log_rising(alpha + beta)
        )

    def gradient(log_strength: float) -> float:
        alpha, beta = solve_prior(log_strength)
        return (
            alpha * successes.slope(alpha)
            + beta * failures.slope(beta)
            - (alpha + beta) * totals.slope(alpha + beta)
        )

    initial_guess = max(_LOG_STRENGTHS, key=log_likelihood)
    optimum = _bisect_decreasing(gradient, initial_guess - 0.5, initial_guess + 0.5)
    pooled_log_likelihood = sum(
        hist.cases * math.log(hist.cases / totals.cases)
        for hist in (successes, failures)
    )
    return (
        solve_prior(optimum)
        if log_likelihood(optimum) > pooled_log_likelihood + 1e-12 * totals.cases
        else None
    )


def _bisect_decreasing(
    function: Callable[[float], float], low: float, high: float
) -> float:
    """Find the root of a decreasing function by bisection."""
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if function(mid) > 0 else (low, mid)
    return (low + high) / 2
