"""Plan a bin packing from the histogram of chunk lengths, whose size is independent of the corpus size.

The configuration linear program determines how often to use each configuration (a list of lengths that
fit into one sequence) to cover all chunks with the fewest sequences. It is solved by multiplicative
weights (Plotkin, Shmoys and Tardos, 1995): each length has a price, a knapsack oracle finds the most
valuable configuration, its usage is increased by a small step, and the prices of its lengths decay.
The fractional solution is then rounded, and the remaining chunks are placed by best-fit decreasing.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

Configuration = tuple[tuple[int, int], ...]
"""The contents of one sequence, as (chunk length, chunk count) pairs."""

# Approximate total number of price updates across all lengths, which bounds the running time.
_PRICE_STEPS = 2_500
_TIE_FACTOR = 1 - 1e-9


def plan_packing(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Configuration, int]]:
    """Return (configuration, sequence count) pairs that cover exactly the chunks in the histogram.

    Tries rounding with increasingly strict limits on unused capacity and picks the plan with the fewest sequences.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    solution = solve_configuration_lp(histogram, capacity)
    plans = [
        _round_solution(solution, histogram, capacity, max_slack)
        for max_slack in (capacity, capacity // 16, capacity // 256, 0)
    ]
    return min(plans, key=lambda plan: sum(count for _, count in plan))


def solve_configuration_lp(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return a fractional sequence count per configuration such that all chunks are covered."""
    steps = min(max(_PRICE_STEPS // max(len(histogram), 1), 3), 400)
    decay = 1 - 1 / (2 * math.sqrt(steps))
    steps_left = dict.fromkeys(histogram, steps)
    step_demand = {length: count / steps for length, count in histogram.items()}
    knapsack = _Knapsack(list(histogram), capacity)
    solution: dict[Configuration, float] = defaultdict(float)
    while configuration := knapsack.most_valuable():
        step_size = min(
            step_demand[length] / num_chunks for length, num_chunks in configuration
        )
        solution[configuration] += step_size
        for length, num_chunks in configuration:
            step_demand[length] -= step_size * num_chunks
            if step_demand[length] <= histogram[length] * 1e-12:
                step_demand[length] = histogram[length] / steps
                steps_left[length] -= 1
                knapsack.prices[length] *= decay if steps_left[length] else 0
    return solution


class _Knapsack:
    """Dynamic programming solver for the unbounded knapsack problem with non-increasing prices.

    `_best[c]` is the optimal value for capacity `c`, or a stale upper bound on it. Entries are
    corrected lazily, and the table is rebuilt when corrections become frequent.
    """

    def __init__(self, lengths: list[int], capacity: int):
        self.prices = np.zeros(capacity + 1)
        self.prices[lengths] = lengths
        self._lengths = sorted(lengths)
        self._capacity = capacity
        self._rebuild()

    def most_valuable(self) -> Configuration:
        """Return the best configuration, preferring longer chunks on ties; empty once all prices are 0."""
        while (lengths := self._trace()) is None:
            self._corrections += 1
            if self._corrections > len(self._lengths) // 32:
                self._rebuild()
        return tuple(sorted(Counter(lengths).items(), reverse=True))

    def _rebuild(self) -> None:
        """Rebuild the DP table from 1, 2, 4, ... copies of each length, skipping lengths dominated by shorter ones."""
        self._best = best = np.zeros(self._capacity + 1)
        self._corrections = 0
        for length, price in zip(self._lengths, self.prices[self._lengths].tolist()):
            improves_best = price * _TIE_FACTOR > best[length]
            while improves_best and length <= self._capacity:
                np.maximum(best[length:], best[:-length] + price, out=best[length:])
                length, price = 2 * length, 2 * price

    def _trace(self) -> list[int] | None:
        lengths, slack = [], self._capacity
        while self._best[slack] > 0:
            # Value of choosing each length next, longest first. A zero-priced length represents unused capacity.
            values = self.prices[slack:0:-1] + self._best[:slack]
            max_value = values.max()
            if max_value < self._best[slack] * _TIE_FACTOR:
                self._best[slack] = max_value
                return None
            length = slack - int((values >= max_value * _TIE_FACTOR).argmax())
            if self.prices[length]:
                lengths.append(length)
            slack -= length
        return lengths


def _used_capacity(configuration: Configuration) -> int:
    return sum(length * num_chunks for length, num_chunks in configuration)


def _round_solution(
    solution: Mapping[Configuration, float],
    histogram: Mapping[int, int],
    capacity: int,
    max_slack: int,
) -> list[tuple[Configuration, int]]:
    """Round all sequence counts down, then round up by largest remainder while enough chunks remain."""
    amounts = {
        config: amount
        for config, amount in solution.items()
        if capacity - _used_capacity(config) <= max_slack
    }
    floored = [
        (config, math.floor(amount / _TIE_FACTOR)) for config, amount in amounts.items()
    ]
    round_ups = [
        (config, 1)
        for config, count in sorted(
            floored, key=lambda entry: entry[1] - amounts[entry[0]]
        )
    ]
    remaining, plan = dict(histogram), Counter()
    for configuration, target_count in floored + round_ups:
        if count := min(
            target_count,
            *(remaining[length] // num_chunks for length, num_chunks in configuration),
        ):
            plan[configuration] += count
            for length, num_chunks in configuration:
                remaining[length] -= count * num_chunks
    return _best_fit_decreasing(plan, remaining, capacity)


def _best_fit_decreasing(
    plan: Mapping[Configuration, int], remaining: Mapping[int, int], capacity: int
) -> list[tuple[Configuration, int]]:
    """Add chunks, longest first, to the fullest sequences they fit in. Identical sequences are filled in one step."""
    groups = sorted(
        (capacity - _used_capacity(configuration), configuration, count)
        for configuration, count in plan.items()
    )
    for length, num_unassigned in sorted(remaining.items(), reverse=True):
        while num_unassigned:
            index = bisect_left(groups, (length,))
            slack, configuration, count = (
                groups.pop(index)
                if index < len(groups)
                else (capacity, (), num_unassigned)
            )
            num_chunks = min(slack // length, num_unassigned)
            num_filled = min(count, num_unassigned // num_chunks)
            insort(
                groups,
                (
                    slack - num_chunks * length,
                    (*configuration, (length, num_chunks)),
                    num_filled,
                ),
            )
            if configuration and num_filled < count:
                insort(groups, (slack, configuration, count - num_filled))
            num_unassigned -= num_filled * num_chunks
    return [(configuration, count) for _, configuration, count in groups]
