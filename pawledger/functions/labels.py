"""Map numbers and free text to labels using ordered rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import grouping_id, when

from pawledger.functions.columns import ColumnOrName, as_column
from pawledger.functions.text import contains_any


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or `default` if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def bucketize(value: ColumnOrName, buckets: Sequence[tuple[str, int | None]]) -> Column:
    """Label a number using ascending (label, inclusive upper bound) buckets; the last is the catch-all."""
    *bounded, (last_label, _) = buckets
    return first_matching_label(
        {label: as_column(value) <= upper_bound for label, upper_bound in bounded},
        last_label,
    )


def classify_by_keywords(
    text: ColumnOrName,
    keywords: Mapping[str, Iterable[str]],
    default: str | None = None,
) -> Column:
    """Return the first label with a keyword found in the text, or `default` if none match."""
    return first_matching_label(
        {label: contains_any(text, words) for label, words in keywords.items()}, default
    )


def cube_level(
    both: str, first_only: str, second_only: str, grand_total: str
) -> Column:
    """Return an aggregate expression that labels each row's grouping set in a two-column cube."""
    return first_matching_label(
        {
            label: grouping_id() == index
            for index, label in enumerate((both, first_only, second_only))
        },
        grand_total,
    )
