"""Helpers for composing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions as a comma-separated string in alphabetical order."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )


def with_pushdown_barrier(*columns: Column) -> Column:
    """Wrap named columns in a `select` expression that blocks predicate pushdown.

    Spark would otherwise inline an expensive expression at every reference in a downstream filter, or
    fuse so many operators into one generated method that the JVM no longer compiles it.
    """
    return inline(array(struct(*columns)))
