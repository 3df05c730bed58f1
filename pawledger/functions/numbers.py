"""Helpers for extracting numbers from free text and computing ratios of counts."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    isnotnull,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    try_divide,
    when,
)

from pawledger.functions.columns import ColumnOrName, as_column


def extract_first_integer(text: ColumnOrName) -> Column:
    """Extract the first sequence of ASCII digits as a 32-bit integer; null on no match or overflow."""
    return regexp_substr(text, lit("[0-9]+")).try_cast("int")


def extract_first_decimal(text: ColumnOrName, data_type: str = "double") -> Column:
    """Extract the first sequence of digits and dots as a finite number: `5.` and `.8` parse, `3.5.1` is null."""
    number = regexp_substr(text, lit("[0-9.]+")).try_cast(data_type)
    return nullif(number, lit(float("inf")).cast(data_type))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded percentage, or null if the denominator is zero."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def percent_of_group(count_column: str, *keys: ColumnOrName) -> Column:
    """Return a count as a percentage of its group total, partitioned by `keys`. For use on aggregated rows."""
    return percent(count_column, F.sum(count_column).over(Window.partitionBy(*keys)))


def rounded_quotient(
    dividend: ColumnOrName, divisor: ColumnOrName, scale: int
) -> Column:
    """Divide two integers as decimals and round half up to `scale` places; null if the divisor is zero.

    Decimal division keeps ties such as 57 / 200 exact, which binary floating point does not.
    """
    decimal_operands = [
        as_column(number).cast("decimal(19,0)") for number in (dividend, divisor)
    ]
    return F.round(try_divide(*decimal_operands), scale)


def format_decimal(number: ColumnOrName) -> Column:
    """Format a number with two decimal places, or one if the second is zero: `0.67`, `0.5`, `2.0`."""
    formatted = format_string("%.2f", as_column(number).cast("double"))
    return when(isnotnull(number), regexp_replace(formatted, "0$", ""))
