"""Helpers for parsing yyyyMMdd strings and converting timestamps to UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    floor,
    isnotnull,
    sequence,
    substring,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from pawledger.functions.columns import ColumnOrName, as_column

MICROS_PER_DAY = 86_400_000_000

_MONTH_DAY_PATTERN = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_LEAP_YEAR_PATTERN = (
    "[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
_VALID_DATE_PATTERN = (
    rf"\A(?!0000)(?:[0-9]{{4}}(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})0229)\z"
)


def is_valid_date(col_name: str) -> Column:
    """Check that the column is a valid eight-digit yyyyMMdd date in the years 1 to 9999; false for null.

    Nearly every job filters on this, so it uses a regex, which is faster than Spark's date parser.
    """
    return isnotnull(col_name) & col(col_name).rlike(_VALID_DATE_PATTERN)


def parse_date_unchecked(col_name: str) -> Column:
    """Parse a column already validated by `is_valid_date`. The result is undefined for invalid input."""
    return concat_ws(
        "-",
        substring(col_name, 1, 4),
        substring(col_name, 5, 2),
        substring(col_name, 7, 2),
    ).try_cast("date")


def parse_date(col_name: str) -> Column:
    """Parse a yyyyMMdd string column as a date, returning null if it is invalid."""
    return when(is_valid_date(col_name), parse_date_unchecked(col_name))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def add_days(timestamp: ColumnOrName, days: int) -> Column:
    """Add exactly `days` * 24 hours to a timestamp, regardless of daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + days * MICROS_PER_DAY)


def date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or null if `start` is after `end`."""
    start, end = as_column(start), as_column(end)
    return when(start <= end, sequence(start, end))
