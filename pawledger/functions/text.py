"""String predicates, normalization and tokenization."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    translate,
    trim,
)

from pawledger.functions.columns import ColumnOrName, all_of, any_of, as_column


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def all_non_empty(*columns: ColumnOrName) -> Column:
    """Check that every column is non-null and non-empty."""
    return all_of(as_column(column) != "" for column in columns)


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords as a literal substring."""
    return any_of(as_column(text).contains(keyword) for keyword in keywords)


def normalize_spaces(text: ColumnOrName) -> Column:
    """Trim the text and collapse repeated spaces. Only U+0020 counts as a space."""
    return regexp_replace(trim(text), " {2,}", " ")


def first_word(text: ColumnOrName) -> Column:
    """Return the first token delimited by spaces (U+0020), or null if there is none."""
    return empty_to_null(substring_index(ltrim(text), " ", 1))


def extract_terms(text: ColumnOrName) -> Column:
    """Tokenize text into sequences of Hangul syllables and lowercased ASCII letters, preserving order.

    Avoids `lower` because it maps some non-ASCII characters, such as the Kelvin sign, to ASCII.
    """
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit("[가-힣a-z]+"), 0)


def bigrams(tokens: ColumnOrName) -> Column:
    """Return each pair of consecutive tokens in an array, joined by a space."""
    return regexp_extract_all(
        array_join(tokens, " "), lit(r"(?<![^ ])(?=([^ ]+ [^ ]+))"), 1
    )
