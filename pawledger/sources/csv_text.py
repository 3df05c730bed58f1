"""Define the CSV dialect and parse whole files stored in a string column, each with its own header.

Records end in LF or CRLF, blank lines are skipped, and a leading byte-order mark is allowed. A quote opens
a value only at the start of a field, and only if another one closes it; within that value, quotes are
doubled and commas and line breaks are literal. Any other quote is an ordinary character, so a stray quote
does not corrupt other records. Spark's CSV reader applies one schema to all files, so regexes are used instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    expr,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from pawledger.functions.columns import (
    ColumnOrName,
    as_column,
    with_pushdown_barrier,
    holds,
)
from pawledger.functions.text import empty_to_null
from pawledger.schema import NOTICE_COLUMNS

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# All quantifiers are possessive, so neither long values nor malformed quoting cause backtracking.
OPENING_QUOTE = rf'(?:(?<![^,\n])|(?<=(?<![^\n]){BYTE_ORDER_MARK}))"'
QUOTED_TEXT = r'(?:[^"]++|"")*+'
_RECORD_PATTERN = rf'(?!{BYTE_ORDER_MARK}\r?(?:\n|\z))(?:[^"\r\n]++|{OPENING_QUOTE}{QUOTED_TEXT}"|"|\r(?!\n|\z))++'
_FIELD_PATTERN = rf',((?:"{QUOTED_TEXT}")?+[^,]*+)'

_LARGE_TEXT_BYTES = 8 * 1024 * 1024


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into an array of unquoted field values."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(
            field.startswith('"') & field.endswith('"') & (field != '"'), unescaped
        ).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN), 1)
    return when(as_column(record).contains('"'), transform(fields, unquote)).otherwise(
        split(record, ",")
    )


def header_names(text: ColumnOrName) -> Column:
    """Return the lowercased column names from a file's first record, or null if it has no records."""
    first_record = empty_to_null(regexp_extract(text, _RECORD_PATTERN, 0))
    return split_fields(lower(ltrim(first_record, lit(BYTE_ORDER_MARK))))


def record_count(text: ColumnOrName) -> Column:
    """Count the records in a file's text, excluding the header."""
    return greatest(regexp_count(text, lit(_RECORD_PATTERN)) - 1, lit(0)).cast("bigint")


def column_positions(header: ColumnOrName) -> Column:
    """Return the index of each notice column in the header, or -1 if it is missing."""
    names = lit(list(NOTICE_COLUMNS))
    return transform(
        names, lambda name: (array_position(as_column(header), name) - 1).cast("int")
    )


def with_header(files: DataFrame, text_column: str) -> DataFrame:
    """Add the `header` parsed from `text_column` and the `positions` of the notice columns within it."""
    return files.withColumn("header", header_names(text_column)).withColumn(
        "positions", column_positions("header")
    )


def parse_records_from_texts(files: DataFrame) -> DataFrame:
    """Explode `csv_text` into one row per `record`, with the file's other columns and those from `with_header`.

    Each file also yields one row with a null `record`, representing its header.
    """
    return _drop_record_numbers(_explode_numbered_records(files))


def csv_records(
    files: DataFrame, repartition_threshold_bytes: int = _LARGE_TEXT_BYTES
) -> DataFrame:
    """Like `parse_records_from_texts`, but repartition the records of files above `repartition_threshold_bytes`."""
    is_large = holds(octet_length("csv_text") > repartition_threshold_bytes)
    large_file_records = _explode_numbered_records(files.filter(is_large)).repartition(
        "record_no"
    )
    return parse_records_from_texts(files.filter(~is_large)).unionByName(
        _drop_record_numbers(large_file_records)
    )


def records_to_notices(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert records in the `csv_records` format to the `keep` columns followed by the notice columns.

    Columns are matched by name, ignoring case. Unknown columns are dropped; missing and empty values become null.
    """
    notice_columns = [
        expr(f"get(picked, {index}) AS {name}")
        for index, name in enumerate(NOTICE_COLUMNS)
    ]
    return (
        records.filter(isnotnull("record"))
        .select(
            *keep,
            "positions",
            with_pushdown_barrier(split_fields("record").alias("fields")),
        )
        .withColumn(
            "picked",
            transform(
                "positions", lambda position: empty_to_null(get("fields", position))
            ),
        )
        .select(*keep, with_pushdown_barrier(*notice_columns))
    )


def parse_csv_notices(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse `csv_text` into one row per record, with the file's `keep` columns followed by the notice columns."""
    return records_to_notices(csv_records(files), keep)


def _explode_numbered_records(files: DataFrame) -> DataFrame:
    records = posexplode_outer(
        regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 0)
    ).alias("record_no", "record")
    return with_header(files, "csv_text").select("*", records).drop("csv_text")


def _drop_record_numbers(records: DataFrame) -> DataFrame:
    return records.withColumn("record", when(col("record_no") > 0, col("record"))).drop(
        "record_no"
    )
