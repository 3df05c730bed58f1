"""Parse landed API pages: the JSON envelope, its records, and the status of each request.

A page is valid if its HTTP status is 200 and its text is a single well-formed JSON object. Its records
are the objects at `response.body.items.item`, which may be an array, a single object, or
missing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    ltrim,
    posexplode_outer,
    size,
    transform,
    when,
)

from pawledger.functions.columns import holds
from pawledger.functions.labels import first_matching_label
from pawledger.functions.text import empty_to_null
from pawledger.schema import NOTICE_COLUMNS, NOTICE_KEY, SOURCE_NAMES

FAILED_STATUSES = ("timeout", "http_error", "unparsable")

_SOURCE_NAME_BY_COLUMN = dict(zip(NOTICE_COLUMNS, SOURCE_NAMES))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Spark's JSON parsers stop after the first value. To reject trailing text, each page is wrapped in a two-element
# array that ends with a sentinel. The key is random, so page content cannot spoof the sentinel or the wrapper.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":true}}'


def record_type(columns: Sequence[str] = NOTICE_COLUMNS) -> str:
    """Build a DDL struct type with a string field for each given notice column, using its source name."""
    return (
        "struct<"
        + ", ".join(f"{_SOURCE_NAME_BY_COLUMN[name]}: string" for name in columns)
        + ">"
    )


def parse_pages(
    pages: DataFrame, element_type: str = record_type([NOTICE_KEY])
) -> DataFrame:
    """Add `records`, `record_count`, `total_count` and `page_status` to every page.

    `records` is null for a failed page. Only the fields in `element_type` are decoded, so include
    only those you need. `total_count` is the size of the full result set as reported by the page.

    Spark pushes filters on these columns below the parsing step, which parses the JSON again. Instead of
    filtering directly, use conditional aggregation, or write or cache the parsed pages.
    """
    is_object = ltrim("response_text", lit(" \t\r\n")).startswith("{")
    text = when((col("http_status") == 200) & is_object, col("response_text"))
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f",{_SENTINEL_JSON}]}}")
    )
    body_type = (
        f"struct<items: struct<item: array<{element_type}>>, totalCount: bigint>"
    )

    # Most pages match the declared schema. Only the rest are reparsed, as strings, so no type mismatch is possible.
    typed = col("_typed")
    fallback = col("_loose")
    fallback_body = col("_body")
    matches_schema = _is_valid_envelope(typed, lambda element: element[_SENTINEL_KEY])
    is_fallback_valid = _is_valid_envelope(
        fallback, lambda element: element == _SENTINEL_JSON
    )
    parsed = (
        pages.withColumn(
            "_typed",
            _parse_envelope(
                wrapped_json,
                f"struct<response: struct<body: {body_type}>, {_SENTINEL_KEY}: boolean>",
            ),
        )
        .withColumn(
            "_loose", when(~matches_schema, _parse_envelope(wrapped_json, "string"))
        )
        .withColumn(
            "_body",
            when(
                is_fallback_valid, get_json_object("response_text", "$.response.body")
            ),
        )
    )
    body = get(typed[_SENTINEL_KEY], 0)["response"]["body"]
    items = when(matches_schema, body["items"]["item"]).otherwise(
        _parse_records_leniently(fallback_body, element_type)
    )
    records = when(
        matches_schema | is_fallback_valid, array_compact(coalesce(items, array()))
    )
    total_count = when(matches_schema, body["totalCount"]).otherwise(
        from_json(fallback_body, "totalCount bigint")["totalCount"]
    )
    return (
        parsed.withColumns({"records": records, "total_count": total_count})
        .drop("_typed", "_loose", "_body")
        .withColumn(
            "record_count", coalesce(array_size("records"), lit(0)).cast("bigint")
        )
        .withColumn("page_status", _page_status())
    )


def explode_records(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per record, with the page's columns, a 1-based `record_no` and `record`."""
    # A non-outer explode would make Spark infer a filter for empty arrays, which parses the page again.
    exploded = parsed_pages.select(
        "*", posexplode_outer("records").alias("record_no", "record")
    )
    return (
        exploded.filter(isnotnull("record_no"))
        .withColumn("record_no", col("record_no") + 1)
        .drop("records")
    )


def record_columns(columns: Sequence[str] = NOTICE_COLUMNS) -> list[Column]:
    """Extract the notice columns from `record`; missing and empty values become null."""
    return [
        empty_to_null(f"record.{_SOURCE_NAME_BY_COLUMN[name]}").alias(name)
        for name in columns
    ]


def page_records(
    pages: DataFrame, columns: Sequence[str] = NOTICE_COLUMNS
) -> DataFrame:
    """Return one row per record of every valid page, with its lineage and notice columns."""
    records = explode_records(parse_pages(pages, record_type(columns)))
    return records.select(
        "page_id",
        "run_id",
        "request_year",
        "page_no",
        "record_no",
        *record_columns(columns),
    )


def _parse_envelope(wrapped_json: Column, page_type: str) -> Column:
    return from_json(
        wrapped_json,
        f"{_SENTINEL_KEY} array<{page_type}>, misfit string",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_envelope(
    envelope: Column, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Check that a page is well-formed: its wrapper parsed fully and contains one value followed by the sentinel."""
    return holds(
        envelope["misfit"].isNull()
        & (size(envelope[_SENTINEL_KEY]) == 2)
        & is_sentinel(get(envelope[_SENTINEL_KEY], 1))
    )


def _parse_records_leniently(body: Column, element_type: str) -> Column:
    def parse_item(item_type: str) -> Column:
        return from_json(body, f"items struct<item: {item_type}>")["items"]["item"]

    json_objects = F.filter(
        parse_item("array<string>"), lambda element: element.startswith("{")
    )
    records = transform(json_objects, lambda element: from_json(element, element_type))
    return coalesce(records, array(parse_item(element_type)))


def _page_status() -> Column:
    return first_matching_label(
        {
            "timeout": isnull("http_status"),
            "http_error": col("http_status") != 200,
            "unparsable": isnull("records"),
            "empty": col("record_count") == 0,
            "short": col("record_count") < col("num_rows"),
        },
        default="full",
    )
