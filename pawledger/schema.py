"""Column names and schemas of the source tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Notice field names as they appear in the public API and the raw CSV headers.
# The last three are missing from the legacy 22-column layout.
SOURCE_NAMES = (
    "desertionNo",
    "happenDt",
    "happenPlace",
    "kindNm",
    "colorNm",
    "age",
    "weight",
    "sexCd",
    "neuterYn",
    "specialMark",
    "noticeNo",
    "noticeSdt",
    "noticeEdt",
    "processState",
    "careNm",
    "careTel",
    "careAddr",
    "orgNm",
    "chargeNm",
    "officetel",
    "filename",
    "popfile",
    "happenYear",
    "careRegNo",
    "upKindNm",
)

# Table columns use the same names in lowercase.
NOTICE_COLUMNS = tuple(name.lower() for name in SOURCE_NAMES)
OLD_LAYOUT_COLUMNS = NOTICE_COLUMNS[:-3]
NOTICE_KEY = "desertionno"

# Names, phone numbers, addresses and photo URLs, which are not attributes of the animal.
CONTACT_COLUMNS = (
    "carenm",
    "caretel",
    "careaddr",
    "chargenm",
    "officetel",
    "filename",
    "popfile",
)


def text_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema with every column typed as string, so that IDs keep their leading zeros."""
    return ", ".join(f"{name} string" for name in columns)


NOTICE_SCHEMA = text_schema(NOTICE_COLUMNS)

TABLE_SCHEMAS = {
    "notices": NOTICE_SCHEMA,
    "notice_updates": f"update_id bigint, received_at timestamp, changed_at timestamp, {NOTICE_SCHEMA}",
    "api_pages": (
        "page_id bigint, run_id bigint, request_year int, page_no int, num_rows int, "
        "fetched_at timestamp, http_status int, response_text string"
    ),
    "csv_files": "file_id bigint, file_name string, written_at timestamp, csv_text string",
    "shelters": "careregno string, carenm string, caretel string, careaddr string, orgnm string, capacity int",
    "jurisdictions": "orgnm string, province string, population bigint",
    "holiday_periods": "period_id bigint, period_name string, period_kind string, start_date date, end_date date",
    "trait_rules": "rule_id bigint, priority int, trait string, keyword string",
    "found_reports": "report_id bigint, reported_at timestamp, orgnm string, happenplace string",
}


class SchemaError(ValueError):
    """Raised when a table does not match a job's expected input or output schema."""


def require_columns(df: DataFrame, required: Iterable[str], job_name: str) -> None:
    """Raise a `SchemaError` listing any required columns missing from `df`. Matching is case-insensitive."""
    available = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in available]
    if missing:
        raise SchemaError(
            f"{job_name} needs columns that its input lacks: {', '.join(missing)}"
        )
