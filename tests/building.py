"""Helpers for building small input tables of synthetic test data."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pawledger.schema import NOTICE_COLUMNS, SOURCE_NAMES, TABLE_SCHEMAS
from pawledger.sources.tables import table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def notice(key: str | None = "1", **values: str | None) -> dict:
    """Build a valid notice for a dog in care, overriding the defaults with `values`."""
    defaults = {
        "desertionno": key,
        "happendt": "20240301",
        "happenyear": "2024",
        "happenplace": "가람길 1 공원",
        "upkindnm": "개",
        "kindnm": "믹스견",
        "colornm": "흰색",
        "age": "2022(년생)",
        "weight": "4(Kg)",
        "sexcd": "M",
        "neuteryn": "N",
        "noticesdt": "20240301",
        "noticeedt": "20240311",
        "processstate": "보호중",
        "orgnm": "가도 나시",
        "careregno": "01",
    }
    return {**dict.fromkeys(NOTICE_COLUMNS), **defaults, **values}


def update(
    update_id: int,
    key: str | None,
    changed: str | None,
    received: str | None = None,
    **values,
) -> dict:
    """Build a change feed message. The `received` timestamp defaults to `changed`."""
    timestamps = {
        "changed_at": changed and parse_utc(changed),
        "received_at": parse_utc(received or changed),
    }
    return {"update_id": update_id, **timestamps, **notice(key, **values)}


def build_api_response(items, total_count=0) -> str:
    """Wrap `items` in the API's JSON response envelope."""
    return json.dumps(
        {"response": {"body": {"items": items, "totalCount": total_count}}},
        ensure_ascii=False,
    )


def page(page_id: int, content: Sequence[str | None] | str | None, **values) -> dict:
    """Build an API page (page size 2) from raw text or record keys. Generated records store the page ID in `age`."""
    if isinstance(content, list):
        content = build_api_response(
            {
                "item": [
                    {"desertionNo": key, "age": f"page {page_id}"} for key in content
                ]
            }
        )
    request = {
        "run_id": 1,
        "request_year": 2024,
        "page_no": page_id,
        "num_rows": 2,
        "fetched_at": parse_utc("2026-01-05"),
    }
    return {
        "page_id": page_id,
        **request,
        "http_status": 200,
        "response_text": content,
        **values,
    }


def csv_text(rows: Iterable[Sequence[str | None]], line_terminator: str = "\n") -> str:
    """Serialize rows with the standard library's CSV writer."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def csv_file(file_id: int, content: Sequence[dict] | str) -> dict:
    """Build a `csv_files` row from raw CSV text or a sequence of notices."""
    if not isinstance(content, str):
        content = "\N{BYTE ORDER MARK}" + csv_text(
            [SOURCE_NAMES, *(row.values() for row in content)]
        )
    return {
        "file_id": file_id,
        "file_name": f"{file_id}.csv",
        "written_at": parse_utc("2026-01-05"),
        "csv_text": content,
    }


def build_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        list(rows), pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(build_arrow_table(table_name, rows))


def write_data_folder(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under `directory`, for detecting writes."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only `columns`."""
    return sorted(
        map(tuple, df.select(*columns or "*").collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values in row order."""
    return [row[name] for row in df.collect()]
