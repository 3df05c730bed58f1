"""Tests for ingesting landed API pages into the raw CSV delivery and the raw table."""

import pytest
from pyspark.errors import PySparkException

from pawledger.ingest.collector import collect_to_csv, pages_to_read
from pawledger.ingest.deliveries import check_volume, copies, file_sizes_from_text
from pawledger.ingest.page_log import pages_to_refetch, request_log
from pawledger.ingest.raw_table import RawTable
from pawledger.sources.csv_folder import read_notices_csv
from pawledger.sources.page_files import read_page_files
from pawledger.sources.pages import page_records, parse_pages
from tests.building import (
    parse_utc,
    csv_file,
    build_api_response,
    get_file_mtimes,
    notice,
    page,
    table,
    values,
)


def test_request_log_classifies_every_page_status(spark):
    # Synthetic responses; the unparsable ones are intentionally malformed.
    pages = [
        page(1, ["a", "b"]),
        page(2, build_api_response({"item": {"desertionNo": "c"}})),
        page(3, build_api_response("")),
        page(4, build_api_response({"item": []})[:-1]),
        page(5, "<fault/>"),
        page(6, ["d"], http_status=500),
        page(7, None, http_status=None),
    ]
    assert values(
        request_log(table(spark, "api_pages", pages)),
        "page_id",
        "page_status",
        "running_total",
    ) == [
        (1, "full", 2),
        (2, "short", 3),
        (3, "empty", 3),
        (4, "unparsable", 3),
        (5, "unparsable", 3),
        (6, "http_error", 3),
        (7, "timeout", 3),
    ]


def test_parses_all_valid_response_shapes_and_rejects_malformed_pages(spark):
    # Synthetic responses with a duplicate key; the invalid variants add trailing content.
    item_shapes = [
        {"item": [{"age": "1"}]},
        {"item": {"age": "1"}},
        {"item": [7, {"age": "1"}, "x", None]},
        "",
    ]
    valid = [
        '\n {"code":1,"code":2,' + build_api_response(shape)[1:] + " "
        for shape in item_shapes
    ]
    invalid = [
        text + suffix
        for text in valid
        for suffix in ('],"x":[1', "]}", ",{}", " x", "}")
    ] + ['"{}"', "[{}]", "null", ""]
    log_df = request_log(
        table(
            spark, "api_pages", [page(*entry) for entry in enumerate(valid + invalid)]
        )
    )
    expected_statuses = [
        "short",
        "short",
        "short",
        "empty",
        *["unparsable"] * len(invalid),
    ]
    assert values(log_df, "page_id", "page_status") == list(
        enumerate(expected_statuses)
    )


def test_record_values_are_parsed_as_untrimmed_strings(spark):
    record = {
        "desertionNo": 7,
        "age": "",
        "weight": None,
        "KINDNM": "other case",
        "orgNm": " 가도 ",
        "new": [1],
    }
    records_df = page_records(
        table(spark, "api_pages", [page(1, build_api_response({"item": record}))])
    )
    assert values(records_df, "desertionno", "age", "weight", "kindnm", "orgnm") == [
        ("7", None, None, None, " 가도 ")
    ]


def test_pagination_stops_at_first_missing_failed_or_short_page(spark):
    full_page = ["a", "b"]
    requests_by_run = {
        1: [(1, full_page), (3, full_page)],
        2: [(1, full_page), (2, ["a"]), (3, full_page)],
        3: [
            (1, "<fault/>"),
            (1, full_page),
            (2, full_page),
            (2, "<fault/>"),
            (3, full_page),
        ],
        4: [(2, full_page)],
    }
    pages = [
        page(run_id * 10 + attempt, content, run_id=run_id, page_no=page_no)
        for run_id, requests in requests_by_run.items()
        for attempt, (page_no, content) in enumerate(requests)
    ]
    assert values(pages_to_read(parse_pages(table(spark, "api_pages", pages)))) == [
        (10,),
        (20,),
        (21,),
        (31,),
    ]


def test_collector_reads_page_files_in_numeric_order_and_reports_volume(
    spark, tmp_path
):
    landing_dir = tmp_path / "pages"
    raw_dir = tmp_path / "raw"
    landing_dir.mkdir()
    for page_no in range(1, 11):
        keys = ["twice" if page_no in (2, 10) else "often", None]
        (landing_dir / f"2024_{page_no}.json").write_text(
            page(page_no, keys)["response_text"]
        )
    delivery = collect_to_csv(
        read_page_files(spark, str(landing_dir), page_size=2),
        str(raw_dir),
        target_mb=0.0001,
    )
    stored_rows = values(read_notices_csv(spark, str(raw_dir)), "desertionno", "age")
    assert stored_rows == [(None, "page 1"), ("often", "page 1"), ("twice", "page 2")]
    assert (delivery.rows, delivery.size_bytes) == (
        3,
        sum(file.stat().st_size for file in raw_dir.glob("part-*")),
    )
    assert delivery.meets_target

    mtimes_before = get_file_mtimes(raw_dir)
    empty_delivery = collect_to_csv(
        table(spark, "api_pages", [page(1, [])]), str(raw_dir), target_mb=0
    )
    assert (
        empty_delivery.rows,
        empty_delivery.meets_target,
        get_file_mtimes(raw_dir),
    ) == (0, False, mtimes_before)


def test_invalid_page_file_name_raises(spark, tmp_path):
    (tmp_path / "latest.json").write_text("{}")
    with pytest.raises(PySparkException, match="latest.json is not named"):
        read_page_files(spark, str(tmp_path)).collect()


def test_refetch_lists_all_missing_pages_for_high_volume_year(spark):
    first_page = page(1, build_api_response({"item": [{}, {}]}, total_count=50_001))
    missing_pages = values(
        pages_to_refetch(table(spark, "api_pages", [first_page])), "page_no"
    )
    assert missing_pages == [(page_no,) for page_no in range(2, 25_002)]


def test_append_new_is_idempotent(spark, tmp_path):
    pages_df = table(spark, "api_pages", [page(2, ["1", None]), page(1, ["01", "1"])])
    raw_table = RawTable(spark, str(tmp_path))
    raw_table.load(table(spark, "notices", [notice("01"), notice("01"), notice(None)]))
    assert values(raw_table.append_new(pages_df), "page_id", "desertionno") == [
        (1, "1")
    ]
    reopened_table = RawTable(spark, str(tmp_path))
    assert reopened_table.append_new(pages_df).isEmpty()
    assert values(reopened_table.read(), "desertionno") == [
        (None,),
        ("01",),
        ("01",),
        ("1",),
    ]


@pytest.mark.parametrize(
    ("content", "passed"), [([notice(specialmark="two\nlines")], True), ([], False)]
)
def test_volume_check_requires_at_least_one_record(spark, content, passed):
    file = csv_file(1, content)
    size_bytes = len(file["csv_text"].encode())
    result_df = check_volume(
        file_sizes_from_text(table(spark, "csv_files", [file])),
        target_mb=size_bytes / 2**20,
    )
    assert values(result_df) == [
        (1, len(content), size_bytes, size_bytes / 2**20, passed)
    ]


def test_duplicate_files_reference_earliest_written_file(spark):
    earliest = csv_file(3, [notice()] * 2) | {"written_at": parse_utc("2026-01-01")}
    files = [
        csv_file(1, [notice()] * 2),
        csv_file(2, [notice()]),
        earliest,
        csv_file(4, []),
        csv_file(5, []),
    ]
    assert values(copies(table(spark, "csv_files", files))) == [(1, "1.csv", 3, 2)]
