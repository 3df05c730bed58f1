"""Tests for raw CSV reading and writing, using Python's csv module as the reference."""

import csv
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from pawledger.ingest.deliveries import (
    audit_folder,
    check_volume,
    file_sizes_from_records,
    profile_records,
)
from pawledger.schema import NOTICE_COLUMNS, SOURCE_NAMES
from pawledger.sources.csv_folder import (
    land_csv_files,
    read_csv_folder,
    read_csv_records,
    read_notices_csv,
    write_notices_csv,
)
from pawledger.sources.csv_text import (
    BYTE_ORDER_MARK,
    parse_csv_notices,
    csv_records,
    records_to_notices,
)
from tests.awkward import generate_edge_case_tables
from tests.building import csv_file, csv_text, get_file_mtimes, notice, table, values
from tests.comparing import assert_matches_statement, assert_same_rows

# Fragments for building synthetic remarks that cover CSV parsing edge cases.
_CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\n\n",
    "\\",
    " ",
    "\t",
    "NULL",
    "#",
    "온순",
    "🐾",
]


def generate_edge_case_notices(count: int) -> list[dict]:
    rng = Random(count)

    def random_text() -> str | None:
        return "".join(rng.choices(_CSV_FRAGMENTS, k=rng.choice([0, 1, 3, 40]))) or None

    return [
        notice(f"{i:04d}", specialmark=random_text(), upkindnm=random_text())
        for i in range(count)
    ]


def as_rows(notices):
    return [tuple(row.values()) for row in notices]


@pytest.fixture
def two_layouts(tmp_path):
    notices = generate_edge_case_notices(120)
    reversed_layout = [[*(name.upper() for name in reversed(SOURCE_NAMES)), "memo"]]
    reversed_layout += [[*reversed(row.values()), "unknown"] for row in notices[20:]]
    texts = [csv_file(0, notices[:20])["csv_text"], csv_text(reversed_layout, "\r\n")]
    for i, text in enumerate(texts):
        (tmp_path / f"raw {i}.csv").write_bytes(text.encode())
    return notices, texts


@pytest.mark.parametrize(
    "spread_above_bytes", [10**9, 10_000], ids=["none spread", "one spread"]
)
def test_parses_csv_files_stored_in_table(spark, two_layouts, spread_above_bytes):
    notices, texts = two_layouts
    files_df = table(
        spark,
        "csv_files",
        [csv_file(*entry) for entry in enumerate([*texts, "", BYTE_ORDER_MARK])],
    )
    assert_same_rows(
        records_to_notices(csv_records(files_df, spread_above_bytes)).collect(),
        as_rows(notices),
    )


@pytest.mark.parametrize(
    "split_above_bytes",
    [10**9, 10_000, 0],
    ids=["none split", "one split", "both split"],
)
def test_reads_folder_with_split_boundaries_inside_values(
    spark, tmp_path, set_option, monkeypatch, two_layouts, split_above_bytes
):
    monkeypatch.setattr("pawledger.sources.csv_lines._LINES_PER_STRETCH", 7)
    set_option("spark.sql.files.maxPartitionBytes", 1_500)
    notices, _ = two_layouts
    assert_same_rows(
        read_csv_folder(spark, f"{tmp_path}/*.csv", split_above_bytes).collect(),
        as_rows(notices),
    )


def test_parses_quoted_values_at_end_of_crlf_records(spark, tmp_path):
    notices = generate_edge_case_notices(80)
    (tmp_path / "raw.csv").write_bytes(
        csv_text([SOURCE_NAMES, *as_rows(notices)], "\r\n").encode()
    )
    assert_same_rows(read_csv_folder(spark, str(tmp_path)).collect(), as_rows(notices))


def test_malformed_files_do_not_raise_or_affect_other_files(spark, tmp_path):
    # Synthetic files, most of them intentionally malformed.
    texts = [
        "desertionNo,age\n01,1\n",
        '\r\n\n"memo\nline",desertionNo\nx,02',
        'desertionNo,age\nx,"never closed\ny,2\n',
        "desertionNo,desertionNo\nx,y\n",
        "desertionNo\n",
        "\n",
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    assert {("01", "1"), ("02", None)} <= set(
        values(read_csv_folder(spark, str(tmp_path)), "desertionno", "age")
    )


def read_with_all_readers(spark, folder, texts):
    files_df = table(
        spark, "csv_files", [csv_file(*entry) for entry in enumerate(texts)]
    )
    land_csv_files(files_df, str(folder))
    dfs = [
        parse_csv_notices(files_df),
        read_csv_folder(spark, str(folder)),
        read_csv_folder(spark, str(folder), 0),
    ]
    return [values(df, "desertionno", "specialmark", "age") for df in dfs]


def test_all_readers_treat_stray_quotes_as_literals(spark, tmp_path):
    rows = [
        ("01", '5" cut', "1"),
        ("02", "ok", "2"),
        ("03", "ok", "3"),
        ("04", '2" scar', "4"),
        ("05", 'a""b', "5"),
    ]
    rows += [("06", '"never closed', "6"), ("07", "ok", "7")]
    text = "\n".join(["desertionNo,specialMark,age", *map(",".join, rows)])
    assert read_with_all_readers(spark, tmp_path, [text]) == [rows] * 3


def test_all_readers_agree_on_fuzzed_input(spark, tmp_path, set_option, monkeypatch):
    # Synthetic files of random characters, nearly all with malformed quoting.
    monkeypatch.setattr("pawledger.sources.csv_lines._LINES_PER_STRETCH", 3)
    set_option("spark.sql.files.openCostInBytes", 0)
    set_option("spark.sql.files.maxPartitionBytes", 400)
    rng = Random(1)
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "개",
        BYTE_ORDER_MARK,
    ]
    headers = [
        "desertionNo,specialMark,age\n",
        f'{BYTE_ORDER_MARK}"x\n",age,desertionNo\r\n',
    ]
    headers += [f"{BYTE_ORDER_MARK}\nage,"]
    texts = [
        rng.choice(headers) + "".join(rng.choices(fragments, k=size))
        for size in [*range(60), 1_000, 3_000]
    ]
    table_rows, whole_file_rows, split_file_rows = read_with_all_readers(
        spark, tmp_path, texts
    )
    assert len(table_rows) > 500 and table_rows == whole_file_rows == split_file_rows


def test_non_csv_files_in_raw_folder_are_listed_but_not_read(spark, tmp_path):
    files = {
        "a 1+.csv": "desertionNo,memo\n01,x\n02\n03,x,y\n",
        "empty.csv": "",
        "a.csv.bak": "age\n1\n",
        "b.CSV": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    mtimes_before = get_file_mtimes(tmp_path)
    all_columns = ",".join(sorted(NOTICE_COLUMNS))
    assert values(read_csv_folder(spark, str(tmp_path)), "desertionno") == [
        ("01",),
        ("02",),
        ("03",),
    ]
    assert values(audit_folder(spark, str(tmp_path))) == [
        ("a 1+.csv", 32, True, 3, 2, all_columns.replace("desertionno,", ""), 1),
        ("a.csv.bak", 6, False, None, None, None, None),
        ("b.CSV", 0, False, None, None, None, None),
        ("empty.csv", 0, True, 0, 0, all_columns, 0),
    ]
    with pytest.raises(FileExistsError):
        land_csv_files(table(spark, "csv_files", [csv_file(1, "")]), str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_folder_profile_and_volume_match_table(spark, tmp_path, awkward_data):
    for file in generate_edge_case_tables()["csv_files"]:
        (tmp_path / file["file_name"]).write_bytes(file["csv_text"].encode())
    records_df = read_csv_records(spark, str(tmp_path))
    assert_matches_statement(profile_records(records_df), "raw_profile", awkward_data)
    assert_matches_statement(
        check_volume(file_sizes_from_records(records_df)), "volume_gate", awkward_data
    )


@pytest.mark.parametrize("byte_order_mark", [False, True])
def test_export_round_trips_through_python_csv_reader(spark, tmp_path, byte_order_mark):
    notices, path = [
        *generate_edge_case_notices(60),
        notice("#1", specialmark="a\rb", upkindnm="\r"),
    ], tmp_path / "export"
    write_notices_csv(table(spark, "notices", [notice("replaced")]), str(path))
    write_notices_csv(table(spark, "notices", notices), str(path), byte_order_mark)
    actual_rows = []
    for file in path.glob("part-*"):
        assert (
            file.read_text(encoding="utf-8").startswith(BYTE_ORDER_MARK)
            == byte_order_mark
        )
        with file.open(encoding="utf-8-sig", newline="") as stream:
            header, *records = csv.reader(stream)
        assert header == list(SOURCE_NAMES)
        actual_rows += [[value or None for value in record] for record in records]
    assert_same_rows(actual_rows, as_rows(notices))


def test_export_preserves_all_null_and_all_empty_rows(spark, tmp_path):
    blank_rows = [dict.fromkeys(NOTICE_COLUMNS, value) for value in (None, "")]
    write_notices_csv(table(spark, "notices", blank_rows), str(tmp_path))
    assert values(read_notices_csv(spark, str(tmp_path))) == as_rows(blank_rows[:1]) * 2


def test_export_splits_large_partition_for_parallel_reads(spark, tmp_path, set_option):
    set_option("spark.sql.files.maxPartitionBytes", "1m")
    remark = 'a "quoted",\r\nremark'
    keys_df = spark.range(120_000, numPartitions=1).select(
        col("id").cast("string").alias("desertionno")
    )
    df = keys_df.crossJoin(
        table(spark, "notices", [notice(specialmark=remark)]).drop("desertionno")
    ).coalesce(1)
    write_notices_csv(df, str(tmp_path), byte_order_mark=True)
    actual_df = read_notices_csv(spark, str(tmp_path))
    assert values(actual_df.groupBy(spark_partition_id()).count(), "count") == [
        (20_000,),
        (50_000,),
        (50_000,),
    ]
    assert df.exceptAll(actual_df).isEmpty()
    headers = [
        file.read_text(encoding="utf-8").partition("\n")[0]
        for file in tmp_path.glob("part-*")
    ]
    assert headers == [BYTE_ORDER_MARK + ",".join(SOURCE_NAMES)] * 3


def test_export_respects_session_max_records_per_file(spark, tmp_path, set_option):
    set_option("spark.sql.files.maxRecordsPerFile", 10)
    notices = generate_edge_case_notices(40)
    write_notices_csv(table(spark, "notices", notices).coalesce(1), str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) == 4
    assert_same_rows(read_notices_csv(spark, str(tmp_path)).collect(), as_rows(notices))
