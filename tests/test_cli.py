"""Test the CLI in-process, using the shared test SparkSession."""

import json
import re
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from pawledger.cli import main
from pawledger.marts.definitions import MARTS
from pawledger.registry import all_queries
from pawledger.schema import SOURCE_NAMES
from tests.building import (
    csv_file,
    csv_text,
    build_api_response,
    notice,
    table,
    update,
    values,
    write_data_folder,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def raw(tmp_path):
    rows = [
        notice("01", kindnm="[고양이] 샴", processstate="종료(입양)"),
        notice("02", noticeedt=None),
    ]
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    legacy_csv = csv_text(
        [SOURCE_NAMES[:22], *(list(row.values())[:22] for row in rows)]
    )
    (raw_dir / "animals.csv").write_text(legacy_csv, encoding="utf-8-sig")
    return raw_dir


def test_list_prints_all_query_descriptions(run):
    stdout = run("list")
    assert "--set baseline_days=28" in stdout
    descriptions = dict(re.findall(r"^  (\w+) +(.*)", stdout, re.MULTILINE))
    assert descriptions == {
        name: query.__doc__ for name, query in all_queries().items()
    }


def test_readme_matches_query_docstrings():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, query in all_queries().items()
        if f"| `{name}` | {query.__doc__} |" not in readme
    ] == []


def test_run_publishes_from_raw_csv(spark, run, raw, tmp_path, database):
    assert "hive_legal_zone_stats: 1 rows" in run(
        "run", raw, tmp_path / "output", "--database", database
    )
    assert values(spark.table(f"{database}.hive_region_stats")) == [
        ("가도 나시", 1, "100.00", "0.00", "0.00", None)
    ]


def test_clean_and_publish_as_separate_steps(spark, run, raw, tmp_path, database):
    stdout = run(
        "clean",
        raw,
        tmp_path / "cleaned",
        "--backfill",
        "--quarantine",
        tmp_path / "rejected",
    )
    assert stdout.splitlines() == ["1 rows quarantined", "1 rows cleaned"]
    run(
        "publish",
        tmp_path / "cleaned",
        tmp_path / "marts",
        "--database",
        database,
        "--unknown-ages-apart",
    )
    assert values(
        spark.table(f"{database}.hive_kind_stats"), "upkindnm", "age_group"
    ) == [("고양이", "Baby(0-2)")]


def test_profile_flags_ids_that_lose_leading_zeros_under_schema_inference(
    spark, run, raw, tmp_path
):
    run("profile", raw, "--save", tmp_path / "profile")
    leading_zeros_df = spark.read.parquet(f"{tmp_path}/profile").filter(
        "leading_zero_values > 0"
    )
    assert values(leading_zeros_df, "column_name", "row_count", "column_count") == [
        ("desertionno", 2, 22)
    ]


def test_audit_collect_and_append_read_page_files(run, tmp_path):
    (tmp_path / "2024_1.json").write_text(
        json.dumps(
            json.loads(build_api_response({"item": {"desertionNo": "01"}})), indent=2
        )
    )
    assert "short|" in run("audit", tmp_path, "--json-page-size", 10)
    assert "misses the target of 100 MB" in run(
        "collect", tmp_path, tmp_path / "raw", "--json-page-size", 10
    )
    assert (
        run("append", tmp_path, tmp_path / "table", "--json-page-size", 10)
        == "1 notices added\n"
    )


def test_query_saves_full_result(spark, run, tmp_path, small_data):
    run("query", "top_regions", small_data, "--save", tmp_path, "--show", 1)
    assert spark.read.parquet(str(tmp_path)).count() == 15


def test_query_parameters_are_parsed_and_validated(spark, run, tmp_path, caplog):
    data_dir = write_data_folder(
        tmp_path, notice_updates=[update(1, "recent", "2024-03-01")]
    )
    assert "recent|" in run(
        "query", "snapshot_diff", data_dir, "--set", "since=2024-03-01"
    )
    assert "recent|" not in run(
        "query", "snapshot_diff", data_dir, "--set", "since=2024-03-01T09:01+09:00"
    )
    assert main(["query", "top_regions", data_dir, "--set", "kk=3"]) == 1
    assert "top_regions has no parameter kk" in caplog.text


def test_stream_reads_from_data_directory(spark, run, tmp_path):
    messages = [
        update(1, "returned", "2024-03-01", processstate="종료(입양)"),
        update(2, "returned", "2024-03-09"),
    ]
    table(spark, "notice_updates", messages).write.parquet(
        f"{tmp_path}/notice_updates.parquet"
    )
    assert "returned|" in run(
        "stream", "failed_adoptions", tmp_path, tmp_path / "state"
    )


def test_failed_job_returns_exit_code_one(spark, tmp_path, caplog):
    assert main(["run", f"{tmp_path}/absent", f"{tmp_path}/output"]) == 1
    assert "step cleaning failed" in caplog.text


@pytest.mark.parametrize("name", ["publish_marts", "run_all_marts"])
def test_published_tables_persist_after_command_exits(spark, run, tmp_path, name):
    rows = [notice(processstate="종료(입양)")]
    run(
        "query",
        name,
        write_data_folder(tmp_path, notices=rows, csv_files=[csv_file(1, rows)]),
    )
    assert [len(spark.table(mart.table_name).collect()) for mart in MARTS] == [1] * len(
        MARTS
    )


def test_model_persists_in_output_directory(run, tmp_path):
    run(
        "query",
        "adoption_model",
        write_data_folder(tmp_path),
        "--output",
        tmp_path / "output",
    )
    (model_path,) = tmp_path.glob("output/adoption-model-*")
    assert PipelineModel.load(str(model_path)).stages


def test_files_command_distinguishes_input_files_from_ignored_files(run, raw):
    (raw / "animals.csv.bak").write_text("age")
    stdout = run("files", raw).replace(" ", "")
    assert (
        "|animals.csv.bak|3|false|NULL|" in stdout
        and "|true|2|0|careregno,happenyear,upkindnm|0|" in stdout
    )
