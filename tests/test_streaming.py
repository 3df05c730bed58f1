"""Test that streaming jobs produce exactly-once results across failures and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pawledger.sources.tables import table_path
from pawledger.statements import has_statement
from pawledger.storage.batches import BatchTable
from pawledger.streaming.alerts import OverdueAlerts
from pawledger.streaming.jobs import JOBS
from pawledger.streaming.replay import replay
from tests.building import build_arrow_table, update, values
from tests.comparing import assert_matches_statement

STATEMENTS = {
    **{name: f"stream_{name}" for name in JOBS if has_statement(f"stream_{name}")},
    "latest_notices": "upsert_latest_notices",
    "state_history": "state_history",
    "region_counts": "refresh_region_stats",
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_resumes_after_mid_batch_failure(
    spark, tmp_path, monkeypatch, awkward_data, name
):
    def run_job():
        job = JOBS[name](spark, str(tmp_path), awkward_data)
        return replay(job, table_path(awkward_data, job.source_table))

    original_add = BatchTable.add

    def add_then_fail(table, batch_id, df):
        result = original_add(table, batch_id, df)
        if batch_id == 1:
            raise RuntimeError("stopped by the test")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(BatchTable, "add", add_then_fail)
        run_job()
    assert_matches_statement(run_job(), STATEMENTS[name], awkward_data)


def test_region_counts_handle_multiple_months_in_one_batch(
    spark, tmp_path, awkward_data
):
    job = JOBS["region_counts"](spark, str(tmp_path), awkward_data)
    counts_df = replay(job, table_path(awkward_data, job.source_table), batches=1)
    assert_matches_statement(counts_df, "refresh_region_stats", awkward_data)


def test_region_counts_restate_later_months_after_late_arriving_file(spark, tmp_path):
    job = JOBS["region_counts"](spark, f"{tmp_path}/job", "")
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    may = update(1, "a", "2024-05-02", orgnm="나")
    march = update(2, "a", "2024-03-01", orgnm="가")
    for message in (may, march, update(3, "b", "2024-04-01", orgnm="가")):
        pq.write_table(
            build_arrow_table("notice_updates", [message]),
            source_dir / f"{message['update_id']}.parquet",
        )
        counts_df = job.catch_up(str(source_dir), files_per_batch=1)
    actual = [
        (month.month, name, cases)
        for month, name, cases in values(
            counts_df, "batch_month", "orgnm", "total_cases"
        )
    ]
    assert actual == [(3, "가", 1), (4, "가", 2), (5, "가", 1), (5, "나", 1)]


def test_alert_is_raised_as_time_advances_and_retracted_by_late_update(spark, tmp_path):
    job = OverdueAlerts(spark, f"{tmp_path}/job")
    source_dir = tmp_path / "feed"
    job.compact_every = 1
    source_dir.mkdir()

    def ingest_and_get_alerts(message):
        pq.write_table(
            build_arrow_table("notice_updates", [message]),
            source_dir / f"{message['update_id']}.parquet",
        )
        return values(job.catch_up(str(source_dir), files_per_batch=1), "desertionno")

    assert ingest_and_get_alerts(update(1, "silent", "2024-03-01")) == []
    assert ingest_and_get_alerts(update(2, "other", "2024-03-21")) == [("silent",)]
    assert (
        ingest_and_get_alerts(
            update(3, "silent", "2024-03-15", "2024-04-01", processstate="종료(입양)")
        )
        == []
    )
    assert {Path(file).parent.name for file in job.courses.entries().inputFiles()} == {
        "base_1",
        "batch_2",
    }
