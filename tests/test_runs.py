"""Test end-to-end pipeline runs and failure recovery."""

from pathlib import Path

import pytest

from pawledger.marts.definitions import MARTS
from pawledger.plans.journal import Journal
from pawledger.plans.runs import (
    OutputLayout,
    RunFailed,
    Step,
    fingerprint,
    run_from_csv,
    run_from_pages,
    run_steps,
)
from pawledger.sources.tables import read_table
from pawledger.statements import statement
from tests.building import column, get_file_mtimes, page, table
from tests.comparing import assert_same_rows, run_sql


def test_failed_run_resumes_without_rerunning_completed_steps(
    spark, tmp_path, awkward_data
):
    pages_df = read_table(spark, awkward_data, "api_pages")
    layout = OutputLayout(str(tmp_path))
    # An unexpected file makes the fourth step fail; it is then renamed to simulate a truncated part file.
    blocking_file = Path(layout.marts, "region_heatmap", "obstacle")
    blocking_file.parent.mkdir(parents=True)
    blocking_file.write_bytes(b"PAR1")
    with pytest.raises(RunFailed, match="region_heatmap"):
        run_from_pages(pages_df, str(tmp_path))
    assert Journal(spark, layout.journal).entries[-1].event == "failed"

    initial_mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes(tmp_path).items()
        if file != blocking_file
    }
    blocking_file.rename(blocking_file.with_name("part-00000.parquet"))
    assert column(run_from_pages(pages_df, str(tmp_path)), "finished_in_attempt") == [
        1,
        1,
        1,
        2,
        2,
        2,
        2,
        2,
    ]
    resumed_mtimes = get_file_mtimes(tmp_path)
    assert initial_mtimes.items() <= resumed_mtimes.items()
    for mart in MARTS:
        reference_sql = f"WITH notices AS ({statement('collect_notices')}) FROM ({statement(mart.name)})"
        mart_df = spark.read.parquet(f"{layout.marts}/{mart.name}")
        assert_same_rows(mart_df.collect(), run_sql(reference_sql, awkward_data)[1])

    run_from_pages(pages_df, str(tmp_path))
    assert {
        file.parent.name
        for file, _ in get_file_mtimes(tmp_path).items() - resumed_mtimes.items()
    } == {"journal"}


@pytest.fixture
def attempt(spark, tmp_path):
    """Return a runner for three marker-only steps that reports the attempt in which each step completed."""

    def make_step(name: str) -> Step:
        def write_success_marker(_) -> int:
            (tmp_path / name).mkdir(exist_ok=True)
            (tmp_path / name / "_SUCCESS").touch()
            return 1

        return Step(name, str(tmp_path / name), write_success_marker)

    steps = [make_step(name) for name in "abc"]
    return lambda source=None: column(
        run_steps(spark, steps, f"{tmp_path}/journal", source), "finished_in_attempt"
    )


def test_missing_success_marker_reruns_step_and_downstream_steps(attempt, tmp_path):
    attempt()
    (tmp_path / "b" / "_SUCCESS").unlink()
    assert attempt() == [1, 2, 2]


def test_changed_input_fingerprint_reruns_all_steps(spark, attempt):
    def fingerprint_pages(*page_ids: int) -> str:
        return fingerprint(
            table(spark, "api_pages", [page(page_id, []) for page_id in page_ids])
        )

    assert (
        attempt(fingerprint_pages(1, 2))
        == attempt(fingerprint_pages(2, 1))
        == [1, 1, 1]
    )
    assert attempt(fingerprint_pages(1, 3)) == [3, 3, 3]


def test_nothing_is_published_if_cleaning_fails(spark, tmp_path, database):
    with pytest.raises(RunFailed, match="cleaning"):
        run_from_csv(spark, f"{tmp_path}/absent", f"{tmp_path}/output", database)
    assert spark.catalog.listTables(database) == []
