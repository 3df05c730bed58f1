"""Pipeline entry points: a full run from raw CSV and a resumable run from landed pages."""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from pawledger.cleaning.clean import clean
from pawledger.ingest.collector import collect_to_csv
from pawledger.marts.definitions import MARTS, Mart
from pawledger.marts.publishing import publish
from pawledger.plans.journal import JournalEntry, Journal
from pawledger.schema import NOTICE_SCHEMA
from pawledger.sources.csv_folder import (
    land_csv_files,
    read_csv_folder,
    read_notices_csv,
)
from pawledger.sources.tables import empty_table, literal_table
from pawledger.storage.files import Folder
from pawledger.storage.outputs import overwrite_parquet
from pawledger.storage.workspace import scratch_scope

log = logging.getLogger(__name__)


class RunFailed(RuntimeError):
    """Raised when a step fails. Later steps are not started."""


class OutputLayout:
    """The output paths of a run under a common root."""

    def __init__(self, root: str):
        self.raw = posixpath.join(root, "raw")
        self.cleaned = posixpath.join(root, "cleaned")
        self.marts = posixpath.join(root, "marts")
        self.journal = posixpath.join(root, "journal")


@dataclass(frozen=True)
class Step:
    """A step of a resumable run. `write` takes the earlier steps' row counts and returns its own."""

    name: str
    output: str
    write: Callable[[dict[str, int]], int]


def run_from_csv(
    spark: SparkSession, raw_path: str, output_path: str, database: str | None = None
) -> dict[str, DataFrame]:
    """Clean a folder of raw CSV files, build the marts from the stored table, and publish them.

    Always performs a full refresh. Returns the catalog tables by mart name, or raises `RunFailed`.
    """
    layout = OutputLayout(output_path)
    with _step_context("cleaning"), scratch_scope():
        cleaned = overwrite_parquet(
            clean(read_csv_folder(spark, raw_path)), layout.cleaned
        )
    with _step_context("publishing"):
        return publish(cleaned, layout.marts, database)


def run_from_texts(
    files: DataFrame, output_path: str, database: str | None = None
) -> dict[str, DataFrame]:
    """Like `run_from_csv`, for file contents in a `csv_text` column. Each run lands them in a new folder."""
    raw_path = posixpath.join(
        OutputLayout(output_path).raw, f"delivery-{uuid.uuid4().hex}"
    )
    with _step_context("landing"):
        land_csv_files(files, raw_path)
    return run_from_csv(files.sparkSession, raw_path, output_path, database)


def run_from_pages(pages: DataFrame, output_path: str) -> DataFrame:
    """Collect and clean notices and build the marts, resuming any interrupted attempt.

    If the landed pages have changed since then, the run starts over. Returns the `run_steps` report.
    """
    layout = OutputLayout(output_path)
    return run_steps(
        pages.sparkSession,
        steps_from_pages(pages, layout),
        layout.journal,
        fingerprint(pages),
    )


def fingerprint(pages: DataFrame) -> str:
    """Return a fingerprint that changes when requests are added or replaced. Response bodies are not read."""
    count, digest = pages.agg(
        F.count("*"), bit_xor(xxhash64("page_id", "fetched_at"))
    ).first()
    return f"{count} pages, digest {digest}"


def steps_from_pages(pages: DataFrame, layout: OutputLayout) -> list[Step]:
    """Build the eight steps from landed pages to marts. Downstream steps read the stored output of earlier ones."""
    spark = pages.sparkSession

    def write_cleaned(row_counts: dict[str, int]) -> int:
        raw = (
            read_notices_csv(spark, layout.raw)
            if row_counts["collect_notices"]
            else empty_table(spark, NOTICE_SCHEMA)
        )
        return overwrite_parquet(clean(raw), layout.cleaned).count()

    def build_mart_step(mart: Mart) -> Step:
        path = posixpath.join(layout.marts, mart.name)
        return Step(
            mart.name,
            path,
            lambda _: mart.store(spark.read.parquet(layout.cleaned), path).count(),
        )

    return [
        Step(
            "collect_notices",
            layout.raw,
            lambda _: collect_to_csv(pages, layout.raw).rows,
        ),
        Step("clean_notices", layout.cleaned, write_cleaned),
        *map(build_mart_step, MARTS),
    ]


def run_steps(
    spark: SparkSession,
    steps: Sequence[Step],
    journal_path: str,
    source: str | None = None,
) -> DataFrame:
    """Run the steps in order, resuming from the first unfinished one.

    A step is skipped if the journal marks it finished for the same `source` and its output is still
    complete; partial output is overwritten. Returns each step's row count and the attempt that
    finished it, or raises `RunFailed`.
    """
    journal = Journal(spark, journal_path)
    attempt = journal.next_attempt()
    step_names = [step.name for step in steps]
    for step in steps:
        row_counts = {
            name: entry.rows
            for name, entry in journal.finished(step_names, source).items()
        }
        # A step that produced no rows may not have written any output.
        if step.name in row_counts and (
            row_counts[step.name] == 0 or Folder(spark, step.output).is_complete()
        ):
            continue
        journal.record(JournalEntry(attempt, "started", step.name))
        try:
            with _step_context(step.name):
                row_count = step.write(row_counts)
        except RunFailed as error:
            journal.record(
                JournalEntry(attempt, "failed", step.name, error=str(error.__cause__))
            )
            raise
        journal.record(JournalEntry(attempt, "finished", step.name, row_count, source))
    journal.record(JournalEntry(attempt, "completed"))

    finished = journal.finished(step_names, source)
    report = [
        (step_no, name, finished[name].attempt, finished[name].rows)
        for step_no, name in enumerate(step_names, start=1)
    ]
    return literal_table(
        spark,
        report,
        "step_no int, step_name string, finished_in_attempt int, row_count bigint",
    )


@contextmanager
def _step_context(name: str) -> Iterator[None]:
    log.info("step %s started", name)
    try:
        yield
    except Exception as error:
        raise RunFailed(f"step {name} failed: {error}") from error
    log.info("step %s finished", name)
