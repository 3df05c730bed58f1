"""Backfill a streaming job's results by replaying a static table."""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import DataFrame

from pawledger.storage.files import Folder
from pawledger.storage.outputs import overwrite_writer
from pawledger.streaming.base import StreamJob


def replay(job: StreamJob, table_path: str, batches: int = 3) -> DataFrame:
    """Stream a Parquet table through the job in about `batches` micro-batches and return the result.

    Micro-batches consist of whole files. A directory with enough files is read in place; other inputs are
    first split into a staging copy. The copy is kept under the job's path so an interrupted replay can resume.
    """
    source_df = job.spark.read.parquet(table_path)
    num_files = len(source_df.inputFiles())
    if num_files >= batches and not Folder(job.spark, table_path).is_file():
        return job.catch_up(table_path, math.ceil(num_files / batches))
    staging_dir = Folder(job.spark, posixpath.join(job.path, "replayed"))
    if not staging_dir.is_complete():
        rows_per_file = math.ceil(
            source_df.count() / (batches * max(source_df.rdd.getNumPartitions(), 1))
        )
        writer = overwrite_writer(
            source_df.select(*job.source_columns), staging_dir.path
        )
        writer.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir.path)
    return job.catch_up(
        staging_dir.path, math.ceil(staging_dir.count("part-*") / batches)
    )
