"""Safely overwrite a job's previous output."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import col, count

from pawledger.storage.files import Folder


def overwrite_writer(
    df: DataFrame, path: str, extension: str = "parquet"
) -> DataFrameWriter:
    """Return a writer that overwrites previous output at `path` and writes a `_SUCCESS` marker on completion.

    Spark's overwrite mode deletes everything at the target, so a mistyped path could cause data loss. The path
    may therefore contain only partition directories, part files with this extension, and Spark's own metadata.
    """
    folder = Folder(df.sparkSession, path)
    output_glob = f"{{part-*.{extension},*=*,_*,.spark-staging-*}}"
    if folder.exists() and (
        folder.is_file() or folder.count("*") > folder.count(output_glob)
    ):
        raise FileExistsError(
            f"{path} holds files that are not earlier output of this kind; not replacing it"
        )
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def overwrite_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet, overwriting previous output, and read it back."""
    overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    """Overwrite one partition of a Parquet table with the rows of `df` where `column` equals `value`.

    New files are staged and swapped in on commit, so a failed job leaves the old files intact.
    Other partitions are unaffected. If no rows match, the partition is truncated.
    """
    write_metrics = Observation()
    partition_df = df.filter(col(column) == value)
    writer = overwrite_writer(
        partition_df.observe(write_metrics, count("*").alias("rows")), path
    )
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    if write_metrics.get["rows"] == 0:
        overwrite_parquet(
            partition_df.drop(column).limit(0),
            posixpath.join(path, f"{column}={value}"),
        )
