"""Land, read and write folders of raw CSV files, parsing each file with its own header."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, monotonically_increasing_id

from pawledger.schema import (
    NOTICE_COLUMNS,
    NOTICE_SCHEMA,
    SOURCE_NAMES,
    require_columns,
)
from pawledger.session import defaults
from pawledger.sources.csv_lines import parse_records_from_lines
from pawledger.sources.csv_text import (
    BYTE_ORDER_MARK,
    records_to_notices,
    parse_records_from_texts,
)
from pawledger.storage.files import Folder
from pawledger.storage.outputs import overwrite_writer

CSV_ENDING = ".csv"

# By default, Spark treats backslash as an escape, trims values on write, and converts CRLF to LF
# even within quotes. These options preserve every value unchanged.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Files up to this size are read into memory by one task. Splitting a file across tasks costs several times more.
SPLIT_THRESHOLD_BYTES = 32 * 1024 * 1024

# Spark cannot split multiline CSV, so one task reads each file. This limit gives 24 MB files for typical notices.
_FILE_ROW_LIMIT_SETTINGS = {"spark.sql.files.maxRecordsPerFile": "50000"}

_FILE_COLUMNS = ("file_path", "file_name", "file_size")


def land_files(files: DataFrame, name_column: Column, path: str) -> None:
    """Write each `csv_text` to its own file in a new or empty folder. File names must be unique.

    Spark's writers cannot set file names, so tasks write through Arrow's file systems. Each file is
    written to a temporary path and renamed once complete, and task retries are idempotent.
    """
    folder = Folder(files.sparkSession, path)
    if folder.count("*"):
        raise FileExistsError(
            f"{path} is not empty; land each delivery in a folder of its own"
        )
    # Hadoop and Arrow use different URI schemes for S3.
    uri = folder.create().replace("s3a://", "s3://", 1)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        temp_path = posixpath.join(root, f"_draft-{TaskContext.get().taskAttemptId()}")
        for batch in batches:
            for file_name, text in zip(*batch.columns):
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(text.as_buffer() or b"")
                file_system.move(
                    temp_path,
                    posixpath.join(root, posixpath.basename(file_name.as_py())),
                )
            yield batch.select(["name"])

    written_files = files.select(name_column.alias("name"), "csv_text").mapInArrow(
        write_batches, "name string"
    )
    written_files.write.save(format="noop", mode="append")


def land_csv_files(files: DataFrame, path: str) -> None:
    """Land each row's `csv_text` as `<file_id>.csv`."""
    land_files(files, concat_ws("", "file_id", lit(CSV_ENDING)), path)


def read_csv_records(
    spark: SparkSession, path: str, split_threshold_bytes: int = SPLIT_THRESHOLD_BYTES
) -> DataFrame:
    """Read records from a folder's `*.csv` files, or from the files matching a path or glob.

    Returns the rows of `parse_records_from_texts`, with any partition columns, `file_path`, `file_name`
    and `file_size`. Files up to `split_threshold_bytes` are read in one pass without a shuffle. Larger
    files are read line by line across multiple tasks, which yields the same records.
    """
    folder = Folder(spark, path)
    glob_filter = f"*{CSV_ENDING}" if folder.exists() and not folder.is_file() else None
    is_large = col("_metadata.file_size") > split_threshold_bytes
    metadata_columns = [f"_metadata.{name}" for name in _FILE_COLUMNS]

    whole_files = spark.read.schema("csv_text string").text(
        path, wholetext=True, pathGlobFilter=glob_filter
    )
    records = parse_records_from_texts(
        whole_files.filter(~is_large).select("*", *metadata_columns)
    )
    if not whole_files.filter(is_large).rdd.getNumPartitions():
        return records
    lines = (
        spark.read.schema("line string")
        .text(path, lineSep="\n", pathGlobFilter=glob_filter)
        .filter(is_large)
    )
    position_columns = [
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_no"),
    ]
    return records.unionByName(
        parse_records_from_lines(
            lines.select("*", *metadata_columns, *position_columns)
        )
    )


def read_csv_folder(
    spark: SparkSession, path: str, split_threshold_bytes: int = SPLIT_THRESHOLD_BYTES
) -> DataFrame:
    """Read CSV files with differing headers, returning any partition columns, then the notice columns as strings."""
    records = read_csv_records(spark, path, split_threshold_bytes)
    return records_to_notices(
        records, keep=records.columns[: records.columns.index(_FILE_COLUMNS[0])]
    )


def write_notices_csv(
    notices: DataFrame, path: str, byte_order_mark: bool = False
) -> None:
    """Write notices as UTF-8 CSV with the source column names as the header, overwriting existing output.

    Null and the empty string are both written as an empty field. Spreadsheet programs need the
    byte-order mark to display Korean text; most other readers work better without it.
    Records per file are capped so that a large export can be read in parallel.
    """
    require_columns(notices, NOTICE_COLUMNS, "the CSV export")
    header = list(SOURCE_NAMES)
    if byte_order_mark:
        header[0] = BYTE_ORDER_MARK + header[0]
    renamed = notices.select(*NOTICE_COLUMNS).toDF(*header)
    with defaults(notices.sparkSession, _FILE_ROW_LIMIT_SETTINGS):
        overwrite_writer(renamed, path, "csv").options(
            **CSV_OPTIONS, emptyValue=""
        ).csv(path)


def read_notices_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_notices_csv`. The schema is known, so only one pass is needed."""
    return spark.read.schema(NOTICE_SCHEMA).options(**CSV_OPTIONS).csv(path)
