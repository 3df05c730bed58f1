"""Volume checks, profiling and audits of a raw CSV delivery before downstream processing."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    min_by,
    octet_length,
    posexplode,
    replace,
    sha2,
    size,
    struct,
    url_decode,
    when,
)

from pawledger.functions.labels import first_matching_label
from pawledger.functions.text import empty_to_null
from pawledger.operators.joins import join_lookup
from pawledger.operators.ranking import global_aggregate
from pawledger.schema import NOTICE_COLUMNS
from pawledger.sources.csv_folder import CSV_ENDING, read_csv_records
from pawledger.sources.csv_text import record_count, split_fields
from pawledger.sources.tables import literal_table
from pawledger.storage.workspace import materialize

BYTES_PER_MB = 1024 * 1024
VOLUME_TARGET_MB = 100

# Candidate types for schema inference, narrowest first, and the pattern their values must match.
_NUMBER_PATTERNS = {
    "integer": r"\A-?[0-9]++\z",
    "decimal": r"\A-?[0-9]++(?:\.[0-9]++)?\z",
}


def file_sizes_from_text(files: DataFrame) -> DataFrame:
    """Add `file_size` and `record_count` columns computed from each file's `csv_text`."""
    return files.withColumns(
        {
            "file_size": octet_length("csv_text"),
            "record_count": record_count("csv_text"),
        }
    )


def file_sizes_from_records(records: DataFrame) -> DataFrame:
    """Return `file_size` and `record_count` per file from the output of `read_csv_records`."""
    return records.groupBy("file_path", "file_size").agg(
        count("record").alias("record_count")
    )


def check_volume(
    file_sizes: DataFrame, target_mb: float = VOLUME_TARGET_MB
) -> DataFrame:
    """Return one row of file, record and byte totals. A missed target is reported in `passed`, not raised."""
    totals = file_sizes.agg(
        count("*").alias("file_count"),
        F.sum("record_count").alias("record_count"),
        F.sum("file_size").alias("total_bytes"),
    ).fillna(0)
    return totals.withColumn("size_mb", col("total_bytes") / BYTES_PER_MB).withColumn(
        "passed", (col("size_mb") >= target_mb) & (col("record_count") > 0)
    )


def profile_records(records: DataFrame) -> DataFrame:
    """Profile each column name found in any header, including its non-empty count and inferred type.

    `records` comes from `csv_records` or `read_csv_records`. A column inferred as 'integer' that
    has `leading_zero_values` contains ids that schema inference would corrupt.
    """
    cells = (
        records.select(
            "header",
            isnull("record").alias("is_header"),
            split_fields("record").alias("fields"),
        )
        .select("*", posexplode("header").alias("position", "column_name"))
        .withColumn("value", empty_to_null(get("fields", col("position"))))
    )
    value = col("value")
    is_header = col("is_header")
    is_first_occurrence = (
        array_position("header", col("column_name")) == col("position") + 1
    )
    column_stats = materialize(
        cells.groupBy("column_name").agg(
            count_if(is_header & is_first_occurrence).alias("file_count"),
            count_if(~is_header & (col("position") == 0)).alias("records_opened"),
            count(value).alias("filled_values"),
            count_if(value.startswith("0") & value.rlike(r"\A0[0-9]++\z")).alias(
                "leading_zero_values"
            ),
            *(
                bool_and(value.rlike(pattern)).alias(dtype)
                for dtype, pattern in _NUMBER_PATTERNS.items()
            ),
        ),
        "raw-columns",
    )
    return column_stats.select(
        "column_name",
        global_aggregate(column_stats, F.sum("records_opened")).alias("row_count"),
        global_aggregate(column_stats, count("*")).cast("int").alias("column_count"),
        "file_count",
        "filled_values",
        first_matching_label(
            {dtype: col(dtype) for dtype in _NUMBER_PATTERNS}, "string"
        ).alias("inferred_type"),
        "leading_zero_values",
    )


def copies(files: DataFrame) -> DataFrame:
    """Return files that exactly duplicate an earlier file, with the original's id and the record count.

    Cleaning keeps duplicates, so the marts double-count these records. Digests are shuffled instead of file contents.
    """
    digests = materialize(
        file_sizes_from_text(files).select(
            "file_id",
            "file_name",
            "written_at",
            "record_count",
            sha2("csv_text", 256).alias("digest"),
        ),
        "file-digests",
    )
    originals = digests.groupBy("digest").agg(
        min_by("file_id", struct("written_at", "file_id")).alias("original_file_id")
    )
    return (
        join_lookup(digests, originals, ["digest"])
        .filter((col("file_id") != col("original_file_id")) & (col("record_count") > 0))
        .select("file_id", "file_name", "original_file_id", "record_count")
    )


def audit_folder(spark: SparkSession, path: str) -> DataFrame:
    """Report whether each file in a raw folder is read and, if so, how it conforms to the notice schema.

    Ragged records have more or fewer fields than their header. Non-CSV files are listed but never opened.
    Files that Spark treats as hidden (names starting with a dot or an underscore) are neither read nor listed.
    """
    expected = lit(sorted(NOTICE_COLUMNS))
    header = coalesce("header", array())
    is_header = isnull("record")
    records = read_csv_records(spark, path).select(
        "file_name",
        (size(split_fields("record")) != size(header)).alias("is_ragged"),
        when(is_header, array_join(array_except(expected, header), ",")).alias(
            "missing"
        ),
        when(
            is_header,
            size(F.filter(header, lambda name: ~array_contains(expected, name))),
        ).alias("unknown"),
    )
    # Pre-aggregate to two rows per file, because the max over a string column needs a sort-based aggregate.
    counts = records.groupBy("file_name", "missing", "unknown").agg(
        count("is_ragged").alias("records"), count_if("is_ragged").alias("ragged")
    )
    file_stats = counts.groupBy("file_name").agg(
        *(F.max(name).alias(name) for name in counts.columns[1:])
    )

    is_read = col("file_name").endswith(CSV_ENDING)
    metrics = {
        "record_count": coalesce("records", lit(0)),
        "ragged_records": coalesce("ragged", lit(0)),
        "missing_columns": coalesce("missing", array_join(expected, ",")),
        "unknown_columns": coalesce("unknown", lit(0)),
    }
    return (
        _list_files(spark, path)
        .join(file_stats, "file_name", "left")
        .select(
            url_decode(replace("file_name", lit("+"), lit("%2B"))).alias("file_name"),
            "size_bytes",
            is_read.alias("is_read"),
            *(when(is_read, metric).alias(name) for name, metric in metrics.items()),
        )
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    """List URI-encoded file names and sizes. Spark's file listing includes empty files, but its scans skip them."""
    files = spark.read.format("binaryFile").load(path)
    names = literal_table(
        spark,
        [(posixpath.basename(uri),) for uri in files.inputFiles()],
        "file_name string",
    )
    sizes = files.select("_metadata.file_name", col("length").alias("size_bytes"))
    return names.join(sizes, "file_name", "left").fillna(0)
