"""Read API responses saved as one JSON file per page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
)

DEFAULT_PAGE_SIZE = 1_000

_FILE_NAME_PATTERN = r"\A([0-9]{4})_([0-9]{1,9})\.json\z"


def read_page_files(
    spark: SparkSession, path: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Read one run's `<year>_<page>.json` files, such as `2024_10.json`, into the `api_pages` schema.

    `page_size` is the number of records requested per page. Page ids increase with year and
    page number. A JSON file with any other name raises an error, since its sort order is unknown.
    """
    file_name = col("_metadata.file_name")

    def extract_name_part(group_index: int) -> Column:
        invalid_name_error = raise_error(
            concat(file_name, lit(" is not named <year>_<page>.json"))
        )
        return coalesce(
            regexp_extract(file_name, _FILE_NAME_PATTERN, group_index).try_cast("int"),
            invalid_name_error,
        )

    year = extract_name_part(1)
    page_no = extract_name_part(2)
    return spark.read.text(path, wholetext=True, pathGlobFilter="*.json").select(
        (year.cast("bigint") * 10**9 + page_no).alias("page_id"),
        lit(1).cast("bigint").alias("run_id"),
        year.alias("request_year"),
        page_no.alias("page_no"),
        lit(page_size).alias("num_rows"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("value").alias("response_text"),
    )
