"""Profile the raw columns and count the values that cleaning silently drops or replaces."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from pawledger.functions.columns import any_of, holds
from pawledger.functions.dates import is_valid_date
from pawledger.functions.notice import age_years, has_valid_period, weight_kg
from pawledger.schema import NOTICE_COLUMNS, NOTICE_KEY
from pawledger.session import in_tasks
from pawledger.storage.workspace import materialize

# Each task keeps its distinct values in memory, and IDs and photo URLs are nearly unique per row.
_ROWS_PER_TASK = 200_000


def profile_columns(notices: DataFrame) -> DataFrame:
    """Return each notice column's missing and distinct counts, maximum length and most frequent value.

    All columns share one scan and one shuffle of value counts. Ties resolve to the smallest value.
    Rows are counted first so that the task count, rather than the task size, scales with the input.
    """
    spark = notices.sparkSession
    unpivoted = notices.unpivot([], list(NOTICE_COLUMNS), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        count("*").alias("rows")
    )
    value, row_count = col("value"), col("rows")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("negated_rows"), value))
    )
    profile = value_counts.groupBy("column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count)).alias("null_count"),
        F.sum(when(value == "", row_count)).alias("empty_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["negated_rows"]).alias("top_count"),
    )
    with in_tasks(spark, math.ceil(notices.count() / _ROWS_PER_TASK)):
        profile = materialize(profile, "column-profile")
    all_columns = spark.tvf.explode(lit(list(NOTICE_COLUMNS))).toDF("column_name")
    count_columns = [name for name in profile.columns if name.endswith("_count")]
    return all_columns.join(profile, "column_name", "left").fillna(0, count_columns)


def count_invalid_by_region(notices: DataFrame) -> DataFrame:
    """Count, per jurisdiction, the rows that fail each of seven quality checks and the rows that pass them all."""
    failure_conditions = {
        "null_key": isnull(NOTICE_KEY),
        "bad_found_date": ~is_valid_date("happendt"),
        "bad_period": ~has_valid_period(),
        "null_age": isnull("age"),
        "bad_age": isnotnull("age") & ~holds(age_years() >= 0),
        "bad_weight": weight_kg().isNull(),
        "null_state": isnull("processstate"),
    }
    return (
        notices.withColumns(failure_conditions)
        .groupBy("orgnm")
        .agg(
            count("*").alias("total_rows"),
            *(count_if(name).alias(name) for name in failure_conditions),
            count_if(~any_of(map(col, failure_conditions))).alias("faultless_rows"),
        )
    )
