"""Column and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from pawledger.llm.arrays import SLICE_BYTES, iter_slices
from pawledger.storage.workspace import materialize

Converter = Callable[[pa.Array], pa.Array]


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def convert_in_slices(
    column: Column,
    make_converter: Callable[[], Converter],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a converter to a string or binary column in size-bounded slices, initializing it once per task."""

    @arrow_udf(return_type)
    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = None
        for batch in batches:
            convert = convert or make_converter()
            for row_slice in iter_slices(batch, slice_bytes):
                yield convert(batch[row_slice])

    return convert_batches(column)


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap an expression in a single-row generator so Spark does not inline it into each downstream predicate."""
    return explode(array(column))


def pack_columns(df: DataFrame) -> Column:
    """Pack all columns into a pass-through struct with positional field names. Restore them with `unpack_columns`."""
    return struct(
        *(
            _quoted_column(name).alias(f"c{index}")
            for index, name in enumerate(df.columns)
        )
    )


def unpack_columns(struct_column: str, source_df: DataFrame) -> list[Column]:
    """Return the columns that `pack_columns` packed from `source_df`, with their original names."""
    return [
        col(struct_column)[f"c{index}"].alias(name)
        for index, name in enumerate(source_df.columns)
    ]


def with_surrogate_key(df: DataFrame, id_column: str, **columns: Column) -> DataFrame:
    """Select `id` and the given columns, and add `key`: a unique long that increases with the id.

    If the ids are unique and non-null, they are used as keys and nothing is materialized. Otherwise keys are
    generated in id order, nulls last, and materialized so that they remain stable across task retries.
    """
    df = df.select(
        col(id_column).cast("long").alias("id"),
        *(expr.alias(name) for name, expr in columns.items()),
    )
    if df.agg(count("*") == count_distinct("id")).first()[0]:
        return df.withColumn("key", col("id"))
    sorted_df = df.orderBy(asc_nulls_last("id"), xxhash64(to_json(struct(*columns))))
    return materialize(
        sorted_df.withColumn("key", monotonically_increasing_id()), "numbered-rows"
    )


def exclude_keys(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose `key` is not in `excluded`. A shuffle hash join avoids sorting the texts."""
    return df.join(excluded.select("key").hint("shuffle_hash"), "key", "left_anti")


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
