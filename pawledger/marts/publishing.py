"""Write all marts, register them in the catalog, and profile the published tables."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    grouping,
    inline,
    isnull,
    lit,
    struct,
)

from pawledger.functions.labels import first_matching_label
from pawledger.marts import measures
from pawledger.marts.definitions import MARTS, Mart
from pawledger.session import run_concurrently
from pawledger.storage.catalog import register_external_table
from pawledger.storage.outputs import overwrite_parquet
from pawledger.storage.workspace import materialize, scratch_scope

_MAX_KEY_COLUMNS = max(len(mart.keys) for mart in MARTS)


def publish(
    cleaned: DataFrame,
    path: str,
    database: str | None = None,
    separate_unknown_ages: bool = False,
) -> dict[str, DataFrame]:
    """Write each mart to `<path>/<mart>`, register it as an external table, and return the tables by mart name.

    The cleaned table is scanned once, so all marts reflect the same snapshot. No existing mart is
    overwritten until that scan succeeds, and no table is registered until all marts are written.
    """
    spark = cleaned.sparkSession
    with scratch_scope():
        aggregates = materialize(
            aggregate_all_marts(cleaned, separate_unknown_ages), "mart-sums"
        )

        def write_mart(mart: Mart) -> None:
            overwrite_parquet(
                mart.from_sums(aggregates.filter(col("mart") == mart.name)),
                posixpath.join(path, mart.name),
            )

        run_concurrently(spark, *(partial(write_mart, mart) for mart in MARTS))
    return register(spark, path, database)


def aggregate_all_marts(
    cleaned: DataFrame, separate_unknown_ages: bool = False
) -> DataFrame:
    """Compute all marts' base aggregates in one pass with grouping sets. The `mart` column names each row's mart."""
    keys = list(dict.fromkeys(key for mart in MARTS for key in mart.keys))
    grouping_flags = array(*(grouping(key).cast("boolean") for key in keys))
    mart_name = first_matching_label(
        {
            mart.name: grouping_flags == lit([key not in mart.keys for key in keys])
            for mart in MARTS
        }
    )
    return (
        measures.add_group_labels(cleaned, separate_unknown_ages)
        .groupingSets([list(mart.keys) for mart in MARTS], *keys)
        .agg(mart_name.alias("mart"), *measures.base_aggregates())
    )


def register(
    spark: SparkSession, path: str, database: str | None = None
) -> dict[str, DataFrame]:
    """Register the marts stored under `path` as external tables, and return them by mart name."""
    return {
        mart.name: register_external_table(
            spark,
            mart.table_name,
            posixpath.join(path, mart.name),
            mart.schema,
            database,
        )
        for mart in MARTS
    }


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each published table, with its position, type, row count and null count."""
    profiles = []
    for mart in MARTS:
        table = tables[mart.name]
        column_stats = [
            struct(
                lit(mart.table_name).alias("table_name"),
                lit(name).alias("column_name"),
                lit(position).alias("column_no"),
                lit(dtype).alias("column_type"),
                count("*").alias("row_count"),
                count_if(isnull(name)).alias("null_count"),
            )
            for position, (name, dtype) in enumerate(table.dtypes, start=1)
        ]
        profiles.append(
            table.agg(array(*column_stats).alias("columns")).select(inline("columns"))
        )
    return reduce(DataFrame.unionByName, profiles)


def unpivot_marts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all marts into one long table of mart name, up to three keys, measure name and string value."""
    unpivoted = []
    for mart in MARTS:
        keys = [col(name) for name in mart.keys] + [lit(None)] * (
            _MAX_KEY_COLUMNS - len(mart.keys)
        )
        value_columns = [mart.count, *mart.figures]
        stringified = tables[mart.name].select(
            lit(mart.name).alias("mart"),
            *(
                key.cast("string").alias(f"key_{position}")
                for position, key in enumerate(keys, start=1)
            ),
            *(col(name).cast("string") for name in value_columns),
        )
        unpivoted.append(
            stringified.unpivot(
                stringified.columns[: 1 + _MAX_KEY_COLUMNS],
                value_columns,
                "measure",
                "measure_value",
            )
        )
    return reduce(DataFrame.unionByName, unpivoted)
