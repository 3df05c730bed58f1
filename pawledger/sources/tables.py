"""Read the input tables, each stored as a `<name>.parquet` file or folder in the data directory."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pawledger.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    if name not in TABLE_SCHEMAS:
        raise KeyError(
            f"unknown table {name!r}; the tables are {', '.join(TABLE_SCHEMAS)}"
        )
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its stored schema, so that jobs can detect missing columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if needed for expensive per-row work, such as parsing pages or writing files."""
    return repartition_if_needed(read_table(spark, data_dir, name))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a stored table across all cores if it has so few partitions that most cores would be idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if len(df.inputFiles()) < parallelism / 2 <= num_partitions:
        # Spark splits files by byte range, but a Parquet row group goes to one partition, which can leave others empty.
        num_partitions = df.select(spark_partition_id()).distinct().count()
    return df.repartition(parallelism) if 0 < num_partitions < parallelism / 2 else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the rows are embedded in the plan and need no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins and unions with it can be pruned."""
    return literal_table(spark, [], schema)
