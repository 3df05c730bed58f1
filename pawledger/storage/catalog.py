"""Register Parquet directories as external tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pawledger.schema import SchemaError


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: str, database: str | None = None
) -> DataFrame:
    """Register and return an external table over `path`, replacing any table or view of the same name.

    The files are validated against `schema` before the existing table is dropped.
    Dropping the new table later leaves its files in place.
    """
    expected_schema = StructType.fromDDL(schema)
    _check_schema(
        f"the folder {path}", spark.read.parquet(path).schema, expected_schema
    )
    table = ".".join(
        _quote_identifier(part)
        for part in (database or spark.catalog.currentDatabase(), name)
    )
    if spark.catalog.tableExists(table):
        object_type = (
            "VIEW" if spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
        )
        spark.sql(f"DROP {object_type} {table}")
    table_df = spark.catalog.createTable(
        table, path=path, source="parquet", schema=expected_schema
    )
    _check_schema(f"the table {table}", table_df.schema, expected_schema)
    return table_df


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _check_schema(label: str, actual: StructType, expected: StructType) -> None:
    if actual.simpleString() != expected.simpleString():
        raise SchemaError(
            f"{label} has the schema {actual.simpleString()}, not {expected.simpleString()}"
        )
