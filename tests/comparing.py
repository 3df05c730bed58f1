"""Compare Spark results with reference SQL statements run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pawledger.statements import statement

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL over the tables in `data_dir` and return the schema (using Spark type names) and rows."""
    connection = duckdb.connect()
    try:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        rows = connection.execute(sql).fetchall()
    finally:
        connection.close()
    return [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in schema
    ], rows


def assert_matches_statement(
    result_df: DataFrame, statement_name: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame has the same schema and rows as the named SQL statement."""
    expected_dtypes, expected_rows = run_sql(statement(statement_name), data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows, ordered)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring order unless `ordered` is set."""
    actual_rows, expected_rows = (
        [tuple(map(_normalize_value, row)) for row in rows]
        for rows in (actual, expected)
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_value(value):
    return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
