"""Test cleaning, quarantine, backfill and year-partitioned writes."""

import pytest
from pyspark.sql.types import StructType

from pawledger.cleaning.backfill import NEWER_COLUMNS, backfill
from pawledger.cleaning.clean import CLEANED_SCHEMA, clean
from pawledger.cleaning.quarantine import quarantine
from pawledger.cleaning.yearly import (
    overwrite_year_partition,
    write_partitioned_by_year,
)
from pawledger.schema import SOURCE_NAMES, SchemaError
from tests.building import get_file_mtimes, notice, table, values


def test_null_age_uses_birth_year_zero_and_unparseable_age_is_zero(spark):
    expected_ages = {
        None: 2024,
        "": 0,
        "미상": 0,
        "2020(년생)": 4,
        "2024(60일미만)(년생)": 0,
        "2030(년생)": -6,
        "9" * 12: 0,
    }
    cleaned_df = clean(
        table(spark, "notices", [notice(age, age=age) for age in expected_ages])
    )
    assert dict(values(cleaned_df, "desertionno", "calculated_age")) == expected_ages


def test_nulls_are_filled_but_empty_strings_are_not(spark):
    rows = [
        notice(age=value, processstate=value, specialmark=value, happendt=value)
        for value in (None, "")
    ]
    cleaned_df = clean(table(spark, "notices", rows))
    assert values(cleaned_df, "age", "processstate", "specialmark", "happenmonth") == [
        ("", "", "", ""),
        ("0", "알 수 없음", "일반", None),
    ]


def test_clean_accepts_source_column_names_and_returns_declared_schema(spark):
    cleaned_df = clean(table(spark, "notices", []).toDF(*SOURCE_NAMES))
    assert (
        cleaned_df.schema.simpleString()
        == StructType.fromDDL(CLEANED_SCHEMA).simpleString()
    )


def test_schema_error_lists_all_missing_columns(spark):
    with pytest.raises(SchemaError, match="weight, happenyear"):
        clean(table(spark, "notices", []).drop("happenyear", "weight"))


def test_quarantine_reports_first_rejection_reason_and_preserves_all_rows(
    spark, tmp_path
):
    periods = {
        "start_missing": ("", None),
        "start_invalid": ("20230229", None),
        "end_missing": ("20240229", None),
        "end_invalid": ("20240229", "2024-03-01"),
        "end_before_start": ("20240229", "20240228"),
        "accepted": ("20240229", "20240229"),
    }
    rows = [
        notice(name, noticesdt=start, noticeedt=end)
        for name, (start, end) in periods.items()
    ]
    rejected_df = quarantine(
        table(spark, "notices", rows), f"{tmp_path}/accepted", f"{tmp_path}/rejected"
    )
    assert values(rejected_df, "desertionno", "reason") == sorted(
        (name, name) for name in periods if name != "accepted"
    )
    assert values(spark.read.parquet(f"{tmp_path}/accepted"), "desertionno") == [
        ("accepted",)
    ]


def test_backfill_accepts_legacy_schema(spark):
    rows = [
        notice("1", kindnm="[고양이]  샴"),
        notice("2", kindnm="[] 샴", happendt="24.3.1"),
    ]
    backfilled_df = backfill(table(spark, "notices", rows).drop(*NEWER_COLUMNS))
    assert values(
        backfilled_df, "desertionno", "kindnm", *NEWER_COLUMNS, "was_changed"
    ) == [
        ("1", "샴", "2024", None, "고양이", True),
        ("2", "[] 샴", None, None, None, False),
    ]


def test_overwrites_only_target_year_partition_even_if_absent_from_batch(
    spark, tmp_path
):
    def make_cleaned_df(*years):
        return clean(
            table(spark, "notices", [notice(happenyear=year) for year in years])
        )

    def overwrite_and_count(batch_df):
        return values(
            overwrite_year_partition(batch_df, str(tmp_path), 2025),
            "happenyear",
            "rows_before",
            "rows_after",
        )

    write_partitioned_by_year(make_cleaned_df("2024", "2025", None), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "happenyear=2024")
    assert overwrite_and_count(make_cleaned_df("2024", "2025", "2025", None)) == [
        (None, 1, 1),
        (2024, 1, 1),
        (2025, 1, 2),
    ]
    assert overwrite_and_count(make_cleaned_df("2024")) == [
        (None, 1, 1),
        (2024, 1, 1),
        (2025, 2, 0),
    ]
    assert get_file_mtimes(tmp_path / "happenyear=2024") == mtimes_before
