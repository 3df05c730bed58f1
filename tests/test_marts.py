"""Tests for exact data mart metric values and table publishing."""

import pytest

from pawledger.cleaning.clean import clean
from pawledger.marts.definitions import (
    KEYWORD_STATS,
    KIND_STATS,
    MARTS,
    REGION_HEATMAP,
    REGION_STATS,
    TIMELINE_STATS,
)
from pawledger.marts.publishing import publish
from pawledger.schema import SchemaError
from pawledger.sources.tables import read_table
from pawledger.storage.catalog import register_external_table
from tests.building import column, notice, table, values
from tests.comparing import assert_matches_statement


def build(spark, mart, rows, **options):
    return mart.build(clean(table(spark, "notices", rows)), **options)


def test_rates_keep_two_decimals_and_ratios_strip_one_trailing_zero(spark):
    states_by_region = {
        "가": ["입양 후 반환", "안락사", "안락사", "자연사", None, "보호중"],
        "나": ["입양", "안락사"],
    }
    rows = [
        notice(orgnm=region, processstate=state)
        for region in states_by_region
        for state in states_by_region[region]
    ]
    assert list(map(tuple, build(spark, REGION_STATS, rows).collect())) == [
        ("가", 6, "16.67", "33.33", "16.67", "2.0"),
        ("나", 2, "50.00", "50.00", "0.00", None),
    ]


def test_heatmap_counts_null_region_toward_limit_and_breaks_ties_by_name(spark):
    regions = [f"{i:02d}" for i in range(16)]
    heatmap_df = build(
        spark, REGION_HEATMAP, [notice(orgnm=region) for region in [*regions, None]]
    )
    assert column(heatmap_df, "orgnm") == regions[:14]


@pytest.mark.parametrize(
    ("apart", "expected"),
    [
        (False, [("Baby(0-2)", 3), ("Senior(8+)", 1)]),
        (True, [("Baby(0-2)", 1), ("Unknown", 3)]),
    ],
)
def test_unknown_ages_can_be_grouped_separately(spark, apart, expected):
    rows = [notice(age=age) for age in ("2023(년생)", None, "미상", "2030(년생)")]
    assert (
        values(
            build(spark, KIND_STATS, rows, unknown_ages_apart=apart),
            "age_group",
            "total_cases",
        )
        == expected
    )


def test_traits_are_sorted_numerically_by_mean_stay(spark):
    end_dates = {"사나움": "20240609", "골절": "20240311", "온순": "20240310"}
    rows = [
        notice(specialmark=remark, noticeedt=end_date)
        for remark, end_date in end_dates.items()
    ]
    assert column(build(spark, KEYWORD_STATS, rows), "avg_stay_days") == [
        "9.0",
        "10.0",
        "100.0",
    ]


def test_adoption_takes_precedence_over_euthanasia_in_timeline(spark):
    rows = [
        notice(processstate=state)
        for state in ("종료(안락사 취소, 입양)", "종료(안락사)", "종료(반환)", None)
    ]
    assert values(build(spark, TIMELINE_STATS, rows)) == [
        (10, "Adoption", 1),
        (10, "Euthanasia", 1),
    ]


def test_publish_replaces_existing_tables_and_views_with_external_tables(
    spark, tmp_path, database, awkward_data
):
    spark.range(3).write.saveAsTable(f"{database}.hive_region_stats")
    spark.sql(f"CREATE VIEW {database}.hive_kind_stats AS SELECT 1 AS one")
    publish(clean(read_table(spark, awkward_data, "notices")), str(tmp_path), database)
    for mart in MARTS:
        table_name = f"{database}.{mart.table_name}"
        assert spark.catalog.getTable(table_name).tableType == "EXTERNAL"
        assert_matches_statement(spark.table(table_name), mart.name, awkward_data)
        spark.sql(f"DROP TABLE {table_name}")
        assert list((tmp_path / mart.name).glob("part-*"))


def test_schema_mismatch_raises_and_preserves_existing_table(spark, tmp_path, database):
    spark.range(3).write.parquet(f"{tmp_path}/ids")
    register_external_table(spark, "ids", f"{tmp_path}/ids", "id bigint", database)
    with pytest.raises(SchemaError, match="id:bigint"):
        register_external_table(spark, "ids", f"{tmp_path}/ids", "id string", database)
    assert spark.table(f"{database}.ids").count() == 3


@pytest.mark.parametrize("in_one_file", [True, False])
def test_traits_are_sorted_by_unrounded_mean_stay(
    spark, tmp_path, set_option, in_one_file
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", in_one_file)
    # Means of 10.33 and 10.25 days, which are both published as 10.3.
    end_days = {
        "입질": ["11", "11", "12"],
        "보통": ["11", "11", "11", "12"],
        "온순": ["10"],
    }
    rows = [
        notice(specialmark=remark, noticeedt=f"202403{day}")
        for remark, days in end_days.items()
        for day in days
    ]
    cleaned_df = clean(table(spark, "notices", rows))
    for mart_df in (
        KEYWORD_STATS.build(cleaned_df),
        KEYWORD_STATS.store(cleaned_df, str(tmp_path)),
    ):
        assert column(mart_df, "detailed_trait") == [
            "Socialized",
            "Normal_Status",
            "Behavioral_Issue",
        ]
        assert column(mart_df, "avg_stay_days") == ["9.0", "10.3", "10.3"]
