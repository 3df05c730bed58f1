"""Tests that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col

from pawledger.animals.queries import approx_weight_quantiles
from pawledger.places.hot_spots import frequent_places
from pawledger.regions.distinct_counts import estimate, build_hll_sketches
from pawledger.regions.queries import approx_distinct_animals
from pawledger.sources.tables import read_table
from pawledger.statements import statement
from tests.building import notice, table, values
from tests.comparing import run_sql


@pytest.fixture(params=["large_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data):
    _, rows = run_sql(
        f"""
        SELECT ['region_year', 'region', 'year', 'all'][grouping(orgnm, year) + 1], orgnm, year,
            count(*), count(DISTINCT desertionno), count(DISTINCT happenplace)
        FROM (SELECT *, year(found_on) AS year FROM ({statement("parsed_notices")}) WHERE found_on IS NOT NULL)
        GROUP BY CUBE (orgnm, year)
        """,
        data,
    )
    exact_counts = {row[:3]: row[3:] for row in rows}
    estimates = approx_distinct_animals(spark, data).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row.total_rows == exact_counts[row[:3]][0]
        assert (row.animals, row.places) == pytest.approx(
            exact_counts[row[:3]][1:], rel=0.05, abs=3
        )


def test_merges_hll_sketches_of_overlapping_deliveries(spark):
    first_df, second_df = (
        build_hll_sketches(table(spark, "notices", map(notice, keys)))
        for keys in (["a", "b", ""], ["b", None])
    )
    overall_df = estimate(first_df.unionByName(second_df)).filter(
        col("breakdown") == "all"
    )
    assert values(overall_df, "total_rows", "animals", "places") == [(5, 3, 1)]


def test_weight_quantile_rank_error_is_within_one_percent(spark, data):
    sql = f"SELECT upkindnm, kindnm, list(kg ORDER BY kg) FROM ({statement('cases')}) WHERE kg IS NOT NULL GROUP BY ALL"
    weights_by_breed = {row[:2]: row[2] for row in run_sql(sql, data)[1]}
    estimates = approx_weight_quantiles(spark, data).collect()
    assert len(estimates) == len(weights_by_breed)
    for row in estimates:
        weights = weights_by_breed[row[:2]]
        assert row.total_cases == len(weights)
        for quantile, kg in [(0.05, row.p05_kg), (0.5, row.p50_kg), (0.95, row.p95_kg)]:
            min_rank = bisect_left(weights, kg) + 1
            max_rank = bisect_right(weights, kg)
            tolerance = 0.01 * len(weights) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(weights)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("share", [0.001, 0.01])
def test_frequent_places_includes_all_heavy_hitters_and_excludes_rare_places(
    spark, data, share
):
    sql = f"FROM ({statement('cases')}) SELECT orgnm, happenplace, count(*) WHERE '' NOT IN (orgnm, happenplace)"
    exact_counts = {row[:2]: row[2] for row in run_sql(f"{sql} GROUP BY ALL", data)[1]}
    total = sum(exact_counts.values())
    notices_df = read_table(spark, data, "notices").repartition(5)
    reported = {row[:2]: row for row in frequent_places(notices_df, share).collect()}
    assert reported and reported.keys() >= {
        place for place, count in exact_counts.items() if count >= share * total
    }
    for place, row in reported.items():
        assert row.total_rows == total
        assert (
            abs(row.estimated_cases - exact_counts[place])
            <= share / 2 * total
            <= exact_counts[place]
        )
