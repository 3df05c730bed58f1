"""Test the animal, shelter and region analyses against worked examples."""

import random
from datetime import date, timedelta

import pytest

from pawledger.animals.related import (
    earlier_sightings,
    cluster_linked_notices,
    find_litters,
)
from pawledger.animals.weights import find_weight_outliers
from pawledger.operators.joins import HOT_KEY_ROWS_SETTING
from pawledger.quality.distortions import duplicate_impact_by_region
from pawledger.quality.keys import find_serial_gaps
from pawledger.regions.seasons import detect_spikes
from pawledger.shelters.occupancy import occupancy_intervals, find_overcapacity_periods
from tests.building import notice, table, values


def march_date(day: int) -> date:
    return date(2024, 3, day)


def test_occupancy_counts_animal_with_overlapping_notices_once(spark):
    periods = [
        ("a", "01", "10"),
        ("a", "03", "05"),
        ("a", "08", "12"),
        ("b", "10", "11"),
        ("c", "13", "13"),
    ]
    rows = [
        notice(key, noticesdt=f"202403{start}", noticeedt=f"202403{end}")
        for key, start, end in periods
    ]
    notices_df = table(spark, "notices", rows)
    shelters_df = table(spark, "shelters", [{"careregno": "01", "capacity": 1}])
    assert values(
        occupancy_intervals(notices_df), "first_day", "last_day", "occupancy"
    ) == [
        (march_date(1), march_date(9), 1),
        (march_date(10), march_date(11), 2),
        (march_date(12), march_date(13), 1),
    ]
    assert values(find_overcapacity_periods(notices_df, shelters_df)) == [
        ("01", march_date(10), march_date(11), 1, 2, 2)
    ]


def test_find_litters_ignores_duplicate_rows(spark):
    rows = [
        notice("b"),
        notice("a"),
        notice("a", processstate="종료(입양)"),
        *[notice("c", kindnm="푸들")] * 3,
    ]
    litters_df = find_litters(table(spark, "notices", rows), min_animals=2)
    assert values(litters_df, "animals", "adopted", "members") == [(2, 1, ["a", "b"])]


def test_earlier_sightings_exclude_self_matches(spark):
    sightings = [("b", "01"), ("a", "01"), ("c", "03"), ("c", "06"), ("d", "12")]
    rows = [notice(key, happendt=f"202403{day}") for key, day in sightings]
    links_df = earlier_sightings(table(spark, "notices", rows), max_gap_days=5)
    assert values(links_df, "desertionno", "earlier_desertionno", "gap_days") == [
        ("c", "a", 2),
        ("c", "a", 5),
    ]


@pytest.mark.parametrize("hot_key_rows", [1, 100])
def test_earlier_sightings_ignore_duplicate_and_incomplete_rows(
    spark, set_option, hot_key_rows
):
    set_option(HOT_KEY_ROWS_SETTING, hot_key_rows)
    sightings = [
        ("b", "01"),
        ("c", "01"),
        ("b", "05"),
        (None, "04"),
        ("", "04"),
        ("a", "32"),
    ]
    rows = [notice(key, happendt=f"202403{day}") for key, day in sightings] + [
        notice("a", happendt=None)
    ]
    rows += [
        notice(day, happendt=f"202403{day}", colornm=blank)
        for day in ("02", "03")
        for blank in (None, "")
    ]
    rows += [
        notice("d", kindnm="xy", colornm="z"),
        notice("e", kindnm="x", colornm="yz", happendt="20240302"),
    ]
    assert values(earlier_sightings(table(spark, "notices", rows * 3))) == [
        ("b", march_date(5), "c", march_date(1), 4)
    ]
    assert values(earlier_sightings(table(spark, "notices", []))) == []


@pytest.mark.parametrize("hot_key_rows", [0, 30, 1_000])
def test_earlier_sightings_match_brute_force_search(
    spark, set_option, monkeypatch, hot_key_rows
):
    monkeypatch.setattr("pawledger.animals.related._BUCKETS", 3)
    set_option(HOT_KEY_ROWS_SETTING, hot_key_rows)
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    randrange = random.Random(1).randrange
    sightings = [
        (
            str(randrange(12)),
            march_date(1) + timedelta(randrange(60)),
            str(randrange(40 if randrange(2) else 2)),
        )
        for _ in range(400)
    ]
    best_matches = {}
    for key, day, place in sightings:
        for other_key, other_day, other_place in sightings:
            if (
                other_key != key
                and other_place == place
                and 1 <= (gap := (day - other_day).days) <= 5
            ):
                best_matches[key, day] = min(
                    best_matches.get((key, day), (gap, other_key)), (gap, other_key)
                )
    rows = [
        notice(key, happendt=f"{day:%Y%m%d}", happenplace=place)
        for key, day, place in sightings
    ]
    links_df = earlier_sightings(table(spark, "notices", rows), max_gap_days=5)
    actual = values(
        links_df, "desertionno", "found_on", "gap_days", "earlier_desertionno"
    )
    assert actual == sorted(
        (*later, *earlier) for later, earlier in best_matches.items()
    )


def test_clustering_is_transitive_and_ignores_placeholders(spark):
    links = {
        "a": ("1", "none.jpg"),
        "b": ("1", "b.jpg"),
        "c": ("", "b.jpg"),
        "d": ("", "none.jpg"),
    }
    rows = [
        notice(key, noticeno=number, popfile=photo)
        for key, (number, photo) in links.items()
    ]
    clusters_df = cluster_linked_notices(
        table(spark, "notices", [*rows, notice("e", popfile="none.jpg")]), max_sharers=2
    )
    assert values(clusters_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_weight_outliers_include_correction_when_unambiguous(spark):
    rows = [
        notice(weight=weight)
        for weight in [*["1(Kg)"] * 5, "10(Kg)", "0,6(Kg)", "450(g)", "50(Kg)", "미상"]
    ]
    rare_breed = [notice(kindnm="푸들", weight=weight) for weight in ("1", "1", "900")]
    rare_age = notice(age="2010(년생)", weight="70")
    outliers_df = find_weight_outliers(
        table(spark, "notices", [*rows, *rare_breed, rare_age]), min_peers=5
    )
    assert values(outliers_df, "weight", "peers", "suggested_kg") == [
        ("0,6(Kg)", "breed_and_age", 0.6),
        ("450(g)", "breed_and_age", 0.45),
        ("50(Kg)", "breed_and_age", None),
        ("70", "species", None),
        ("900", "species_and_age", 0.9),
    ]


def test_rows_with_missing_keys_are_not_counted_as_duplicates(spark):
    rows = [
        *[notice("a", processstate="종료(입양)")] * 4,
        notice("a"),
        notice(None),
        notice(None),
        notice(""),
    ]
    assert values(duplicate_impact_by_region(table(spark, "notices", rows))) == [
        ("가도 나시", 8, 4, 50.0, 25.0)
    ]


def test_finds_serial_gaps_within_and_between_blocks(spark):
    rows = [
        notice(noticeno=f"가-2024-{serial}")
        for serial in ("0001", "1", "3", "4095", "4096", "20000")
    ]
    gaps_df = find_serial_gaps(table(spark, "notices", rows))
    assert values(gaps_df, "first_missing", "last_missing") == [
        (2, 2),
        (4, 4094),
        (4097, 19999),
    ]


def test_daily_count_equal_to_threshold_is_not_a_spike(spark):
    daily_counts = {"on the margin": [1, 3, 5], "above it": [1, 3, 6]}
    rows = [
        notice(orgnm=region, happendt=f"2024030{day}")
        for region, counts in daily_counts.items()
        for day, count in enumerate(counts, start=1)
        for _ in range(count)
    ]
    spikes_df = detect_spikes(
        table(spark, "notices", rows),
        table(spark, "holiday_periods", []),
        baseline_days=2,
    )
    assert values(spikes_df) == [("above it", march_date(3), 6, 2.0, 1.0, False)]
