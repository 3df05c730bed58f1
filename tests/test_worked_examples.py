"""Test analytical queries on small inputs against hand-calculated results."""

import math
from datetime import date

import pytest

from pawledger.registry import all_queries
from tests.building import (
    csv_file,
    build_api_response,
    notice,
    page,
    update,
    write_data_folder,
)
from tests.comparing import assert_same_rows

ADOPTED = "종료(입양)"
EUTHANISED = "종료(안락사)"


@pytest.fixture
def result(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_data_folder(tmp_path, **tables)
    ).collect()


def rows_to_dicts(columns: str, *rows) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_holiday_surge(result):
    # Together the periods cover March 1 to 6, leaving a 2024 baseline of 9 cases over 360 days.
    periods = rows_to_dicts(
        "period_id period_name start_date end_date",
        (1, "first", date(2024, 3, 1), date(2024, 3, 2)),
        (2, "second", date(2024, 3, 2), date(2024, 3, 6)),
        (3, "reversed", date(2024, 7, 2), date(2024, 7, 1)),
        (4, "to come", date(2026, 1, 1), date(2026, 1, 1)),
    )
    days = [
        "20240301",
        "20240302",
        "20240302",
        *["20240701"] * 9,
        "20240230",
        "20230701",
    ]
    actual = result(
        "holiday_surge",
        notices=[notice(happendt=day) for day in days],
        holiday_periods=periods,
    )
    expected = [
        (1, "first", 2, 3, 1.5, 0.025, 60.0),
        (2, "second", 5, 2, 0.4, 0.025, 16.0),
    ]
    assert_same_rows(actual, [*expected, (4, "to come", 1, 0, 0.0, 0.0, None)])


def areas() -> dict:
    """Build tables where a, b and c have 1, 2 and 4 cases per 100 residents and adoption rates of 100%, 0% and 50%."""
    states_by_area = {
        "a": [ADOPTED],
        "b": [None] * 2,
        "c": [ADOPTED, None] * 2,
        "uncounted": [ADOPTED],
        "unlisted": [ADOPTED],
    }
    return {
        "notices": [
            notice(orgnm=name, processstate=state)
            for name, states in states_by_area.items()
            for state in states
        ],
        "jurisdictions": rows_to_dicts(
            "orgnm province population",
            *[("a", "north", 100), ("b", "north", 100), ("c", "south", 100)],
            *[
                ("quiet", "south", 300),
                ("uncounted", "south", 0),
                ("empty", "west", 50),
            ],
        ),
    }


def test_province_per_capita(result):
    expected = [
        ("north", 200, 3, 1500.0, 100 / 3),
        ("south", 400, 4, 1000.0, 50.0),
        ("west", 50, 0, 0.0, None),
    ]
    assert_same_rows(result("province_per_capita", **areas()), expected)


def test_percapita_corr(result):
    # x = 1, 2, 4 and y = 1, 0, 1/2 give Sxy = -1/2, Sxx = 14/3 and Syy = 1/2. Their ranks are 1, 2, 3 and 3, 1, 2.
    expected = [
        ("jurisdiction", 3, -0.5 / math.sqrt(14 / 3 * 0.5), -0.5),
        ("province", 2, -1.0, -1.0),
    ]
    assert_same_rows(result("percapita_corr", **areas()), expected)


def test_factor_effects(result):
    # 2 of 2 males and 1 of 2 females are adopted, against 1.5 expected each: chi-square is 2 * (1/6 + 1/2).
    # Notice periods of 0, 2 and 4, 6 days give a total sum of squares of 20 and a between-group sum of squares of 16.
    cases = [
        ("M", ADOPTED, "01"),
        ("M", ADOPTED, "03"),
        ("F", ADOPTED, "05"),
        ("F", None, "07"),
    ]
    rows = [
        notice(sexcd=sex, processstate=state, noticeedt=f"202403{end_day}")
        for sex, state, end_day in cases
    ]
    constant_factors = [
        (factor, 1, 0.0, 0.0, 0.0)
        for factor in ("upkindnm", "kindnm", "age_group", "neuteryn", "colornm")
    ]
    assert_same_rows(
        result("factor_effects", notices=rows),
        [("sexcd", 2, 4 / 3, math.sqrt(1 / 3), 0.8), *constant_factors],
    )


def test_outcome_rules(result):
    # The adoption rate is 2/4 overall, 2/3 for dogs and 2/2 for males, both of which are dogs.
    empty_fields = {"kindnm": None, "colornm": "", "neuteryn": None, "age": None}
    cases = [
        ("개", "M", ADOPTED),
        ("개", "M", ADOPTED),
        ("개", None, None),
        ("고양이", None, None),
    ]
    rows = [
        notice(upkindnm=species, sexcd=sex, processstate=state, **empty_fields)
        for species, sex, state in cases
    ]
    rules = {
        "upkindnm=개": (3, 2, 2 / 3, 4 / 3),
        "sexcd=M": (2, 2, 1.0, 2.0),
        "sexcd=M & upkindnm=개": (2, 2, 1.0, 2.0),
    }
    expected = [
        (age + rule, "Adoption", *metrics)
        for rule, metrics in rules.items()
        for age in ("", "age_group=Unknown & ")
    ]
    assert_same_rows(result("outcome_rules", notices=rows), expected)


def test_open_backlog(result):
    updates = [
        update(1, "reopened", "2024-02-20T23:00", orgnm="가"),
        update(2, "reopened", "2024-03-10", orgnm="가", processstate=ADOPTED),
        update(3, "reopened", "2024-04-15", orgnm="가"),
        update(4, "moved", "2024-02-19", orgnm="가", processstate=None),
        update(5, "moved", "2024-04-01", "2024-06-01", orgnm="나"),
        update(6, "moved", "2024-05-01", orgnm="나", processstate=EUTHANISED),
    ]
    march, april, may = (date(2024, month, 1) for month in (3, 4, 5))
    expected = [
        (march, "가", 2, 1, 1, 0),
        (april, "나", 1, 0, 0, 1),
        (may, "가", 1, 0, 0, 1),
    ]
    assert_same_rows(result("open_backlog", notice_updates=updates), expected)


def test_time_to_outcome(result):
    # Notices start on March 1, so the adoptions took 1, 2, 4 and 13 days. Only a notice's first closing event counts.
    updates = [
        update(day, str(day), f"2024-03-{day:02}T12:00", processstate=ADOPTED)
        for day in (2, 3, 5, 14)
    ]
    updates += [update(20, "2", "2024-03-20", processstate=EUTHANISED)]
    updates += [update(21, "early", "2024-02-29", processstate=ADOPTED)]
    updates += [
        update(22, "open", "2024-03-09"),
        update(23, "given", "2024-03-01", processstate="종료(기증)"),
    ]
    expected = [
        ("개", "Adoption", 4, 5.0, 10.0, 2, 13),
        ("개", "Other", 1, 0.0, 10.0, 0, 0),
    ]
    assert_same_rows(result("time_to_outcome", notice_updates=updates), expected)


def test_crowding_outcomes(result):
    # Shelter 01 has a capacity of 2. It holds 3 animals on March 5, and only c on March 11.
    early_end = {"noticeedt": "20240305"}
    rows = [
        *[notice("a", processstate=ADOPTED, **early_end)] * 2,
        notice("b", processstate=EUTHANISED, **early_end),
    ]
    rows += [notice("c"), notice("d", careregno="unlisted", processstate=ADOPTED)]
    rows += [notice(None), notice("e", careregno=None)]
    actual = result(
        "crowding_outcomes", notices=rows, shelters=[{"careregno": "01", "capacity": 2}]
    )
    assert_same_rows(
        actual, [(6, 3, 200 / 3, 100 / 3), (2, 1, 0.0, 0.0), (None, 1, 100.0, 0.0)]
    )


def test_reconcile_pages(result):
    def build_response(*records):
        return build_api_response(
            {"item": rows_to_dicts("desertionNo orgNm processState", *records)}
        )

    pages = [
        page(
            1,
            build_response(
                ("new", "가", None),
                ("closed", "가", "보호중"),
                ("blank", "나", ""),
                ("", "가", None),
            ),
        ),
        page(2, build_response(("closed", "가", ADOPTED))),
        page(3, build_response(("lost", "나", "보호중")), http_status=500),
    ]
    rows = [
        notice("closed", orgnm="나"),
        notice("blank", orgnm="", processstate=None),
        notice("lost", orgnm="나"),
    ]
    assert_same_rows(
        result("reconcile_pages", api_pages=pages, notices=rows),
        [("가", 1, 0, 0, 1), ("나", 0, 1, 1, 0)],
    )


def test_page_key_drift(result):
    pages = [
        page(
            1,
            build_api_response(
                {
                    "item": [
                        {"age": "3", "Age": {"age": 1}},
                        {"age": 3},
                        {"age": None},
                        {},
                    ]
                }
            ),
        ),
        page(2, build_api_response({"item": {"age": ""}})),
        page(3, build_api_response({"item": {"chip": True}}), request_year=2025),
    ]
    expected = [
        (2024, "age", True, 4, 1, 2, 1),
        (2024, "Age", False, 1, 4, 0, 1),
        (2025, "chip", False, 1, 0, 0, 1),
    ]
    assert_same_rows(result("page_key_drift", api_pages=pages), expected)


def test_delivery_drift(result):
    # The share of dogs drops from 80% to 70%, exactly the drift threshold, and 20% of rows move to a new jurisdiction.
    stored = (
        [notice()] * 8 + [notice(upkindnm="고양이")] * 2 + [notice(happenyear="2023")]
    )
    delivered = (
        [notice()] * 10 + [notice(orgnm=None)] * 4 + [notice(upkindnm="고양이")] * 6
    )
    actual = {
        row[:2]: row[2:]
        for row in result(
            "delivery_drift", notices=stored, csv_files=[csv_file(1, delivered)]
        )
    }
    assert len(actual) == 16
    assert actual[2024, "upkindnm"] == (10, 20, 0, 0, 0.1, True)
    assert actual[2024, "orgnm"] == (10, 20, 1, 0, 0.2, False)
    assert actual[2023, "orgnm"] == (1, 0, 0, 1, None, False)


def test_match_shelters(result):
    columns = "careregno carenm caretel careaddr"
    shelters = rows_to_dicts(
        columns,
        ("01", "Paw Inn", "01-23", "Elm 1"),
        ("02", "Paw Inn", "01-23", "Oak 2"),
    )
    shelters += rows_to_dicts(columns, ("03", "", "", "Fir"))
    expected_matches = {
        ("03", "Paw Inn", "01-23", "Elm 1"): ("03", "number"),
        (None, "PawInn", "(01) 23", "Oak2 (yard)"): ("02", "details"),
        ("99", "paw inn", "0123", " Elm 1"): ("01", "details"),
        ("", "Paw Inn", "0123", None): (None, "ambiguous"),
        (None, "Paw Inn", "9", "Ash"): (None, "unmatched"),
        (None, " ", "-", "Fir"): (None, "unmatched"),
    }
    actual = result(
        "match_shelters",
        notices=rows_to_dicts(columns, *expected_matches) * 2,
        shelters=shelters,
    )
    assert_same_rows(
        actual,
        [(None, *details, *match) for details, match in expected_matches.items()] * 2,
    )


def test_shelter_ledger(result):
    updates = [
        update(1, "a", "2024-01-30T12:00"),
        update(2, "a", "2024-02-10", weight="5"),
        *[update(3, "a", "2024-03-01", careregno="02")] * 2,
        update(4, "a", "2024-03-03", careregno="02", processstate=ADOPTED),
        update(5, "a", "2024-03-05", careregno="02"),
        update(6, "never open", "2024-03-09", processstate=ADOPTED),
    ]
    expected = [
        ("01", date(2024, 1, 1), 0, 1, 0, 0, 1, 1.5),
        ("01", date(2024, 2, 1), 1, 0, 0, 0, 1, 29.0),
        ("01", date(2024, 3, 1), 1, 0, 0, 1, 0, 0.0),
        ("02", date(2024, 3, 1), 0, 2, 1, 0, 1, 6.0),
    ]
    assert_same_rows(result("shelter_ledger", notice_updates=updates), expected)
