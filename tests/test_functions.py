"""Edge-case tests for column expressions."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import explode, format_string, lit

from pawledger.functions.dates import add_days, is_valid_date, parse_date, utc_date
from pawledger.functions.labels import bucketize, classify_by_keywords
from pawledger.functions.numbers import (
    extract_first_decimal,
    extract_first_integer,
    rounded_quotient,
    format_decimal,
)
from pawledger.functions.text import first_word, normalize_spaces, extract_terms
from pawledger.sources.tables import literal_table
from pawledger.vocabulary import AGE_BANDS, LEGAL_ZONES, NO_TRAIT, TRAIT_KEYWORDS
from tests.building import parse_utc


def assert_maps(spark, expression, expected: dict, input_type: str = "string"):
    input_df = literal_table(
        spark, [(value,) for value in expected], f"value {input_type}"
    )
    assert (
        dict(zip(expected, (row[0] for row in input_df.select(expression).collect())))
        == expected
    )


def test_date_parsing_matches_calendar_for_all_month_day_combinations(spark):
    years = [0, 1, 999, 1000, 1582, 1900, 2000, 2023, 2024, 9999]
    input_df = spark.range(10_000).withColumn("year", explode(lit(years)))
    input_df = input_df.select(format_string("%04d%04d", "year", "id").alias("text"))
    parsed_dates = dict(
        input_df.filter(is_valid_date("text"))
        .select("text", parse_date("text"))
        .collect()
    )
    ordinals = [
        n
        for y in years[1:]
        for n in range(date(y, 1, 1).toordinal(), date(y, 12, 31).toordinal() + 1)
    ]
    assert parsed_dates == {
        day.isoformat().replace("-", ""): day for day in map(date.fromordinal, ordinals)
    }


def test_is_valid_date_requires_eight_ascii_digits(spark):
    invalid_dates = [
        None,
        "",
        "2024",
        "2024-01-01",
        " 20240101",
        "20240101\n",
        "+2020101",
        " 2020101",
        "２０２４０１０１",
        "2020101.",
    ]
    assert_maps(spark, is_valid_date("value"), dict.fromkeys(invalid_dates, False))


def test_extract_first_integer(spark):
    expected = {
        "2024(60일미만)(년생)": 2024,
        "-3": 3,
        "007": 7,
        "2147483648": None,
        "２０２２": None,
        "": None,
        None: None,
    }
    assert_maps(spark, extract_first_integer("value"), expected)


def test_extract_first_decimal(spark):
    valid_cases = {"3.5(Kg)": 3.5, "약 4kg": 4.0, ".8": 0.8, "5.": 5.0, "0,6(Kg)": 0.0}
    assert_maps(
        spark,
        extract_first_decimal("value"),
        valid_cases | dict.fromkeys(["3.5.1", ".", "", "9" * 400, None]),
    )


def test_rounded_quotient_rounds_half_up_and_returns_null_for_zero_divisor(spark):
    expected = {200: Decimal("0.29"), 57: Decimal("1.00"), 0: None}
    assert_maps(spark, rounded_quotient(lit(57), "value", 2), expected, "bigint")


def test_format_decimal_strips_at_most_one_trailing_zero(spark):
    expected = {
        2.0: "2.0",
        0.5: "0.5",
        0.67: "0.67",
        100.0: "100.0",
        12_345_678.0: "12345678.0",
        None: None,
    }
    assert_maps(spark, format_decimal("value"), expected, "double")


def test_bucketize_upper_bounds_are_inclusive(spark):
    age_groups = {
        -1: "Baby(0-2)",
        2: "Baby(0-2)",
        3: "Adult(3-7)",
        7: "Adult(3-7)",
        8: "Senior(8+)",
    }
    assert_maps(spark, bucketize("value", AGE_BANDS), age_groups, "int")
    assert_maps(
        spark,
        bucketize("value", LEGAL_ZONES).substr(1, 2),
        {10: "01", 11: "02", 20: "02", 21: "03"},
        "int",
    )


def test_classify_by_keywords_returns_first_matching_trait_and_ignores_negation(spark):
    keyword_cases = {
        f"매우 {keyword}함": trait
        for trait, keywords in TRAIT_KEYWORDS.items()
        for keyword in keywords
    }
    edge_cases = {
        "온순, 피부병, 사나움": "Behavioral_Issue",
        "외상 없음": "Medical_Issue",
        "사람 좋아": NO_TRAIT,
        None: NO_TRAIT,
    }
    assert_maps(
        spark,
        classify_by_keywords("value", TRAIT_KEYWORDS, NO_TRAIT),
        keyword_cases | edge_cases,
    )


def test_only_ascii_space_delimits_words(spark):
    assert_maps(
        spark, normalize_spaces("value"), {"  a   b ": "a b", "\ta\t\tb": "\ta\t\tb"}
    )
    assert_maps(
        spark,
        first_word("value"),
        {"  가도 나시": "가도", "a\tb c": "a\tb", "  ": None, None: None},
    )


def test_extract_terms_matches_runs_of_hangul_and_ascii_letters(spark):
    assert_maps(
        spark,
        extract_terms("value"),
        {"CPV양성(+)/2차 ㅠㅠ": ["cpv양성", "차"], "\N{KELVIN SIGN}g": ["g"], None: []},
    )


def test_timestamp_functions_ignore_session_time_zone(spark, set_option):
    set_option("spark.sql.session.timeZone", "America/New_York")
    expected = {
        parse_utc("2024-03-01"): date(2024, 3, 1),
        parse_utc("1969-12-31T23:59:59.5"): date(1969, 12, 31),
    }
    assert_maps(spark, utc_date("value"), expected, "timestamp")
    assert_maps(
        spark,
        utc_date(add_days("value", 20)),
        {parse_utc("2024-03-01"): date(2024, 3, 21)},
        "timestamp",
    )
