"""Test rule matching, theme extraction and negation detection in remarks, and place name canonicalisation."""

import unicodedata
from collections import Counter
from random import Random

import pytest

from pawledger.places.spellings import resolve_report_places, canonicalise_places
from pawledger.remarks.rules import apply_rules
from pawledger.remarks.themes import find_themes
from pawledger.remarks.words import outcomes_by_negated_trait
from pawledger.sources.tables import read_table, read_tables
from tests.building import notice, table, values
from tests.comparing import assert_matches_statement


def test_join_fallback_for_long_rule_list_matches_sql(spark, awkward_data):
    labelled_df = apply_rules(
        *read_tables(spark, awkward_data, "notices", "trait_rules"), max_inline_rules=2
    )
    assert_matches_statement(labelled_df, "classify_by_rules", awkward_data)


def test_only_negated_mentions_are_ignored(spark):
    remarks = [
        "입질 없음",
        "경계심은 없고 온순함",
        "경계 안 함, 입질",
        "외상 있음, 식욕 없음",
    ]
    traits_df = outcomes_by_negated_trait(
        table(spark, "notices", [notice(specialmark=remark) for remark in remarks])
    )
    assert values(traits_df, "published_trait", "affirmed_trait") == [
        ("Behavioral_Issue", "Behavioral_Issue"),
        ("Behavioral_Issue", "Normal_Status"),
        ("Behavioral_Issue", "Socialized"),
        ("Medical_Issue", "Medical_Issue"),
    ]


def test_negation_is_scoped_to_its_clause(spark):
    negated = [
        "질병 소견 없음",
        "안 짖음",
        "짖음 전혀 없음",
        "입질이나 경계 없음",
        "탈수 심함 외상 없음",
        "피부병(-)",
    ]
    affirmed = [
        "피부병 있음 기력 없음",
        "뒷다리 골절 의심 일어서지 못함",
        "상자 안에서 발견 얼굴 외상",
        "외상. 특이사항 없음",
    ]
    traits_df = outcomes_by_negated_trait(
        table(
            spark,
            "notices",
            [notice(specialmark=remark) for remark in negated + affirmed],
        )
    )
    assert values(traits_df, "published_trait", "affirmed_trait", "total_cases") == [
        ("Behavioral_Issue", "Normal_Status", 3),
        ("Medical_Issue", "Medical_Issue", 4),
        ("Medical_Issue", "Normal_Status", 3),
    ]


@pytest.mark.parametrize("words_shown", [1, 8])
def test_opposite_remarks_get_separate_themes(spark, words_shown):
    remarks = [
        "입질 있음",
        "만지면 입질",
        "입질 없음",
        "낯선 사람 경계",
        "경계심 많음",
        "사람 좋아함",
        "온순함",
        "매우 온순",
    ]
    remarks += ["피부병 치료 중", "치료 중"]
    rows = [notice(specialmark=remark) for remark in remarks * 6]
    themes_df = find_themes(table(spark, "notices", rows), words_shown=words_shown)
    assert values(themes_df, "topic", "total_cases", "known_trait") == [
        ("경계", 12, "Behavioral_Issue"),
        ("온순", 12, "Socialized"),
        ("입질", 12, "Behavioral_Issue"),
        ("입질 없음", 6, None),
        ("좋아", 6, None),
        ("치료", 12, "Medical_Issue"),
    ]


def test_finds_synthetic_themes_with_exact_counts_and_rates(spark):
    topic_phrases = {
        "착용": ["빨간 목줄 착용", "파란 목줄 착용", "하네스 착용"],
        "골절": ["뒷다리 골절 의심", "골절 골절"],
        "탈수": ["탈수 의심"],
        "cpv": ["CPV 양성", "cpv"],
        "얌전": ["매우 얌전함", "얌전"],
    }
    rng = Random(5)
    remarks = [
        ", ".join(map(rng.choice, rng.sample([*topic_phrases.values()], 1 + n % 3)))
        for n in range(300)
    ]
    remarks += [
        None,
        "",
        "123",
        "한번만",
        "하네스 착용 / 파란 목줄 착용",
        "긴 글 " * 3_000 + "탈수 의심",
    ]
    rows = [
        notice(specialmark=remark, processstate=rng.choice(["종료(입양)", None]))
        for remark in remarks
    ]

    expected = {}
    for topic, phrases in topic_phrases.items():
        words = set(" ".join(phrases).lower().split()) - {"의심", "매우", "얌전함"}
        states = [
            row["processstate"]
            for row in rows
            if any(phrase in (row["specialmark"] or "") for phrase in phrases)
        ]
        expected[topic] = (
            words,
            len(states),
            pytest.approx(100 * states.count("종료(입양)") / len(states)),
        )
    themes = find_themes(table(spark, "notices", rows)).collect()
    actual = {
        row.topic: (set(row.top_words.split(", ")), row.total_cases, row.adoption_rate)
        for row in themes
    }
    assert actual == expected
    assert {row.topic: row.known_trait for row in themes if row.known_trait} == {
        "골절": "Medical_Issue"
    }


def test_merges_spelling_variants_but_not_neighbouring_places(spark):
    # Synthetic places. The first spelling in each group is the most frequent, and the typos are intentional.
    places = [
        [
            "가람길 12 마을회관",
            " 가람길12  마을 회관 인근",
            "가람길 12번지 (마을회관)",
            "가람길 12 마을회괸",
            "가람길 １２ 마을회관",
            unicodedata.normalize("NFD", "가람길 12 마을회관"),
        ],
        ["가람길 13 마을회관"],
        ["가람길 1-2 마을회관"],
        ["가림길 12 마을회관"],
        ["가람길 12 놀이터", "가람길 12 놀이터 근처"],
        ["가람길 12 아파트 101동"],
        ["가람길 12 아파트 102동"],
        ["ABC 마트", "abc마트"],
        ["관내"],
    ]
    rows = [
        notice(happenplace=text)
        for spellings in places
        for text in [spellings[0], *spellings]
    ]
    rows += [notice(happenplace=text) for text in (None, "", " - ")] + [
        notice(orgnm=None, happenplace="abc마트")
    ]
    canonical_df = canonicalise_places(table(spark, "notices", rows))
    expected = [
        ("가도 나시", text, group[0], len(group) + 1, group == ["관내"])
        for group in places
        for text in group
    ]
    assert values(
        canonical_df,
        "orgnm",
        "happenplace",
        "canonical_place",
        "place_rows",
        "is_vague",
    ) == [
        (None, "abc마트", "abc마트", 1, False),
        *sorted(expected),
    ]


def test_merges_typo_without_address_but_not_rare_similar_places(spark):
    # Synthetic places; 주챠장 is an intentional typo.
    common = [
        "가람길 5 초등학교",
        "가람길 5 아파트 정문",
        "중앙공원 주차장",
        "물류센터 A동",
    ]
    rare = [
        "가람길 5 고등학교",
        "가람길 5 아파트 후문",
        "중앙공원 세차장",
        "물류센터 B동",
    ]
    rows = [
        notice(happenplace=text) for text in [*common * 30, *rare, "중앙공원 주챠장"]
    ]
    actual = dict(
        values(
            canonicalise_places(table(spark, "notices", rows)),
            "happenplace",
            "canonical_place",
        )
    )
    assert actual == {
        **{text: text for text in common + rare},
        "중앙공원 주챠장": "중앙공원 주차장",
    }


def add_typo(text: str, rng: Random) -> str:
    """Change one jamo (initial consonant, vowel or final consonant) of a random Hangul syllable in the text."""
    index = rng.choice(
        [index for index, character in enumerate(text) if "가" <= character <= "힣"]
    )
    stride, jamo_count = rng.choice([(588, 19), (28, 21), (1, 28)])
    old_jamo = (ord(text[index]) - ord("가")) // stride % jamo_count
    new_jamo = (old_jamo + rng.randrange(1, jamo_count)) % jamo_count
    return (
        text[:index]
        + chr(ord(text[index]) + (new_jamo - old_jamo) * stride)
        + text[index + 1 :]
    )


def test_resolves_misspelled_places_with_high_precision_and_recall(spark, small_data):
    notices_df = read_table(spark, small_data, "notices")
    rng = Random(3)
    well_formed_df = notices_df.filter(
        "orgnm = trim(orgnm) AND happenplace RLIKE '^[가-힣]+길 [0-9]+( [가-힣]+)+$'"
    )
    places = rng.sample(
        values(
            well_formed_df.filter("happenplace NOT LIKE '%인근'").distinct(),
            "orgnm",
            "happenplace",
        ),
        400,
    )
    # Synthetic reports, each with an intentional typo.
    reports = [
        {
            "report_id": report_id,
            "orgnm": f"{name} ",
            "happenplace": add_typo(text, rng),
        }
        for report_id, (name, text) in enumerate(places)
    ]
    resolved_df = resolve_report_places(
        table(spark, "found_reports", [*reports, {"report_id": -1}]), notices_df
    )
    unmatched_row, *actual = values(
        resolved_df, "report_id", "canonical_place", "place_notices"
    )
    assert unmatched_row == (-1, None, 0) and len(actual) == len(reports)
    match_counts = Counter(
        place.replace(" ", "") == places[report_id][1].replace(" ", "")
        for report_id, place, notice_count in actual
        if notice_count
    )
    assert match_counts[True] >= 0.99 * match_counts.total(), "precision"
    assert match_counts[True] >= 0.9 * len(reports), "recall"
