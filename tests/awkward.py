"""A small dataset in which nearly every row is an edge case.

All data is synthetic, and much of it is deliberately malformed. Values come from small pools,
so ties, duplicates and overlaps are common. Keys are skewed: one notice, shelter, jurisdiction
and collection run each account for about a third of the rows.
"""

from __future__ import annotations

import json
import unicodedata
from datetime import date, timedelta
from random import Random

from pawledger.schema import NOTICE_COLUMNS, SOURCE_NAMES
from tests.building import (
    parse_utc,
    csv_file,
    csv_text,
    build_api_response,
    notice,
    page,
)

_SAMPLE_DATES = [
    date(2024, 12, 20) + timedelta(days)
    for days in (-366, -295, -91, -90, -31, 0, 0, 0, 1, 2, 11, 12, 13, 40)
]
_INVALID_DATES = [
    "2024",
    "20230229",
    "20241301",
    "00000000",
    "2024-12-20",
    "20241220\n",
    " 20241220",
    "２０２４１２２０",
]
_REGIONS = ["가도 나시"] * 10 + [
    " 가도 나시",
    "  ",
    "🐾도",
    "～도",
    *(f"{p}도 {n}군" for p in "다라마" for n in range(6)),
]
_VALUE_POOLS = {
    "happenplace": ["가람길 1 공원"] * 6
    + [" 가람길  1 공원 ", "가람길\t1", " ", *(f"누리길 {n}" for n in range(12))],
    "upkindnm": ["개", "개", "고양이", "기타축종"],
    "kindnm": ["믹스견"] * 6
    + ["푸들", "[고양이]  샴", "[] 샴", "[개]", "[a\nb] [c] 믹스"],
    "colornm": ["흰색"] * 4 + ["검정"],
    "age": ["2022(년생)"] * 8
    + [
        "2021",
        "2017년",
        "2016(년생)",
        "2030(년생)",
        "미상",
        "0",
        "202420242024",
        "２０２２",
    ],
    "weight": [
        "4(Kg)",
        "4.25",
        "0,6(Kg)",
        ".8",
        "5.",
        "3.5.1",
        ".",
        "약 12kg",
        "0",
        "450(g)",
    ],
    "sexcd": ["M", "M", "M", "F", "m"],
    "neuteryn": ["Y", "N", "U "],
    "happenyear": [
        "2024",
        "2024",
        "2025",
        "2025",
        "2024년",
        "2024.0",
        "-1",
        "99999999999",
    ],
    "processstate": ["보호중"] * 4
    + [
        "종료(입양)",
        "종료(입양)",
        "종료(안락사)",
        "종료(반환)",
        "종료(자연사)",
        "종료(안락사 취소, 입양)",
        "종료",
        "입양 대기",
    ],
    "specialmark": [
        "사나움, 피부병",
        "경계 안 함/온순 온순",
        '"애교" 100% ID_TAG\r\n골절\\',
        "Cpv cPV \N{KELVIN SIGN}g",
        unicodedata.normalize("NFD", "온순"),
        " NULL ",
        "NULL",
        "끝\r",
        "긴 글 " * 700 + "사람좋아",
    ],
    "careaddr": ["가도 나시 1", "  다도 1", " "],
    "orgnm": _REGIONS,
    "careregno": ["01", "01", "01", "1", "02", "03", "04", "05", "99"],
    "noticeno": [
        f"가-나-{n:05d}" for n in (*range(0, 300, 2), 4095, 4096, 9000, 999_999_999)
    ]
    + [
        "가-나-2",
        "-5",
        "--7",
        "--9",
        "나\n-1",
        "나\n-3",
        "가-나-1\n",
        "가-나-1234567890",
        *["미부여"] * 20,
    ],
    "popfile": [
        *(f"{n}.jpg" for n in range(900)),
        *["none.jpg"] * 300,
        *["가-나-00002"] * 5,
    ],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "notices": _with_duplicates(
            rng, [_random_notice(rng, keys=400) for _ in range(700)]
        ),
        "notice_updates": _with_duplicates(
            rng,
            [
                _random_update(rng, update_id)
                for update_id in rng.sample(range(999), 500)
            ],
        ),
        "api_pages": [
            _random_page(rng, page_id) for page_id in rng.sample(range(999), 150)
        ],
        "csv_files": [_random_csv_file(rng, file_id) for file_id in range(24)],
        "shelters": [
            {"careregno": shelter_id, "carenm": "쉼터", "capacity": capacity}
            for shelter_id, capacity in [
                ("01", 30),
                ("1", 1),
                ("02", 0),
                ("03", None),
                ("04", -2),
                ("05", 9),
                ("idle", 5),
            ]
        ],
        "jurisdictions": [
            {
                "orgnm": name,
                "province": name[:2],
                "population": rng.choice([1000, 1000, 2000, 7777, 0, None]),
            }
            for name in sorted({*_REGIONS[:-3], "바도 빈군"})
        ],
        "holiday_periods": [
            {
                "period_id": n,
                "period_name": "명절",
                "period_kind": "festival",
                "start_date": start,
                "end_date": end,
            }
            for n, (start, end) in enumerate(
                [
                    (date(2024, 12, 20), date(2025, 1, 1)),
                    (date(2024, 12, 21), date(2024, 12, 21)),
                    (date(2024, 11, 20), date(2024, 11, 1)),
                    (date(2026, 1, 1), date(2026, 12, 31)),
                    (date(2027, 5, 1), date(2027, 5, 2)),
                ]
            )
        ],
        "trait_rules": [
            {
                "rule_id": 20 - n,
                "priority": rng.randrange(3),
                "trait": f"Trait{n}",
                "keyword": keyword,
            }
            for n, keyword in enumerate(
                [
                    "온순",
                    "온순",
                    "경계 안 함",
                    "경",
                    "0%",
                    "D_T",
                    "_",
                    "",
                    "\\",
                    "(+",
                    "cpv",
                    "\r\n골",
                ]
            )
        ],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
    return rng.sample(rows, len(rows))


def _random_notice(rng: Random, keys: int) -> dict:
    def format_or_corrupt_date(value: date) -> str:
        return rng.choice(_INVALID_DATES) if rng.random() < 0.05 else f"{value:%Y%m%d}"

    start_date = rng.choice(_SAMPLE_DATES)
    row = notice(
        "007" if rng.random() < 1 / 3 else str(rng.randrange(keys)),
        happendt=format_or_corrupt_date(rng.choice(_SAMPLE_DATES)),
        noticesdt=format_or_corrupt_date(start_date),
        noticeedt=format_or_corrupt_date(
            start_date + timedelta(rng.choice([-1, 0, 1, 10, 10, 11, 20, 21, 400]))
        ),
        **{name: rng.choice(pool) for name, pool in _VALUE_POOLS.items()},
    )
    return {
        name: rng.choices([value, None, ""], [92, 5, 3])[0]
        for name, value in row.items()
    }


def _random_update(rng: Random, update_id: int) -> dict:
    offset_days = rng.choice([0, 0, 10, 11, 20, 21, 30, 31, 62, 150])
    changed_at = parse_utc("2024-12-01") + timedelta(
        offset_days, microseconds=rng.choice([-1, 0, 0, 1])
    )
    return {
        "update_id": update_id,
        "received_at": changed_at + timedelta(rng.choice([0, 0, 1, 45, 300])),
        "changed_at": None if rng.random() < 0.05 else changed_at,
        **_random_notice(rng, keys=90),
        "careregno": rng.choice(["01", "01", "01", "02", "99", None]),
    }


def _random_page(rng: Random, page_id: int) -> dict:
    def random_record() -> dict:
        fields = zip(SOURCE_NAMES, _random_notice(rng, 500).values())
        record = {name: value for name, value in fields if rng.random() < 0.9}
        return record | rng.choice(
            [
                {},
                {},
                {"desertionNo": 7},
                {"AGE": "1", "tags": [1], "ok": True, "n": "1"},
            ]
        )

    valid_response = build_api_response(
        {"item": [random_record() for _ in range(rng.choice([1, 2, 2, 2, 3]))]},
        rng.randrange(12),
    )
    edge_case_responses = [
        build_api_response({"item": random_record()}, 9),
        build_api_response(
            {"item": [None, random_record(), 3, "text", [random_record()], {}]}, "99"
        ),
        build_api_response({"item": [{}, None, random_record()]}, None),
        build_api_response({"item": json.dumps([random_record()])}, 40.5),
        *(build_api_response(items) for items in ("", {}, [], None, {"item": []})),
        json.dumps(json.loads(valid_response), indent=2),
        *(
            valid_response[:-2],
            valid_response + "}",
            valid_response + valid_response,
            f"[{valid_response}]",
            valid_response.replace('"response"', "'response'"),
        ),
        *("{}", '{"response": 1}', "null", "", "<fault/>", None),
    ]
    return page(
        page_id,
        valid_response if rng.random() < 0.6 else rng.choice(edge_case_responses),
        run_id=rng.choice([2, 2, 2, 10, 11, 12, 13, 14, 15]),
        request_year=rng.choice([2024, 2025]),
        page_no=rng.choice([1, 1, 1, 2, 2, 3, 4, 10]),
        num_rows=rng.choice([2, 2, 2, 1, 0]),
        fetched_at=parse_utc("2026-01-05")
        + timedelta(minutes=rng.randrange(0, 300, 30)),
        http_status=rng.choices([200, 503, None], [18, 1, 1])[0],
    )


def _random_csv_file(rng: Random, file_id: int) -> dict:
    header = rng.choice(
        [
            SOURCE_NAMES,
            SOURCE_NAMES[:22],
            rng.sample([*(name.upper() for name in NOTICE_COLUMNS), "memo, 2"], 26),
        ]
    )
    notices = [_random_notice(rng, 500) for _ in range(rng.choice([0, 1, 2, 3, 30]))]
    records = [[row.get(name.lower(), "-1.5") for name in header] for row in notices]
    if records:
        records[-1] = rng.choice(
            [records[-1], records[-1][:13], [*records[-1], "surplus"]]
        )
        records.insert(rng.randrange(len(records)), [])
    line_terminator = rng.choice(["\n", "\r\n"])
    text = rng.choice(["", "\N{BYTE ORDER MARK}"]) + csv_text(
        [header, *records], line_terminator
    )
    return csv_file(file_id, rng.choice([text, text.removesuffix(line_terminator)]))
