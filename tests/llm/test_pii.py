"""Test structured PII detection, context pattern bootstrapping and redaction. All personal data is synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pawledger.llm import queries
from pawledger.llm.pii import BootstrapConfig, PiiDetector
from pawledger.llm.pii_mentions import (
    PII_KINDS,
    find_structured_pii,
    find_candidate_identifiers,
    extract_context_patterns,
)
from pawledger.operators.joins import HOT_KEY_ROWS_SETTING
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    stored_rows,
    with_conflicting_columns,
    words,
)

FRAGMENTS = [
    *"ab_é🐕@.-+ ()07",
    "255",
    "256",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+1 (202) 555-0100",
    "x@example.com",
]


def find_reference_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn_check(match):
        weighted_digits = (
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn_check(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_structured_pii_matches_reference_regexes(text):
    spans = find_structured_pii(text)
    assert spans == find_reference_pii_spans(text)
    for start, end in find_candidate_identifiers(text, spans):
        assert all(
            end <= pii_start or pii_end <= start for _, pii_start, pii_end in spans
        )


@pytest.mark.parametrize(
    "unit", ["a", "7", "1.", "a@", "+1", "_", "-", "a.", "a1 ", "1-x "]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    text = unit * 100_000 + " x@example.com"
    spans = find_structured_pii(text)
    assert ("email", len(text) - 13, len(text)) in spans
    assert all(
        len(extract_context_patterns(text, *span)) <= 6
        for span in find_candidate_identifiers(text, spans)
    )


def test_extracts_candidate_identifiers_and_context_patterns():
    text = "Oh, just CALL me: (030) 555 0100, or jo_anne.k! In 2024 v2 of AB-123456."
    spans = list(find_candidate_identifiers(text, []))
    assert [text[start:end] for start, end in spans] == [
        "(030) 555 0100",
        "jo_anne.k",
        "AB-123456",
    ]
    patterns = extract_context_patterns(text, *spans[0])
    assert patterns == [
        "just call me _",
        "call me _",
        "me _",
        "_ or",
        "_ or jo",
        "_ or jo anne",
    ]


@pytest.fixture(scope="module")
def contact_texts():
    """Return texts that need two bootstrap iterations.

    Seed matches promote the pattern 'call me on', and the local numbers it finds promote 'mobile'.
    'the' is not promoted because it mostly precedes ordinary words.
    """
    rng = random.Random(1)
    phrases = [f"call me on +1 202 555 01{number:02}" for number in range(30)]
    phrases += [
        f"{prefix} 030 555 02{number:02}"
        for number in range(5)
        for prefix in ("call me on", "Mobile:")
    ]
    phrases += [
        "mobile 040/5550300",
        "once 030 555 0201",
        "on 2024-01-31",
        "order 12345678",
    ]
    phrases += [f"the {name}@example.com" for name in "abcd"] + ["the 1234567"]
    phrases += [
        f"{prefix} {word}" for prefix in ("the", "on") for word in words(rng, 60)
    ]
    return [" ".join([*words(rng, 3), phrase, *words(rng, 3)]) for phrase in phrases]


def discovered(detector, texts):
    rows = detector.spans().collect()
    return Counter(
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in rows
        for span in row.spans
        if span.discovered
    )


def test_trusted_patterns_discover_unseen_identifiers(spark, set_option, contact_texts):
    docs_df = documents(spark, list(enumerate(contact_texts)))
    local_numbers = {
        ("phone", f"030 555 02{number:02}"): 2 + (number == 1) for number in range(5)
    }
    assert (
        discovered(PiiDetector(docs_df, BootstrapConfig(iterations=1)), contact_texts)
        == local_numbers
    )

    set_option(HOT_KEY_ROWS_SETTING, 2)
    detector = PiiDetector(docs_df)
    assert discovered(detector, contact_texts) == {
        **local_numbers,
        ("phone", "040/5550300"): 1,
    }
    assert {row.pattern for row in detector.patterns.collect()} == {
        "call me on _",
        "me on _",
        "mobile _",
    }


def test_redaction_changes_only_pii_spans(spark):
    redactions = {
        "🐕 x@example.com, 192.0.2.1 and 4111-1111-1111-1111!": "🐕 <EMAIL>, <IP> and <CARD>!",
        "ring +192.168.100.200 now": "ring <PHONE> now",
        "x@example.com " * 20_000: "<EMAIL> " * 20_000,
    }
    rows = [*enumerate([*EDGE_CASE_TEXTS, "4111-1111-1111-1112 and 1.2.3.256"])]
    rows += [(doc_id, text) for doc_id in (None, 1, 1) for text in redactions]
    docs_df = with_conflicting_columns(documents(spark, rows))
    redacted_df = PiiDetector(docs_df).redacted()
    assert redacted_df.dtypes == docs_df.dtypes
    actual = redacted_df.collect()
    assert_conflicting_columns_preserved(actual[0])
    assert Counter(row[:2] for row in actual) == Counter(
        (doc_id, redactions.get(text, text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    detector = PiiDetector(documents(spark, []))
    assert (
        detector.spans().collect()
        == detector.redacted().collect()
        == detector.patterns.collect()
        == []
    )


def test_personal_data_query_matches_reference(spark, small_data):
    expected = []
    for doc_id, text in stored_rows(small_data, "documents", "doc_id", "text"):
        spans = find_reference_pii_spans(text)
        serialised_spans, counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        expected.append(
            (doc_id, *(counts[kind] for kind in PII_KINDS), digest, serialised_spans)
        )
    assert sorted(queries.personal_data(spark, small_data).collect()) == sorted(
        expected
    )
