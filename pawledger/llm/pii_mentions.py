"""Extract structured PII, candidate identifiers and their context patterns from a single text."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import regex

PII_KINDS = ("email", "ip", "card", "phone")
CONTEXT_WORDS = 3

Span = tuple[str, int, int]

# Match the domain first and extend leftwards to keep the running time linear on long runs of letters.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_NUMERIC_RUN = re.compile(r"[+0-9][-+0-9 ().]{6,}+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# An identifier is a sequence of digit groups, or a word containing a digit, an @ or an underscore.
_IDENTIFIER_HINT = re.compile(r"[0-9@_]")
_IDENTIFIER_START = regex.compile(r"(?r)[^\W_][\w.%+-]*|\+|")
_AREA_CODE = re.compile(r"(?<=\()[0-9]{1,5}\) ?[0-9]")
_IDENTIFIER = regex.compile(
    r"[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]++)*(?![\w@])|[+(]?[\w@](?:[.%+-]*+[\w@])*+"
)
_MIN_IDENTIFIER_LENGTH = 5

# Context words are runs of ASCII letters and non-ASCII characters. A few delimiters may separate them from the identifier.
_LETTER = r"A-Za-z\x80-\U0010ffff"
_GAP = rf"[^{_LETTER}0-9]{{0,4}}"
_WORDS_BEFORE = regex.compile(
    rf"(?r)(?:(?<![{_LETTER}])([{_LETTER}]++)(?![{_LETTER}]){_GAP}){{0,{CONTEXT_WORDS}}}"
)
_WORDS_AFTER = regex.compile(
    rf"(?:{_GAP}(?<![{_LETTER}])([{_LETTER}]++)){{0,{CONTEXT_WORDS}}}"
)


def find_structured_pii(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, card numbers and international phone numbers, ordered by kind, then offset.

    Each kind uses its leftmost non-overlapping matches. A match that fails validation is dropped,
    and its substrings are not retried. Offsets are in code points, and the end is exclusive.
    """
    spans = [("email", *span) for span in _find_emails(text)]
    numeric_runs = [run.span() for run in _NUMERIC_RUN.finditer(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        matches = (
            match for run in numeric_runs for match in pattern.finditer(text, *run)
        )
        spans += [(kind, *match.span()) for match in matches if is_valid(match[0])]
    return spans


def find_candidate_identifiers(
    text: str, known_spans: list[Span]
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of identifier-like strings that do not overlap any known span."""
    known_spans = sorted(span[1:] for span in known_spans)
    prefix_max_end = list(accumulate((end for _, end in known_spans), max, initial=0))
    end = 0
    while hint := _IDENTIFIER_HINT.search(text, end):
        start = _IDENTIFIER_START.match(text, end, hint.start()).start()
        start -= bool(_AREA_CODE.match(text, start))
        end = max(_IDENTIFIER.match(text, start).end(), hint.end())
        if (
            end - start >= _MIN_IDENTIFIER_LENGTH
            and prefix_max_end[bisect_left(known_spans, (end,))] <= start
        ):
            yield start, end


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a mention's context patterns, such as `write to _` and `_ for details`, with ASCII letters lowercased."""
    before = _WORDS_BEFORE.match(text, 0, start).captures(1)[::-1]
    after = _WORDS_AFTER.match(text, end).captures(1)
    patterns = [[*before[first:], "_"] for first in range(len(before))]
    patterns += [["_", *after[: last + 1]] for last in range(len(after))]
    return [" ".join(words).encode().lower().decode() for words in patterns]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART.match(text, end, domain.start()):
            end = domain.end()
            yield local_part.start(), end


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
