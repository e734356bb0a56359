"""Linear-time regex detection of fixed-format PII."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")
_AT_SIGN_PATTERN = re.compile(r"@|[(\[]at[)\]]", re.IGNORECASE)
_MIN_DIGITS = {"ip": 4, "card": 13, "phone": 7}


class Span(NamedTuple):
    """A labelled range of code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: list[str]) -> bool:
    values = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans, scanning outwards from each "@" to avoid trying every start position."""
    last_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        min_start = max(last_end, text.rfind("@", 0, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end)


def _is_valid_octet(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits[-3:]) <= 255


def find_pattern_spans(text: str, check_cards: bool = True) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind, sorted by kind and start.

    IP octets must be at most 255, card numbers must have 16 to 19 digits and pass the Luhn check
    (if ``check_cards`` is set), and phone numbers must have 8 to 15 digits.
    """
    spans = list(_find_email_spans(text)) if "@" in text else []
    if not any(digit in text for digit in string.digits):
        return spans
    for match in _IP_PATTERN.finditer(text):
        if all(map(_is_valid_octet, match[0].split("."))):
            spans.append(Span("ip", *match.span()))
    for match in _CARD_PATTERN.finditer(text):
        digits = _DIGIT_PATTERN.findall(match[0])
        if 16 <= len(digits) <= 19 and (passes_luhn(digits) or not check_cards):
            spans.append(Span("card", *match.span()))
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= len(_DIGIT_PATTERN.findall(match[0])) <= 15:
            spans.append(Span("phone", *match.span()))
    return spans


def is_plausible(text: str, span: Span) -> bool:
    """Check that a span meets the minimum requirements of its kind, regardless of formatting.

    Spans embedded in a longer alphanumeric token are rejected.
    """
    value, adjacent_chars = (
        text[span.start : span.end],
        text[span.start - 1 : span.start],
    )
    adjacent_chars += text[span.end : span.end + 1]
    if any(character.isascii() and character.isalnum() for character in adjacent_chars):
        return False
    if span.kind == "email":
        return bool(_AT_SIGN_PATTERN.search(value))
    return (
        len(_DIGIT_PATTERN.findall(value)) >= _MIN_DIGITS[span.kind]
        and value.lower() == value.upper()
    )
