"""Regex detection of structured PII: email addresses, IPv4 addresses, card numbers and phone numbers.

For each kind, the leftmost non-overlapping matches are found and those that fail validation are
dropped. The patterns are written to run in linear time on any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_OR_AT = re.compile(r"[0-9@]")


class Span(NamedTuple):
    """A labelled range of text. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind: in KINDS order first, then any other kinds by name."""
    ranks = {kind: rank for rank, kind in enumerate(KINDS)}
    return sorted(
        spans, key=lambda span: (span.start, ranks.get(span.kind, len(ranks)), span)
    )


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each `@`, since trying every start position is quadratic."""
    search_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : match.start()].rstrip(_MAILBOX_CHARS)
        )
        search_start = match.start() + 1
        if match[1] and start < match.start():
            search_start = match.end()
            yield Span("email", start, match.end())


def pattern_spans(text: str) -> list[Span]:
    if not _DIGIT_OR_AT.search(text):
        return []
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    numeric_spans = [
        Span(kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sort_spans([*_find_emails(text), *numeric_spans])
