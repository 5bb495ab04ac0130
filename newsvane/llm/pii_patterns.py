"""Detect fixed-format PII with regexes and checksums. Each pattern runs in linear time."""

from __future__ import annotations

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII kind and its code point range, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


_DIGIT = re.compile("[0-9]")
# Also consume a local part with no domain, so the regex does not retry from each character.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match[0]))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_DIGIT.findall(match[0])) <= 15


def find_validated_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. Those that fail validation are dropped.
    """
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        ]
    if first_digit := _DIGIT.search(text):
        checks = (
            ("ip", _IP, _is_ip_address),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in checks:
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            spans += [Span(kind, *match.span()) for match in filter(is_valid, matches)]
    return spans
