"""Rule-based PII detection using regular expressions and checksums."""

from __future__ import annotations

import re
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Each pattern runs in linear time: a non-matching run of letters or digits is not rescanned from every position.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def extract_digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card_number(text: str) -> bool:
    digits = extract_digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_octet(part: str) -> bool:
    value = part.lstrip("0")
    return len(value) <= 3 and int(value or "0") <= 255


def find_pattern_spans(line: str) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, kind)`` for each kind's leftmost, non-overlapping matches that pass validation."""
    if "@" in line:
        yield from (
            (*match.span(), "email") for match in _EMAIL.finditer(line) if match[1]
        )
    yield from (
        (*match.span(), "ip")
        for match in _IP.finditer(line)
        if all(map(_is_octet, match[0].split(".")))
    )
    yield from (
        (*match.span(), "card")
        for match in _CARD.finditer(line)
        if is_card_number(match[0])
    )
    yield from (
        (*match.span(), "phone")
        for match in _PHONE.finditer(line)
        if 9 <= len(extract_digits(match[0])) <= 15
    )
