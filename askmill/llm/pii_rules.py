"""High-confidence PII detection using regular expressions and validators.

The patterns only start at valid match boundaries and limit backtracking, so they run in linear time.
"""

from __future__ import annotations

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """An entity span in code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card_number(text: str) -> bool:
    digits = extract_digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def has_only_octets(address: str) -> bool:
    """Return whether every dot-separated number is at most 255, ignoring leading zeros."""
    octets = [part.lstrip("0") for part in address.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


_PII_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", has_only_octets),
    "card": (r"[0-9](?:[ -]?[0-9])++", is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
_COMPILED_RULES = {
    kind: (regex.compile(pattern), validator)
    for kind, (pattern, validator) in _PII_RULES.items()
}

RULE_ENTITY_TYPES = tuple(_PII_RULES)


def rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches that pass validation, sorted by start, then rule order."""
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, validator) in _COMPILED_RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if validator(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
