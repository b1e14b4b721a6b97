"""Regex detection of PII in standard formats, and plausibility checks for non-standard formats."""

from __future__ import annotations

import ipaddress
import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# A match is only valid if the "rest" group matched. Where the group is optional, a failed candidate is consumed whole
# instead of being rescanned, which keeps the search linear in the length of the text.
_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"
    ),
    "ip": re.compile(r"[0-9]+(?P<rest>(?:\.[0-9]+){3})?"),
    "card": re.compile(r"[0-9](?P<rest>(?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+[0-9](?P<rest>[ ().0-9-]+[0-9])"),
}
_DIGIT = re.compile(r"[0-9]")
_OBFUSCATED_EMAIL = re.compile(
    r"[\w.%+-]+(?: ?[\[(]at[\])] ?| AT | ?@ ?)[\w-]+(?:(?: ?[\[(]dot[\])] ?| DOT |\.)[\w-]+)+",
)
_GROUPED_PHONE = re.compile(
    r"\+[0-9 ().-]+|\([0-9]{2,5}\) ?[0-9 -]+|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9]+( [0-9]+)+",
)


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, breaking ties by the order of :data:`KINDS`."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation. Invalid ones are not retried."""
    kinds = (KINDS[:1] if "@" in text else ()) + (
        KINDS[1:] if _DIGIT.search(text) else ()
    )
    matches = (
        (kind, match)
        for kind in kinds
        for match in _PATTERNS[kind].finditer(text)
        if match["rest"]
    )
    return sort_spans(
        [
            Span(kind, *match.span())
            for kind, match in matches
            if _passes_check(kind, match[0])
        ]
    )


def is_plausible(kind: str, value: str) -> bool:
    """Return whether ``value`` could be PII of the given kind, in a standard or non-standard format."""
    if kind == "email":
        return bool(_OBFUSCATED_EMAIL.fullmatch(value))
    if kind == "phone":
        return bool(_GROUPED_PHONE.fullmatch(value)) and _passes_check(kind, value)
    if kind == "ip" and ":" in value:
        return _is_ipv6(value)
    match = _PATTERNS[kind].fullmatch(value)
    return bool(match and match["rest"]) and _passes_check(kind, value)


def luhn_remainder(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10


def _passes_check(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
            for octet in value.split(".")
        )
    digits = "".join(_DIGIT.findall(value))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_unspecified
    except ValueError:
        return False
