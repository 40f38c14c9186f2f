"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A text span, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


# (*SKIP) skips a failed run. No later start inside it can match, and retrying each one takes quadratic time.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
KINDS = tuple(_PATTERNS)
# Span kind for a card or phone number whose full match fails validation because it includes adjacent digits.
MERGED_NUMBER_KIND = "number"

_DIGITS = "0123456789"


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            len(octet) < 4 and int(octet or 0) <= 255
            for octet in (raw.lstrip("0") for raw in value.split("."))
        )
    digits = [int(character) for character in reversed(value) if character in _DIGITS]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _find_valid_subspans(kind: str, text: str, start: int, end: int) -> Iterator[Span]:
    """Yield the valid parts of an invalid match: card numbers without spaces, or the longest leading phone number."""
    if kind == "card":
        groups = regex.finditer(r"[^ ]+", text, pos=start, endpos=end)
        yield from (
            Span(MERGED_NUMBER_KIND, *group.span())
            for group in groups
            if _is_valid(kind, group[0])
        )
    elif kind == "phone":
        ends = [
            space.start()
            for space in regex.finditer(
                r"(?<=[0-9]) ", text, pos=start, endpos=min(end, start + 40)
            )
        ]
        yield from [
            Span(MERGED_NUMBER_KIND, start, stop)
            for stop in ends
            if _is_valid(kind, text[start:stop])
        ][-1:]


def find_identifiers(text: str) -> list[Span]:
    """Return valid matches sorted by start offset, then in ``KINDS`` order. Matches of different kinds may overlap.

    IP addresses require octets of at most 255, card numbers 12 to 19 digits that pass the Luhn check,
    and phone numbers a leading plus sign and 9 to 15 digits.
    """
    has_digit = any(digit in text for digit in _DIGITS)
    spans, subspans = [], []
    for kind, pattern in _PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            for match in pattern.finditer(text):
                if _is_valid(kind, match[0]):
                    spans.append(Span(kind, *match.span()))
                else:
                    subspans.extend(_find_valid_subspans(kind, text, *match.span()))
    return sorted(spans + subspans, key=lambda span: span.start)


def normalise_identifier(text: str, span: Span) -> str:
    """Return an identifier's canonical form: digits only for card and phone numbers, otherwise lowercase."""
    value = text[span.start : span.end]
    if span.kind in ("card", "phone", MERGED_NUMBER_KIND):
        return "".join(character for character in value if character in _DIGITS)
    return value.lower()
