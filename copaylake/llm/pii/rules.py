"""Rule-based PII detection. These spans are always redacted, regardless of the model's predictions."""

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

# The first two patterns are written to run in linear time: the email pattern consumes a whole word even
# if it isn't an address, and the IP pattern only matches from the first digit of a number.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span given by code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_rule_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for each kind, skipping those that fail validation."""
    if "@" in text:
        yield from (
            Span("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text)
            if match.lastindex
        )
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, is_ipv4),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(extract_digits(value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", value)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_card(value: str) -> bool:
    return 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15
