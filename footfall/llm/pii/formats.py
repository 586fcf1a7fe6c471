"""Rule-based detection of standard-format PII, which is always redacted."""

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")


class Span(NamedTuple):
    """A text span given by code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub(r"[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN without spaces. A valid IBAN gives 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = extract_digits(match)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


# Each pattern runs in linear time. The email pattern also consumes runs that lack a domain, and the
# IP pattern only matches at the start of a number, so no long run is rescanned from each character.
_STANDARD_FORMATS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda match: "@" in match,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_standard_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, in text order."""
    return sort_spans(
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _STANDARD_FORMATS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )


def sort_spans(spans) -> list:
    """Sort spans by start offset, then by kind in ``KINDS`` order."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))
