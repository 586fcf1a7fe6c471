"""High-recall generation of candidate PII spans, and feature extraction for classifying them."""

import ipaddress
import re
from collections.abc import Iterator

from footfall.llm.pii.formats import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Prefilter: every candidate span and every standard-format span contains a match of this pattern.
TRIGGER = r"(?i)[0-9@]|[\[(]at[\])]|:[a-f]*:"

_AT = r"(?: ?[\[(]at[\])] ?| @ |@)"
_DOT = r"(?: ?[\[(](?:dot|\.)[\])] ?|\.)"
_CANDIDATE_PATTERNS = {
    "email": re.compile(
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{0,8}}"
    ),
    "ip": re.compile(
        rf"(?i)(?<![\w:.])(?:[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}"
        r"|(?:[0-9a-f]{0,4}+:){2,7}[0-9a-f]{1,4}(?!:\w))(?!\w)"
    ),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "secret": re.compile(
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,256}+(?![\w+/-])={0,2}"
    ),
}
# Valid digit counts for each numeric PII kind.
_DIGIT_COUNTS = {"card": range(12, 20), "phone": range(7, 16), "ssn": range(9, 10)}
_NUMBER = re.compile(r"[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
_GROUP = re.compile(r"[+(]?([0-9]+)")
_DATE = re.compile(
    r"(?:19|20)\d\d([./-])\d\d?\1\d\d?\b|\b\d\d?([./-])\d\d?\2(?:19|20)\d\d"
)

# Context keywords that indicate each PII kind, in English, German, French and Spanish.
CUES = {
    "email": ("email", "mail", "contact", "write", "kontakt", "courriel", "correo"),
    "ip": ("ip", "host", "client", "login", "address", "adresse", "dirección"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "iban": ("iban", "account", "transfer", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "key",
        "apikey",
        "secret",
        "password",
        "bearer",
        "passwort",
        "clave",
    ),
}
# Context keywords that indicate non-personal numbers and identifiers.
NEGATIVE_CUES = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "version",
    "build",
    "total",
    "population",
    "part",
    "ticket",
    "commit",
    "checksum",
    "id",
    "bestellung",
    "commande",
    "pedido",
)

# API key prefixes of some widely used services.
_KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk-", "sk_live_", "xoxb-")

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 4


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that looks like PII. Candidates may overlap, and most are false positives.

    Within a sequence of digit groups, every contiguous subsequence is a candidate for each kind
    that allows its digit count, so that two adjacent numbers are both found.
    """
    for kind, pattern in _CANDIDATE_PATTERNS.items():
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    max_digits = max(lengths[-1] for lengths in _DIGIT_COUNTS.values())
    for number in _NUMBER.finditer(text):
        groups = list(_GROUP.finditer(text, *number.span()))
        for index, first in enumerate(groups):
            n_digits = 0
            for last in groups[index : index + max_digits]:
                n_digits += len(last[1])
                if n_digits > max_digits:
                    break
                kinds = (
                    kind
                    for kind, lengths in _DIGIT_COUNTS.items()
                    if n_digits in lengths
                )
                yield from (Span(kind, first.start(), last.end()) for kind in kinds)


def extract_features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: one-hot kind, format features and context features."""
    one_hot = [span.kind == kind for kind in KINDS]
    return [
        *one_hot,
        *_format_features(text[span.start : span.end], span.kind),
        *_context_features(text, span),
    ]


def _format_features(value: str, kind: str) -> list[float]:
    digits = extract_digits(value)
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    return [
        _passes_check(value, digits, kind),
        len(value),
        len(digits),
        int(digits[:1] or -1),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *(value.count(separator) for separator in " -./:["),
        len(set(value) & set(" -./")),
        value.count("(") - value.count(")"),
        value.startswith("+"),
        value.startswith("("),
        bool(_DATE.search(value)),
        value.startswith(_KEY_PREFIXES),
        len(set(value)),
    ]


def _passes_check(value: str, digits: str, kind: str) -> bool:
    if kind == "card":
        return passes_luhn(digits)
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "email":
        return bool(re.search(rf"(?i){_AT}.*{_DOT}[^\W\d_]{{2,}}$", value))
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(re.sub(f"(?i){_DOT}", ".", value)))
        except ValueError:
            return False
    return False


def _context_features(text: str, span: Span) -> list[float]:
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start].lower()
    after = text[span.end : span.end + 3]
    preceding_words = re.findall(r"[^\W_]+", before)[: -_CONTEXT_WORDS - 1 : -1]

    def cue_distance(cues: tuple[str, ...]) -> int:
        return next(
            (i for i, word in enumerate(preceding_words) if word in cues),
            _CONTEXT_WORDS,
        )

    return [
        cue_distance(CUES[span.kind]),
        cue_distance(NEGATIVE_CUES),
        *(_adjacency_score(context) for context in (before[:-4:-1], after)),
        any(symbol in before[-2:] + after[:2] for symbol in "$€£#"),
    ]


def _adjacency_score(context: str) -> int:
    """Score from 0 to 3 how strongly the adjacent characters (nearest first) continue a span."""
    if context[:1].isalnum():
        return 3
    if re.match(r"[()./:-]{1,2}[0-9]| [()][0-9]|[()] [0-9]", context):
        return 2
    return int(bool(re.match(r" [0-9]", context)))
