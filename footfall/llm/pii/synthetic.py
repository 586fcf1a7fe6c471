"""Annotated sentences with synthetic PII, for training when real PII cannot be retained.

All names and numbers are randomly generated. Besides PII in many formats, the sentences contain
hard negatives that must not be redacted, such as dates, prices, versions and order numbers.
"""

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.functions.randomness import DEFAULT_SEED
from footfall.llm.pii.candidates import NEGATIVE_CUES, CUES
from footfall.llm.pii.formats import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_ANNOTATED_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})

# Layout placeholders: # is a digit, N a digit from 2 to 9, H a hexadecimal digit, W a word, * any
# letter or digit, and ^ an uppercase letter or digit.
# Formats that are PII in any context:
_UNAMBIGUOUS_LAYOUTS = {
    "email": (
        "W.W@W.com",
        "W##@W.W.org",
        "W [at] W [dot] net",
        "W(at)W(dot)de",
        "W.W[at]W.fr",
        "W @ W.com",
        "Wé@Wü.de",
    ),
    "ip": (
        "1##.N#.#.1##",
        "N#[.]1##[.]N#[.]#",
        "2HHH:HHH:HHHH::HHHH",
        "fe80::HHHH:HHH:HHHH:HHHH",
        "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
    ),
    "card": (
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+N# ## #### ####",
        "+N# # ## ## ## ##",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "FR## #### #### #### #### #### ###",
        "ES######################",
        "GB## ABCD #### #### #### ##",
    ),
    "secret": (
        "AKIA#" + "^" * 15,
        "AIza#" + "*" * 34,
        "ghp_#" + "*" * 35,
        "sk-#" + "*" * 47,
        "sk_live_#" + "*" * 23,
        "xoxb-###########-" + "*" * 24,
    ),
}
# Formats that are PII only when preceded by a cue word:
_AMBIGUOUS_LAYOUTS = {
    "card": ("################", "#### #### #### ####"),
    "phone": ("N#########", "N##-####", "0### #######", "N## ### ###"),
    "ssn": ("#########", "### ## ####"),
    "secret": (
        "H" * 32,
        "H" * 40,
        "H" * 64,
        "^" * 40,
        "*" * 9 + "#" + "*" * 10,
        "*" * 42 + "#=",
    ),
}
# Formats that are never PII:
_HARD_NEGATIVE_LAYOUTS = (
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/1#/20##",
    "20##-0#-2# 1#:3#:0#",
    "1#:4#:2#",
    "19##-20##",
    "N ### ###",
    "N# ### ###.##",
    "N.###.###",
    "#.########",
    "N#.######",
    "$N######",
    "N##.## €",
    "978-#-####-####-#",
    "#.#.#",
    "N##.#.###.9##",
    "19## 19## 20## 20##",
    "# ## # ## ## # ### ##",
    "## ### ## #### # ##",
    "HHHHHHHH-####-####-####-############",
    "HHH#########HHHHH#######HH",
    "W#########",
    "W@#.#.#",
    "W@W",
    "W @ W",
    "HH:HH:HH",
    "AB##########",
    "XY## #### ####",
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 3_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``count`` rows of ``text``, each annotated with the ``spans`` of all its PII."""

    def generate_batches(batches):
        for batch in batches:
            examples = (
                _generate_sentence(Random(f"{seed}:{n}"))
                for n in batch["id"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(list(examples), _ANNOTATED_SCHEMA)

    return spark.range(count).mapInArrow(
        generate_batches, from_arrow_schema(_ANNOTATED_SCHEMA)
    )


def _generate_sentence(rng: Random) -> dict:
    text, spans = "", []
    for _ in range(3):
        cue, value, kind = _generate_mention(rng)
        text += "".join(
            f"{_generate_word(rng)} " for _ in range(rng.choice((0, 1, 4, 5, 6, 7)))
        )
        separator = rng.choice((" ", ": ", " no. ", " is ", "=", ' = "')) if cue else ""
        if cue:
            text += rng.choice((cue, cue.title())) + separator
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value))._asdict())
        text += (
            value
            + '"' * separator.count('"')
            + rng.choice((" ", " ", " ", ", ", ".\n", "; "))
        )
    return {"text": text, "spans": spans}


def _generate_mention(rng: Random) -> tuple[str | None, str, str | None]:
    """Return an optional cue word, a value, and its PII kind (``None`` for a hard negative)."""
    draw = rng.random()
    negative_cue = rng.choice((None, rng.choice(NEGATIVE_CUES)))
    if draw < 0.4:
        kind = rng.choice(KINDS)
        cue = rng.choice((None, rng.choice(CUES[kind])))
        return (
            cue,
            _with_check_digits(
                _fill_random_layout(rng, _UNAMBIGUOUS_LAYOUTS[kind]), kind
            ),
            kind,
        )
    if draw < 0.7:
        kind = rng.choice(list(_AMBIGUOUS_LAYOUTS))
        value = _fill_random_layout(rng, _AMBIGUOUS_LAYOUTS[kind])
        if draw < 0.53:
            return rng.choice(CUES[kind]), value, kind
        return negative_cue, value, None
    return negative_cue, _fill_random_layout(rng, _HARD_NEGATIVE_LAYOUTS), None


def _fill_random_layout(rng: Random, layouts: tuple[str, ...]) -> str:
    charsets = {"#": string.digits, "N": string.digits[2:], "H": "0123456789abcdef"}
    charsets["*"] = string.ascii_letters + string.digits
    charsets["^"] = string.ascii_uppercase + string.digits
    layout = rng.choice(layouts)
    return "".join(
        _generate_word(rng) if char == "W" else rng.choice(charsets.get(char, char))
        for char in layout
    )


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))


def _with_check_digits(value: str, kind: str) -> str:
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            number for number in candidates if passes_luhn(extract_digits(number))
        )
    if kind == "iban":
        check_digits = 98 - iban_remainder(f"{value[:2]}00{value[4:]}".replace(" ", ""))
        return f"{value[:2]}{check_digits:02}{value[4:]}"
    return value
