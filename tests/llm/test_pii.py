"""PII detection finds personal data and ignores look-alikes. All test values are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pytest

from footfall.llm.pii.boosting import BoostedTrees
from footfall.llm.pii.formats import Span, find_standard_spans
from footfall.llm.pii.redaction import fit_pii, redact_pii
from footfall.llm.pii.synthetic import generate_synthetic_examples
from footfall.llm.queries import personal_data
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_id,
    random_text,
    add_conflicting_columns,
)
from tests.support import data_dir, read_rows, collect_sorted_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _reference_spans(text: str) -> list[Span]:
    """Find standard-format PII spans with a naive regex implementation."""
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn = sum(
                d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits)
            )
            if {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                spans.append(Span(kind, *match.span()))
    return sorted(spans, key=lambda span: span.start)


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_synthetic_examples(spark))


def test_standard_spans_match_reference_patterns():
    rng = random.Random(0)
    fragments = [
        *"@.._-+ ()aé",
        "a@b.c",
        "0",
        "12",
        "255",
        "256",
        "1.2.3",
        "4242",
        "+49 ",
        "٣",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 16)))
        assert find_standard_spans(text) == _reference_spans(text), text


def test_long_repetitive_input_takes_linear_time(model):
    start_time = time.process_time()
    for unit in ("a", "7", "a:"):
        assert model.find(f"{unit * 300_000} @") == []
    assert find_standard_spans("0" * 9_000 + "1.2.3.4") == [Span("ip", 0, 9_007)]
    assert time.process_time() - start_time < 20


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (2_000, 4)).astype(float)
    labels = (features[:, 0] > 2) ^ (features[:, 2] > 5)
    trees = BoostedTrees.fit(features[:1_000], labels[:1_000], trees=20, depth=3)
    assert ((trees.margins(features[1_000:]) > 0) == labels[1_000:]).all()


def test_accuracy_on_held_out_examples(spark, model):
    true_spans = set()
    predicted_spans = set()
    nonstandard_spans = set()
    for n, row in enumerate(generate_synthetic_examples(spark, 800, seed=1).collect()):
        true_spans |= {(n, *span) for span in row.spans}
        findings = model.find(row.text)
        predicted_spans |= {(n, *finding[:3]) for finding in findings}
        nonstandard_spans |= {
            (n, *finding[:3]) for finding in findings if not finding.standard
        }
    assert len(nonstandard_spans & true_spans) / len(nonstandard_spans) > 0.95
    assert len(predicted_spans & true_spans) / len(true_spans) > 0.9
    assert len(nonstandard_spans & true_spans) > len(true_spans) / 2


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "Write to jo.doe [at] example [dot] org today",
            [("email", "jo.doe [at] example [dot] org")],
        ),
        ("Ring (202) 555-0143 after six", [("phone", "(202) 555-0143")]),
        ("Phone: 2025550143.", [("phone", "2025550143")]),
        ("Order 2025550143 has shipped", []),
        ("Their SSN is 000-12-3456.", [("ssn", "000-12-3456")]),
        (
            "Pay DE89 3704 0044 0532 0130 00 now",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        ("seen from 2001:db8:85a3::7334 twice", [("ip", "2001:db8:85a3::7334")]),
        (
            "export API_KEY=q7Rk2mZx9LpW4vTn8bYc1sHd",
            [("secret", "q7Rk2mZx9LpW4vTn8bYc1sHd")],
        ),
        ("Fixed in commit 9fce7a1b3d5f08e2c4a6b8d0f1e3c5a7b9d2e4f6 today", []),
        ("On 2021-03-14 at 15:30:00 about 1 250 000 people paid $3141592", []),
    ],
)
def test_hand_written_sentences(model, text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in model.find(text)
    ] == expected


def test_query_reports_reference_spans(spark):
    dataset_dir = data_dir("sf0.01")
    result = collect_by_id(personal_data(spark, dataset_dir))
    for doc in read_rows(dataset_dir, "documents"):
        spans, row = _reference_spans(doc["text"]), result.pop(doc["doc_id"])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{k}"] == sum(s.kind == k for s in spans) for k in REFERENCE_PATTERNS
        )
        assert not row.spans or re.search("[0-9@]", doc["text"])
    assert not result


def test_detects_secrets_in_token_assignments(model):
    num_tokens = num_detected = 0
    for doc in read_rows(data_dir("sf0.1"), "documents"):
        for match in re.finditer(r'(?i)token = "(\w{40})"', doc["text"]):
            num_tokens += 1
            num_detected += ("secret", *match.span(1)) in [
                s[:3] for s in model.find(doc["text"])
            ]
    assert num_detected >= 0.95 * num_tokens > 100


def test_edge_case_rows(frame, model):
    long_text = random_text("long", 300_000)
    rows = [
        (1, None),
        (2, ""),
        *[(None, "😀 a@1.2.3.4 b")] * 2,
        (3, f"{long_text} a@b.cd"),
    ]
    docs = add_conflicting_columns(frame(rows, DOCS_SCHEMA), "spans", "redacted")
    result = redact_pii(docs, model)
    assert collect_sorted_rows(result, "doc_id", "redacted") == [
        *[(None, "😀 [EMAIL] b")] * 2,
        (1, None),
        (2, ""),
        (3, f"{long_text} [EMAIL]"),
    ]
    assert [span[:3] for span in collect_by_id(result)[None].spans] == [
        ("email", 2, 11),
        ("ip", 4, 11),
    ]
    assert redact_pii(docs.limit(0), model).count() == 0


def test_training_without_candidates_raises(spark):
    with pytest.raises(ValueError):
        fit_pii(generate_synthetic_examples(spark, 0))
