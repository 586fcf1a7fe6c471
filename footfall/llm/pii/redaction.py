"""PII redaction using boosted trees to classify high-recall candidate spans.

Email addresses, IPv4 addresses, card numbers and international phone numbers in standard formats
are always redacted. For everything else, permissive patterns generate overlapping candidates,
boosted trees score each on format and context, and a calibrated per-kind threshold filters them.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.arrow import to_matrix, to_numpy
from footfall.functions.columns import ColumnOrName
from footfall.llm.batches import map_texts, sanitize_text
from footfall.llm.numerics import fit_calibration, sigmoid
from footfall.llm.pii.boosting import BoostedTrees
from footfall.llm.pii.candidates import TRIGGER, extract_features, find_candidate_spans
from footfall.llm.pii.formats import KINDS, Span, sort_spans, find_standard_spans
from footfall.llm.rows import text_hash

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "standard": pa.bool_(),
        "probability": pa.float64(),
    }
)
_REDACTION_TYPE = pa.struct({"spans": pa.list_(_FINDING_TYPE), "redacted": pa.string()})
_LABELLED_SCHEMA = "text_hash long, kind string, start long, end long, right boolean, features array<float>"
_CANDIDATE_BATCH_SIZE = 2_048


class Finding(NamedTuple):
    """A span to redact, with a standard-format flag and its predicted probability."""

    kind: str
    start: int
    end: int
    standard: bool
    probability: float


@dataclass(frozen=True)
class PiiTrainingConfig:
    """Settings for training on a hash-based sample of up to ``max_proposals`` labelled candidates.

    Candidates from a third of the texts are held out to calibrate the probabilities and select
    each kind's threshold: the lowest value of at least 0.5 that reaches the target ``precision``.
    """

    max_proposals: int = 60_000
    trees: int = 60
    depth: int = 5
    precision: float = 0.98


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, a linear calibration from margin to log odds, and per-kind thresholds."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    def report(self, text: ColumnOrName) -> Column:
        """Return a struct of the detected ``spans`` and ``redacted`` text (null if no spans)."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            results = [([], None)] * len(texts)
            for index in np.flatnonzero(
                to_numpy(pc.match_substring_regex(texts, TRIGGER))
            ):
                doc_text = texts[index].as_py()
                if findings := self.find(doc_text):
                    results[index] = (
                        list(map(tuple, findings)),
                        _redact(doc_text, findings),
                    )
            return pa.array(results, _REDACTION_TYPE)

        return map_texts(redact_batch, _REDACTION_TYPE, text)

    def find(self, text: str) -> list[Finding]:
        """Return standard spans plus non-overlapping candidates, chosen greedily by probability."""
        findings = [Finding(*span, True, 1.0) for span in find_standard_spans(text)]
        covered = np.zeros(len(text), bool)
        for finding in findings:
            covered[finding.start : finding.end] = True
        for finding in sorted(self._accepted(text), key=lambda f: (-f.probability, f)):
            if not covered[finding.start : finding.end].any():
                covered[finding.start : finding.end] = True
                findings.append(finding)
        return sort_spans(findings)

    def _accepted(self, text: str) -> Iterator[Finding]:
        slope, intercept = self.calibration
        for spans in batched(find_candidate_spans(text), _CANDIDATE_BATCH_SIZE):
            features = np.array(
                [extract_features(text, span) for span in spans], np.float32
            )
            probabilities = sigmoid(slope * self.trees.margins(features) + intercept)
            for span, probability in zip(spans, probabilities.tolist()):
                if probability >= self.thresholds[span.kind]:
                    yield Finding(*span, False, probability)


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``spans`` (``Finding`` structs sorted by start, then kind) and the ``redacted`` text.

    Each span is replaced with a placeholder such as ``[EMAIL]``. Standard spans of different kinds
    may overlap, in which case they share a placeholder. Probability ties between overlapping
    candidates are broken by kind name, start and end. Null or empty text has no spans and is left
    unchanged, and long text is scanned in full in linear time. Rows are processed independently,
    so duplicates get identical results. Other columns are preserved unless they share a name with
    an output column, and empty input returns no rows.
    """
    report = model.report("text")
    return docs.withColumns(
        {"spans": report["spans"], "redacted": F.coalesce(report["redacted"], "text")}
    )


def fit_pii(
    annotated: DataFrame, config: PiiTrainingConfig = PiiTrainingConfig()
) -> PiiModel:
    """Train a model on rows of ``text`` and ``spans``: (kind, start, end) structs for all its PII.

    A candidate is labelled positive only if it exactly matches an annotated span. A kind with no
    positive candidates in the held-out set is never selected. Raises ``ValueError`` if the
    training or held-out split has no candidates.
    """

    def label_candidates(batches):
        for batch in batches:
            for row in batch.to_pylist():
                true_spans = {
                    Span(*map(span.get, Span._fields)) for span in row["spans"] or ()
                }
                for spans in batched(
                    find_candidate_spans(row["text"]), _CANDIDATE_BATCH_SIZE
                ):
                    vectors = np.array(
                        [extract_features(row["text"], s) for s in spans], np.float32
                    )
                    yield pa.record_batch(
                        {
                            "text_hash": [row["text_hash"]] * len(spans),
                            **dict(zip(Span._fields, map(list, zip(*spans)))),
                            "right": [span in true_spans for span in spans],
                            "features": list(vectors),
                        }
                    )

    texts = annotated.select(text_hash(), sanitize_text("text").alias("text"), "spans")
    candidates = texts.mapInArrow(label_candidates, _LABELLED_SCHEMA)
    sort_keys = ["text_hash", *Span._fields, "right"]
    sample = candidates.orderBy(*sort_keys).limit(config.max_proposals).toArrow()
    held_out = to_numpy(sample["text_hash"]) % 3 == 0
    if held_out.all() or not held_out.any():
        raise ValueError(
            "the annotated texts yield too few proposals to train and calibrate on"
        )

    features, labels = to_matrix(sample["features"]), to_numpy(sample["right"])
    trees = BoostedTrees.fit(
        features[~held_out], labels[~held_out], config.trees, config.depth
    )
    margins = np.concatenate(
        [trees.margins(x) for x in np.array_split(features[held_out], 16)]
    )
    labels, kinds = labels[held_out], to_numpy(sample["kind"])[held_out]
    slope, intercept = fit_calibration(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], config.precision
        )
        for kind in KINDS
    }
    return PiiModel(trees, (slope, intercept), thresholds)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.linspace(0.5, 1, 100, endpoint=False):
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= min_precision:
            return float(threshold)
    return np.inf


def _redact(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
