"""License scanning using conditional compression.

A block of text that contains a license compresses much better when the compressor is primed with
that license. Each block around legal cue words is therefore compressed with every template as a raw
Zstandard dictionary, and the templates are ranked by bytes saved. Compression cannot distinguish
"version 2" from "version 3", so the top candidates are verified with a word-level diff.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.arrow import to_numpy
from footfall.llm.batches import map_texts
from footfall.llm.licenses.templates import CUES, DECISIVE_WORDS, TEMPLATES, Template

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "bytes_saved": pa.int64(),
            "similarity": pa.float64(),
            "differences": pa.list_(pa.string()),
        }
    )
)
_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)+|[^\W_]+(?:(?<=[nN])['’][tT]\b)?")
_NEGATED_VERB = re.compile(r"cannot|.*n['’]t")
_NEGATIONS = ("not", "never", "longer")
_COMPRESSION = {"compression_level": 6, "min_match": 4, "hash_log": 12, "chain_log": 12}


@dataclass(frozen=True)
class LicenseRules:
    """License templates and matching thresholds.

    Every template must match one of the regular expressions in ``cues``. A template is a candidate
    for a block if the bytes it saves there are at least ``min_saving`` times the bytes it saves on
    its own text. The top ``leaders`` candidates are compared word by word, and further ones only
    until a match is found. A match requires a similarity of at least ``min_similarity``.
    """

    templates: Sequence[Template] = TEMPLATES
    cues: Sequence[str] = CUES
    leaders: int = 8
    min_saving: float = 0.15
    min_similarity: float = 0.85


class Finding(NamedTuple):
    """A license match spanning code points ``start`` to ``end``.

    Each difference is formatted as "expected -> found".
    """

    license: str
    start: int
    end: int
    bytes_saved: int
    similarity: float
    differences: list[str]


def scan_licenses(docs: DataFrame, rules: LicenseRules = LicenseRules()) -> DataFrame:
    """Add ``findings`` (``Finding`` structs in text order) and their sorted, distinct ``licenses``.

    Case, punctuation and line breaks are ignored. Overlapping matches are resolved by the number
    of matching words minus differing words, then by bytes saved, then by template order.

    Null or empty texts have no findings, and long texts are scanned in full. Rows are processed
    independently, so duplicate rows get the same result. Other columns are preserved unless they
    share a name with an output column. Empty input returns no rows.
    """
    cue_pattern = _Scanner(rules).cue.pattern

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [[] for _ in range(len(texts))]
        candidate_rows = np.flatnonzero(
            to_numpy(pc.match_substring_regex(texts, cue_pattern))
        )
        scanner = _Scanner(rules) if len(candidate_rows) else None
        for row in candidate_rows:
            results[row] = list(map(tuple, scanner.find(texts[row].as_py())))
        return pa.array(results, _FINDINGS_TYPE)

    scanned = docs.withColumn("findings", map_texts(scan_batch, _FINDINGS_TYPE, "text"))
    return scanned.withColumn(
        "licenses", F.array_sort(F.array_distinct("findings.license"))
    )


class _DictionaryCompressor:
    """A Zstandard compressor that uses the given words as a raw-content dictionary."""

    def __init__(self, words: Sequence[str]):
        self.words = words
        dictionary = zstandard.ZstdCompressionDict(
            _encode(words), zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters(**_COMPRESSION)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )

    def size_of(self, block: bytes) -> int:
        return len(self._compressor.compress(block))


class _Scanner:
    """A license scanner that compiles the rules for use within a single task."""

    def __init__(self, rules: LicenseRules):
        self.rules = rules
        self.cue = re.compile(f"(?i){'|'.join(rules.cues)}")
        # Extend blocks far enough around each cue to cover any template in full.
        self.reach = 2 * max(map(self._longest_gap, rules.templates))
        self.stride = 2 * max(len(template.text) for template in rules.templates)
        self.plain = _DictionaryCompressor([])
        self.dictionaries = [
            _DictionaryCompressor(_WORD.findall(t.text.lower()))
            for t in rules.templates
        ]
        self.enough = [
            rules.min_saving
            * (self.plain.size_of(encoded) - dictionary.size_of(encoded))
            for dictionary in self.dictionaries
            for encoded in [_encode(dictionary.words)]
        ]

    def find(self, text: str) -> list[Finding]:
        """Find all licenses in a text. Where overlapping blocks conflict, keep the longer match."""
        findings = [
            f for block in self._blocks(text) for f in self._search(text, *block)
        ]
        covered, selected = np.zeros(len(text), bool), []
        for finding in sorted(findings, key=lambda f: f.start - f.end):
            if not covered[finding.start : finding.end].any():
                covered[finding.start : finding.end] = True
                selected.append(finding)
        return sorted(selected, key=lambda f: f.start)

    def _longest_gap(self, template: Template) -> int:
        cue_offsets = [match.start() for match in self.cue.finditer(template.text)]
        if not cue_offsets:
            raise ValueError(f"no cue occurs in a template of {template.license}")
        return int(
            max(
                cue_offsets[0],
                len(template.text) - cue_offsets[-1],
                *(np.diff(cue_offsets) // 2),
            )
        )

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans around cues, splitting long ones into blocks that overlap by a stride."""
        spans = []
        for match in self.cue.finditer(text):
            start = max(0, match.start() - self.reach)
            end = match.end() + self.reach
            if spans and start <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([start, end])
        for start, end in spans:
            for block_start in range(
                start, max(start + 1, end - self.stride), self.stride
            ):
                yield block_start, min(end, block_start + 2 * self.stride)

    def _search(self, text: str, start: int, end: int) -> Iterator[Finding]:
        """Yield a block's best license match, then search the text before and after it."""
        blocks = [list(_WORD.finditer(text, start, end))]
        while blocks:
            block = blocks.pop()
            if not block or not self.cue.search(
                text, block[0].start(), block[-1].end()
            ):
                continue
            if finding := self._best(block):
                yield finding
                blocks.append([word for word in block if word.end() <= finding.start])
                blocks.append([word for word in block if word.start() >= finding.end])

    def _best(self, block: list[re.Match]) -> Finding | None:
        words = [word[0].lower().replace("licenc", "licens") for word in block]
        words = ["not" if _NEGATED_VERB.fullmatch(word) else word for word in words]
        encoded = _encode(words)
        baseline_size = self.plain.size_of(encoded)
        savings = [
            baseline_size - dictionary.size_of(encoded)
            for dictionary in self.dictionaries
        ]
        candidates = [
            idx
            for idx, threshold in enumerate(self.enough)
            if savings[idx] >= threshold
        ]

        best, best_score = None, 0
        for rank, idx in enumerate(sorted(candidates, key=lambda idx: -savings[idx])):
            if best and rank >= self.rules.leaders:
                break
            match = _find_template_match(
                self.dictionaries[idx].words, words, self.rules.min_similarity
            )
            if match and match.merit > best_score:
                span = block[match.first].start(), block[match.last].end()
                name = self.rules.templates[idx].license
                best = Finding(
                    name, *span, savings[idx], match.similarity, match.differences
                )
                best_score = match.merit
        return best


class _Match(NamedTuple):
    first: int
    last: int
    merit: int
    similarity: float
    differences: list[str]


def _find_template_match(
    expected: Sequence[str], words: Sequence[str], min_similarity: float
) -> _Match | None:
    """Align a template with ``words``, anchored on their longest matching run.

    If that alignment is rejected, search the words before the run and then those after it.
    """
    matcher = SequenceMatcher(None, words, expected, autojunk=False)
    expected_counts = Counter(expected)
    padding = len(expected) // 5
    spans = [(0, len(words))]
    while spans:
        low, high = spans.pop()
        # Upper bound on similarity: assume all shared words align and there are no extra words.
        num_shared = (expected_counts & Counter(words[low:high])).total()
        if (
            not num_shared
            or 2 * num_shared / (len(expected) + num_shared) < min_similarity
        ):
            continue
        anchor = matcher.find_longest_match(low, high)
        start = anchor.a - anchor.b
        bounds = max(low, start - padding), min(high, start + len(expected) + padding)
        match = _align_template(expected, words, *bounds)
        if match and match.similarity >= min_similarity:
            return match
        spans += [(anchor.a + anchor.size, high), (low, anchor.a)]
    return None


def _align_template(
    expected: Sequence[str], words: Sequence[str], offset: int, end: int
) -> _Match | None:
    """Align a template with the words from ``offset`` to ``end``.

    Return None if they differ in a version number or one of ``DECISIVE_WORDS``, or if the match is
    preceded by a negation.
    """
    window = words[offset:end]
    opcodes = SequenceMatcher(None, expected, window, autojunk=False).get_opcodes()
    equal_ops = [op for op in opcodes if op[0] == "equal"]
    if not equal_ops:
        return None
    start, stop = equal_ops[0][3], equal_ops[-1][4]
    preceding_words = words[
        max(0, offset + start - equal_ops[0][1] - 1) : offset + start
    ]
    if any(word in _NEGATIONS for word in preceding_words):
        return None

    differences = []
    for tag, i, j, low, high in opcodes:
        missing = expected[i:j]
        extra = window[max(low, start) : min(high, stop)]
        if tag != "equal" and (missing or extra):
            is_version = "version" in expected[max(0, i - 1) : j] or len(expected) < 20
            for word in (*missing, *extra):
                if word in DECISIVE_WORDS or is_version and word[0].isdigit():
                    return None
            differences.append(f"{' '.join(missing)} -> {' '.join(extra)}".strip())
    num_matched = sum(j - i for _, i, j, _, _ in equal_ops)
    num_compared = len(expected) + stop - start
    score = num_matched - (num_compared - 2 * num_matched)
    return _Match(
        offset + start,
        offset + stop - 1,
        score,
        2 * num_matched / num_compared,
        differences,
    )


def _encode(words: Sequence[str]) -> bytes:
    # Zstandard does not search the last bytes of its input, so pad it to let the last word match.
    return f" {' '.join(words)} ".encode() + bytes(8)
