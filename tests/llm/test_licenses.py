"""Tests for license detection, disambiguation of similar licenses and word-level diffs."""

from pathlib import Path

import pytest

from footfall.llm.licenses.scan import LicenseRules, scan_licenses
from footfall.llm.licenses.templates import TEMPLATES, Template
from footfall.llm.queries import license_findings
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_id,
    random_text,
    add_conflicting_columns,
)
from tests.support import data_dir, read_rows, collect_sorted_rows

MIT = TEMPLATES[0].text


def _collect_findings(frame, texts, rules=LicenseRules()):
    result = collect_by_id(
        scan_licenses(frame(list(enumerate(texts)), DOCS_SCHEMA), rules)
    )
    return [result[n].findings for n in range(len(texts))]


def test_detects_every_template_in_code_comments(frame):
    comments = [template.text.upper().replace("\n", "\n * ") for template in TEMPLATES]
    texts = [
        f"é {random_text(n, 200)}\n/* {comment} */\n{random_text(-n, 200)}"
        for n, comment in enumerate(comments)
    ]
    for template, text, findings in zip(
        TEMPLATES, texts, _collect_findings(frame, texts)
    ):
        assert [(finding.license, finding.differences) for finding in findings] == [
            (template.license, [])
        ]
        assert (
            findings[0].start == text.index("/* ") + 3 and findings[0].bytes_saved > 0
        )


def test_wording_differences_are_reported(frame):
    # The wording is deliberately altered for the test.
    altered = MIT.replace("and/or sell copies", "copies").replace(
        "any person", "any good person"
    )
    [[finding]] = _collect_findings(frame, [altered])
    assert (finding.license, finding.differences) == (
        "MIT",
        ["-> good", "and or sell ->"],
    )
    assert 0.95 < finding.similarity < 1


def test_near_misses_produce_no_findings(frame):
    texts = [
        "Licensed under the Apache License, Version 1.1.",
        "This is not licensed under the MIT License.",
        "This isn't licensed under the MIT License.",
        "It CAN’T be compared with the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: Zlib",
        "Released under the GNU General Public License, version 4.",
        "You need a driving licence and permission to park here.",
        MIT[:300],
    ]
    assert _collect_findings(frame, texts) == [[]] * len(texts)


def test_negated_mention_does_not_suppress_nearby_notice(frame):
    # The mentions and notices are synthetic test data.
    negation = "This is not licensed under the MIT License."
    notice = "The examples are licensed under the MIT License."
    layouts = [
        (negation, notice),
        (negation, negation, notice, negation, notice),
        (negation, negation),
    ]
    texts = [" ".join(layout) for layout in layouts]
    for text, findings in zip(texts, _collect_findings(frame, texts)):
        assert [finding.license for finding in findings] == ["MIT"] * text.count(notice)
        assert all(
            text[: finding.start].endswith("examples are ") for finding in findings
        )


def test_detects_all_consecutive_licenses(frame):
    templates = [*TEMPLATES[:13], *TEMPLATES[13::9]] * 2
    [findings] = _collect_findings(
        frame, ["\n\n".join(template.text for template in templates)]
    )
    assert [finding.license for finding in findings] == [
        template.license for template in templates
    ]


def test_detects_full_license_texts_with_or_without_appendix(frame):
    spdx_by_filename = {
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-2": "LGPL-2.0",
        "LGPL-3": "LGPL-3.0",
    }
    spdx_by_filename |= {
        name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")
    }
    files = [Path("/usr/share/common-licenses", name) for name in spdx_by_filename]
    if not all(file.exists() for file in files):
        pytest.skip("this system keeps no common licence texts")
    full_texts = [file.read_text() for file in files]
    terms_only = [
        text.partition("END OF TERMS AND CONDITIONS")[0] for text in full_texts
    ]
    for spdx, findings in zip(
        [*spdx_by_filename.values()] * 2,
        _collect_findings(frame, full_texts + terms_only),
    ):
        assert findings[0].license == spdx
        assert {finding.license.removesuffix("-or-later") for finding in findings} == {
            spdx
        }


def test_breaks_ties_by_template_order(frame):
    templates = [Template(name, "Licensed to everyone in this house.") for name in "BA"]
    [[finding]] = _collect_findings(frame, [templates[0].text], LicenseRules(templates))
    assert finding.license == "B"


def test_custom_templates_require_a_cue_word(frame):
    templates = [
        Template("House", "Anyone in this house may borrow the ladder on Sundays.")
    ]
    with pytest.raises(ValueError):
        _collect_findings(frame, [""], LicenseRules(templates))
    [[finding]] = _collect_findings(
        frame, [templates[0].text], LicenseRules(templates, cues=["borrow"])
    )
    assert finding.license == "House"


def test_handles_edge_case_rows(frame):
    rows = [(1, None), (2, ""), *[(None, "All rights reserved")] * 2]
    rows.append((3, f"{random_text('long', 300_000)} Released under the MIT licence"))
    docs = add_conflicting_columns(frame(rows, DOCS_SCHEMA), "findings", "licenses")
    assert collect_sorted_rows(scan_licenses(docs), "doc_id", "licenses") == [
        *[(None, ["All-Rights-Reserved"])] * 2,
        (1, []),
        (2, []),
        (3, ["MIT"]),
    ]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_query_matches_substring_search(spark):
    data_path = data_dir("sf0.1")
    result = collect_by_id(license_findings(spark, data_path))
    for doc in read_rows(data_path, "documents"):
        text = doc["text"].lower()
        expected = sorted(
            {
                template.license
                for template in TEMPLATES
                if template.text.lower() in text
            }
        )
        assert result[doc["doc_id"]].licenses == expected
    assert any(row.licenses for row in result.values())
