"""Tests for whole-word license notice matching and SPDX operator precedence. All notices are synthetic."""

import re

import pytest

from studylake.llm.license_terms import evaluate, parse_expression
from studylake.llm.licenses import scan_licenses
from studylake.llm.queries import license_report
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import to_multiset

LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def reference_report(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_LABELS.items()
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        doc_id,
        len(words),
        len(matches),
        first,
        last,
        ",".join(sorted({label for _, label in matches})),
    )


def test_report_matches_reference_phrase_search(spark, small_data, tmp_path):
    notices = [
        "CC BY cc-by_CC\nBY-NC",
        "submit license, MIT licenses, mit licenseé, mit license",
        "// GNU General\r\n// Public   License",
        generate_text(1, 50_000) + " Apache License",
    ]
    rows = [
        *read_stored_rows(small_data, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        *enumerate(notices),
    ]
    with_colliding_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = license_report(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in report) == to_multiset(
        reference_report(*row) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report
    )
    assert {(row.labels, row.score) for row in report} >= {
        ("", 0.0),
        ("cc-by,cc-by-nc", 0.9),
        ("gpl", 0.6),
    }


@pytest.mark.parametrize(
    ("expression", "choice", "restriction"),
    [
        ("gpl-2.0+ or mit", "mit", 0.2),
        ("mit or apache-2.0 and gpl-3.0-only", "mit", 0.2),
        ("(mit or apache-2.0) and gpl-3.0-or-later", "mit and gpl-3.0-or-later", 0.6),
        (
            "agpl-3.0 or gpl-2.0 with classpath-exception-2.0",
            "gpl-2.0 with classpath-exception-2.0",
            0.4,
        ),
        ("((cc-by-nc-sa-4.0)) */ or mit", "cc-by-nc-sa-4.0", 0.9),
        ("gpl-2.0.\nor mit", "gpl-2.0", 0.6),
        ("mit) trailing words", "mit", 0.2),
        ("mitre-1.0", "mitre-1.0", 1.0),
        ("(mit or isc", "unknown", 1.0),
        ("mit and", "unknown", 1.0),
        ("", "unknown", 1.0),
        pytest.param("(" * 5000 + "isc" + ")" * 5000, "isc", 0.2, id="deep"),
    ],
)
def test_evaluates_license_expressions(expression, choice, restriction):
    assert evaluate(parse_expression(expression)[0])[:2] == (choice, restriction)


def test_spdx_tag_overrides_only_phrase_matches_inside_tag(spark):
    tag = "é /* SPDX-License-Identifier: MIT OR CC-BY-NC-4.0 */"
    tag_only, rights_reserved = scan_licenses(
        documents(spark, [(1, tag), (2, f"{tag}\nAll rights reserved.")])
    ).collect()
    assert (tag_only.labels, tag_only.restriction) == (
        ["cc-by", "cc-by-nc", "mit"],
        0.2,
    )
    assert (tag_only.findings[0].word, tag_only.findings[0].choice) == (1, "mit")
    assert rights_reserved.restriction == 1.0


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
