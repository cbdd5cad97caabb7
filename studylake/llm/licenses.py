"""Detect license notices and SPDX tags in one Aho-Corasick pass over each text, without a shuffle.

Texts are normalized before matching: A-Z is lowercased, and every non-alphanumeric ASCII character
is a word separator. Matching therefore ignores punctuation, line breaks and comment markers.
"""

from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    flatten,
    lit,
    sort_array,
)

from studylake.llm.license_terms import FAMILIES, evaluate, parse_expression
from studylake.llm.tasks import map_texts

SPDX_TAG = "spdx license identifier"

_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_FINDING_TYPE = pa.struct(
    [
        ("phrase", pa.string()),
        ("word", pa.int64()),
        ("labels", pa.list_(pa.string())),
        ("choice", pa.string()),
        ("restriction", pa.float64()),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("findings", pa.list_(_FINDING_TYPE))]
)


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `n_words`, `findings`, and the findings' sorted distinct `labels` and maximum `restriction`.

    Each finding has the matched `phrase`, its zero-based starting `word` index, its `labels` and a
    `restriction` score from 0 to 1. For an SPDX tag, the labels and score come from its expression,
    and `choice` is the least restrictive option. A phrase inside an expression is reported with a
    null restriction, so the expression's score applies. An unknown id or malformed expression gets
    the label `unknown` and restriction 1.

    A null or empty text has no words, no findings and restriction 0. Long texts are not truncated,
    and overlapping matches are all reported. Rows are processed independently: duplicates get identical
    results, and empty input returns no rows. Other columns pass through unless a result column
    overwrites them.
    """
    scan_result = map_texts(docs.sparkSession, _scan_texts, _SCAN_RESULT_TYPE, text_col)
    scanned = docs.withColumn("findings", scan_result).withColumns(
        {name: col("findings")[name] for name in _SCAN_RESULT_TYPE.names}
    )
    restriction = coalesce(array_max("findings.restriction"), lit(0.0))
    return scanned.withColumns(
        {"labels": distinct_labels(col("findings")), "restriction": restriction}
    )


def distinct_labels(findings: Column) -> Column:
    """Return the sorted distinct labels in an array of findings."""
    return sort_array(array_distinct(flatten(findings["labels"])))


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    automaton.add_word(f" {SPDX_TAG} ", (SPDX_TAG, None))
    for label, family in FAMILIES.items():
        for phrase in family.phrases:
            automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def _scan_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_scan, texts.cast(pa.binary()).to_pylist())), _SCAN_RESULT_TYPE
    )


def _scan(text: bytes) -> tuple[int, list[tuple]]:
    normalized = text.translate(_WORD_BYTES)
    words = normalized.split()
    haystack = f" {b' '.join(words).decode('latin-1')} "
    matches = sorted(
        (end - len(phrase) - 1, phrase, label)
        for end, (phrase, label) in _build_automaton().iter(haystack)
    )
    if not matches:
        return len(words), []

    lowercased = text.lower().decode("latin-1")
    word_ends = np.flatnonzero(
        np.diff(np.frombuffer(b" " + normalized + b" ", np.uint8) == 0x20)
    )[1::2]
    findings = []
    word_index = 0
    prev_start = 0
    expression_end = 0
    for start, phrase, label in matches:
        word_index = word_index + haystack.count(" ", prev_start, start)
        prev_start = start
        if phrase == SPDX_TAG:
            tag_end = int(word_ends[word_index + SPDX_TAG.count(" ")])
            postfix, expression_end = parse_expression(
                lowercased, tag_end + lowercased.startswith(":", tag_end)
            )
            terms = evaluate(postfix)
            findings.append(
                (
                    phrase,
                    word_index,
                    sorted(terms.labels),
                    terms.choice,
                    terms.restriction,
                )
            )
        else:
            restriction = (
                FAMILIES[label].restriction
                if word_ends[word_index] > expression_end
                else None
            )
            findings.append((phrase, word_index, [label], None, restriction))
    return len(words), findings
