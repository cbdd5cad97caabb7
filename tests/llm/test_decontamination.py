"""Tests that benchmark items are detected within the edit distance threshold, with no false positives."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from studylake.llm.decontamination import (
    BenchmarkIndex,
    MatchRules,
    drop_contaminated,
    find_contamination,
)
from studylake.llm.edit_search import (
    UNKNOWN_SYMBOL,
    LengthBandIndex,
    find_best_alignments,
    hash_ngrams,
)
from studylake.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_stored_rows,
    table,
    with_colliding_columns,
)
from tests.support import to_multiset


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def min_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def edited(words: list[str], num_edits: int, rng: random.Random) -> list[str]:
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words = (
            words[:position]
            + rng.choice([[], ["other"], ["other", words[position]]])
            + words[position + 1 :]
        )
    return words


def test_best_alignments_match_exact_edit_distance():
    rng = np.random.default_rng(0)
    patterns = rng.integers(3, size=(300, 9))
    lengths = rng.integers(1, 10, 300)
    texts = rng.integers(3, size=(300, 14))
    for pattern, length, text, *alignment in zip(
        patterns, lengths, texts, *find_best_alignments(patterns, lengths, texts)
    ):
        distance, start, end = alignment
        assert (
            distance
            == min_edit_distance(pattern[:length], text)
            == min_edit_distance(pattern[:length], text[start:end])
        )


def test_candidate_filter_keeps_all_matching_windows():
    rng = random.Random(2)
    for length in (1, 4, 5, 9, 20):
        passages = [
            rng.choices(range(50), k=length + extra) for extra in (0, length // 4)
        ]
        band_index = LengthBandIndex(
            [np.array(passage) for passage in passages], edit_rate=0.2, recall=0.5
        )
        for passage in passages * 200:
            offset = rng.randrange(3)
            text = ["other"] * offset + edited(passage, len(passage) // 5, rng)
            symbols = np.array(
                [UNKNOWN_SYMBOL if word == "other" else word for word in text]
            )
            assert offset in band_index.possible_starts(
                np.arange(len(text)), hash_ngrams(symbols, band_index.gram)
            )


@pytest.mark.parametrize(
    ("edit_rate", "least_recall"), [(0, 1), (0.1, 0.99), (0.2, 0.97), (0.5, 0)]
)
def test_recall_and_precision_against_brute_force(edit_rate, least_recall):
    rng = random.Random(1)
    items = [generate_text(n, rng.randint(4, 64)).split() for n in range(400)]
    edited_items = [edited(item, int(edit_rate * len(item)), rng) for item in items]
    texts = [
        f"{generate_text(1000 + n, 9)} {' '.join(edited_item)} {generate_text(2000 + n, n % 9)}"
        for n, edited_item in enumerate(edited_items)
    ]
    index = BenchmarkIndex(
        pa.array(range(400)), pa.array(map(" ".join, items)), MatchRules()
    )
    search_results = index.search(pa.array(texts)).to_pylist()
    actual = {
        (n, leak["item_id"]) for n, leaks in enumerate(search_results) for leak in leaks
    }
    expected = {
        (n, n)
        for n, item in enumerate(items)
        if min_edit_distance(item, texts[n].split()) <= len(item) // 5
    }
    assert actual <= expected
    assert len(actual) >= least_recall * len(expected)


@pytest.mark.parametrize("words_around", [0, 15])
@pytest.mark.parametrize("share_before", [0, 0.2, 0.5, 0.8])
@pytest.mark.parametrize("left_out", [True, False])
def test_clause_deletion_or_insertion_against_brute_force(
    left_out, share_before, words_around
):
    # The benchmark items and their edited copies are synthetic.
    items = [generate_text(n, 15 + n % 50).split() for n in range(200)]
    texts = []
    for n, item in enumerate(items):
        clause_length = len(item) // 5
        position = int(share_before * (len(item) - clause_length))
        suffix = (
            item[position + clause_length :]
            if left_out
            else generate_text(3000 + n, clause_length).split() + item[position:]
        )
        texts.append(
            " ".join(
                [
                    generate_text(1000 + n, words_around),
                    *item[:position],
                    *suffix,
                    generate_text(2000 + n, words_around),
                ]
            )
        )
    index = BenchmarkIndex(
        pa.array(range(200)), pa.array(map(" ".join, items)), MatchRules()
    )
    search_results = index.search(pa.array(texts)).to_pylist()
    actual = {
        (n, leak["item_id"], leak["edits"])
        for n, leaks in enumerate(search_results)
        for leak in leaks
    }
    assert actual <= {
        (n, n, min_edit_distance(item, texts[n].split()))
        for n, item in enumerate(items)
    }
    assert len(actual) >= 0.99 * len(items)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, medium_data):
    items = [text for (text,) in read_stored_rows(medium_data, "benchmark", "text")]
    texts = dict(read_stored_rows(medium_data, "documents", "doc_id", "text"))
    match_counts = {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(match_counts.values())
    report_df = benchmark_leaks(spark, medium_data).select(
        "doc_id", "contaminated", "n_items"
    )
    assert to_multiset(report_df) == to_multiset(
        (doc_id, count > 0, count) for doc_id, count in match_counts.items()
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_edge_case_rows_and_items_with_single_or_multiple_blocks(spark, block_bytes):
    last_words = generate_text(4, 70_000).split()[-20:]
    long_item = f"{generate_text(7, 30)} {generate_text(50, 60)}"
    items = [
        (1, ", ".join(last_words).upper()),
        (2, None),
        (3, ""),
        (4, "ka"),
        (None, generate_text(9, 30)),
    ]
    items += [(5, long_item), (5, long_item), (6, generate_text(8, 30))]
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    rules = MatchRules(passage_words=30, block_bytes=block_bytes)
    rows = find_contamination(docs, benchmark(spark, items), rules).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    leaks = {(row.doc_id, *leak) for row in rows for leak in row.leaks}
    assert leaks == {
        (4, 1, 0, 69_980, 20),
        (None, None, 0, 0, 30),
        (7, 5, 0, 0, 30),
        (7, 6, 0, 0, 30),
    }
    clean_df = drop_contaminated(docs, benchmark(spark, items), rules)
    assert (clean_df.columns, clean_df.count()) == (
        docs.columns,
        len(EDGE_CASE_ROWS) - 4,
    )


def collect_leaks(
    item: str, texts: list[str], rules: MatchRules = MatchRules()
) -> list[list[tuple]]:
    search_results = (
        BenchmarkIndex(pa.array([1]), pa.array([item]), rules)
        .search(pa.array(texts))
        .to_pylist()
    )
    return [
        [(leak["edits"], leak["first_word"], leak["n_words"]) for leak in leaks]
        for leaks in search_results
    ]


# The questions and their edited copies are synthetic.
@pytest.mark.parametrize(
    "item",
    [
        "哪一条河流经过这座古老的城市",
        "このコーヒーはどこの国で作られましたか",
        "แม่น้ำสายใดไหลผ่านเมืองนี้",
    ],
)
def test_finds_items_without_spaces_inside_longer_text(item):
    texts = [
        item,
        f"前文{item}後文",
        f"前文{item[:6]}某{item[7:]}後文",
        item[: len(item) // 2],
    ]
    assert collect_leaks(item, texts) == [
        [(0, 0, len(item))],
        [(0, 2, len(item))],
        [(1, 2, len(item))],
        [],
    ]


def test_short_items_match_only_when_exact_and_distinctive():
    # The benchmark items and texts are synthetic.
    texts = [
        "Now: DEFINE osmotic pressure!",
        "define blood pressure",
        "define osmotic pressures",
    ]
    assert collect_leaks("Define osmotic pressure.", texts) == [[(0, 1, 3)], [], []]
    assert collect_leaks("Kalomituresanovi", ["a kalomituresanovi b", "kalomitu"]) == [
        [(0, 1, 1)],
        [],
    ]
    texts = ["name the five longest rivers", "name the six longest rivers"]
    assert collect_leaks(texts[0], texts, MatchRules(min_words=6)) == [[(0, 0, 5)], []]
    for common_phrase in ("Yes, it is.", "42", "谢谢大家", "สวัสดี"):
        assert collect_leaks(common_phrase, [common_phrase]) == [[]]


def test_does_not_match_across_document_boundaries():
    words = generate_text(1, 30).split()
    index = BenchmarkIndex(pa.array([1]), pa.array([" ".join(words)]), MatchRules())
    assert index.search(
        pa.array([" ".join(words[:15]), " ".join(words[15:])])
    ).to_pylist() == [[], []]


def test_handles_empty_inputs(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, generate_text(1, 9))])
        ).collect()
        == []
    )
