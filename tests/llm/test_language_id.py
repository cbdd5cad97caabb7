"""Tests for language identification, including word-to-n-gram backoff and accuracy on held-out documents."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from studylake.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    learn_languages,
    load_profiles,
    save_profiles,
)
from studylake.llm.queries import predicted_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_stored_rows,
    table,
    with_colliding_columns,
)
from tests.support import to_multiset, values


def create_labelled_df(spark, *rows):
    return table(spark, rows, lang=pa.string(), text=pa.string())


def test_accuracy_on_held_out_documents(spark, medium_data):
    labels = dict(read_stored_rows(medium_data, "documents", "doc_id", "lang"))
    rows = predicted_languages(spark, medium_data).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) > 0.97 * len(is_correct) > 250


def test_prefers_known_words_and_backs_off_to_ngrams(spark):
    profiles = learn_languages(
        create_labelled_df(
            spark,
            ("a", "moon " + "kiki " * 99),
            ("b", "moonz zmoon " * 20),
            (None, "ж"),
        )
    )
    texts = ["MOON!", "moonmoon", "kik", "qzq", "ж", "12 ... ́", "moonz kiki"]
    rows = identify_languages(documents(spark, enumerate(texts)), profiles).collect()
    assert [row.lang_pred for row in rows[:6]] == ["a", "b", "a", "b", "a", "und"]
    assert [round(row.score) for row in rows[:6]] == [1, 1, 1, 1, 0, 0]
    docs = documents(spark, enumerate(texts))
    assert values(filter_by_language_score(docs, profiles), "doc_id") == [0, 1, 2, 3, 6]
    assert values(
        filter_by_language_score(docs, profiles, min_score=0.6), "doc_id"
    ) == [0, 1, 2, 3]


def test_save_and_load_preserves_predictions(spark, tmp_path):
    texts = pa.array(["moon", "kik zmoo", "ж", "", "12"])
    for rows in ([("z", "moon " + "kiki " * 99), ("b", "moonz zmoon " * 20)], []):
        profiles = learn_languages(create_labelled_df(spark, *rows))
        path = str(tmp_path / str(len(rows)))
        save_profiles(spark, profiles, path)
        assert load_profiles(spark, path).predict(texts) == profiles.predict(texts)


def test_profiles_respect_max_entries(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    profiles = learn_languages(docs, min_frequency=1e-3, max_entries=999)
    assert (
        0
        < sum(
            len(frequency_table.gain)
            for frequency_table in profiles.frequencies.values()
        )
        <= 999
    )


def test_recognises_word_seen_once_in_high_resource_language(spark):
    profiles = learn_languages(
        create_labelled_df(
            spark, ("a", "moon " + "ki " * 3_000_000), ("b", "moonz zmoon " * 20)
        )
    )
    assert profiles.predict(pa.array(["moon", "moonmoon"])).field(
        "lang_pred"
    ).to_pylist() == ["a", "b"]


@pytest.mark.parametrize("max_entries", [0, 30])
def test_broadcast_limit_does_not_affect_results(spark, tmp_path, max_entries):
    training_df = create_labelled_df(
        spark,
        ("a", "moon lo " + "kiki " * 99),
        ("b", "kiki sol " + "moonz zmoon " * 20),
    )
    texts = [
        "moon",
        "moon",
        "sol sol kiki",
        "kikimoon solo",
        "qoq",
        "moonz kiki",
        "ж",
        "12",
        "",
        None,
    ]
    docs = with_colliding_columns(documents(spark, enumerate(texts)))
    expected = (
        learn_languages(training_df).predict(pa.array(texts).fill_null("")).to_pylist()
    )
    save_profiles(
        spark,
        learn_languages(training_df, max_entries=max_entries),
        str(tmp_path / "bounded"),
    )
    bounded_profiles = load_profiles(spark, str(tmp_path / "bounded"))
    rows = sorted(identify_languages(docs, bounded_profiles).collect())
    assert [row.lang_pred for row in rows] == [
        prediction["lang_pred"] for prediction in expected
    ]
    assert [row.score for row in rows] == pytest.approx(
        [prediction["score"] for prediction in expected], abs=1e-12
    )
    confident_ids = [
        doc_id
        for doc_id, prediction in enumerate(expected)
        if prediction["score"] >= 0.5
    ]
    assert to_multiset(filter_by_language_score(docs, bounded_profiles)) == to_multiset(
        docs.filter(col("doc_id").isin(confident_ids))
    )


def test_edge_case_rows_are_identified_or_dropped(spark):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "lang", when(col("doc_id") < 6, "xx")
    )
    profiles = learn_languages(docs)
    expected = Counter(
        (doc_id, "xx" if (text or "").strip() else "und")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        to_multiset(identify_languages(docs, profiles).select("doc_id", "lang_pred"))
        == expected
    )
    assert to_multiset(filter_by_language_score(docs, profiles)) == to_multiset(
        docs.filter("doc_id IS NULL OR doc_id > 3")
    )
    assert identify_languages(docs.limit(0), profiles).collect() == []


def test_handles_single_very_long_word(spark):
    docs = create_labelled_df(spark, ("a", "漢字かな" * 200_000), ("b", "short words"))
    assert to_multiset(
        identify_languages(docs, learn_languages(docs)).select("lang", "lang_pred")
    ) == to_multiset(["aa", "bb"])


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(spark):
    profiles = learn_languages(create_labelled_df(spark))
    docs = documents(spark, [(1, "word"), (2, "42")])
    assert to_multiset(
        identify_languages(docs, profiles).select("lang_pred", "score")
    ) == {("und", 0.0): 2}
    assert to_multiset(filter_by_language_score(docs, profiles)) == {(1, "word"): 1}
