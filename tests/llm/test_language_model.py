"""Tests for language model normalization, training and token counts."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from studylake.llm.language_model import (
    ModelConfig,
    load_language_model,
    save_language_model,
    score_texts,
    train_language_model,
)
from studylake.llm.log_bilinear import LogBilinear
from studylake.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import to_multiset


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def reference_scores(text: str | None, counts: Counter) -> tuple[int, int, float]:
    total = counts.total() + len(counts) + 1
    token_counts = [counts[token] for token in tokens(text)]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(math.log10((count + 1) / total) for count in token_counts),
    )


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = train_language_model(
        docs.filter("doc_id < 7"),
        ModelConfig(word_classes=9, broadcast_words=20, steps=1),
    )
    save_language_model(model, str(tmp_path / "model"))
    assert to_multiset(
        score_texts(docs, load_language_model(spark, str(tmp_path / "model")))
    ) == to_multiset(score_texts(docs, model))


def test_gradient_matches_finite_differences_of_nce_objective():
    rng = np.random.default_rng(0)
    prior = np.arange(1, 6) / 15
    model = LogBilinear(prior, context=2, dimensions=3)
    model.state = rng.normal(size=len(model.state))
    window = rng.integers(5, size=10)
    target_mask = rng.random(8) < 0.8
    noise = rng.integers(5, size=(2, 4))

    def objective(weights):
        inputs, context_weights, outputs, biases = np.split(weights, [15, 33, 48])
        total = 0.0
        for position in np.flatnonzero(target_mask):
            predicted = sum(
                inputs.reshape(5, 3)[window[position + n]]
                @ context_weights.reshape(2, 3, 3)[n]
                for n in range(2)
            )
            unnormalized_probs = np.exp(outputs.reshape(5, 3) @ predicted + biases)
            data_posterior = unnormalized_probs / (unnormalized_probs + 4 * prior)
            total += (
                np.log(data_posterior[window[position + 2]])
                + np.log(1 - data_posterior[noise[position // 4]]).sum()
            )
        return total

    weights = model.state[:53]
    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-5
        for step in np.eye(53) * 1e-5
    ]
    assert model.gradient(window, target_mask, noise) == pytest.approx(
        numerical_gradient, abs=1e-3
    )


def test_model_learns_cyclic_sequence_and_probabilities_sum_to_one():
    model = LogBilinear(np.full(8, 1 / 8), context=2, dimensions=8)
    model.train(
        np.arange(200_000) % 7 + 1, np.array([0, 200_000]), np.random.default_rng(0)
    )
    continuations = np.array([[3, 4, last] for last in range(8)]).ravel()
    probabilities = np.exp(
        model.log_probabilities(continuations, np.arange(9) * 3)[2::3]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities[5] > 0.9
    model.state *= 10
    assert np.exp(
        model.log_probabilities(continuations, np.arange(9) * 3)[2::3]
    ).sum() == pytest.approx(1, abs=1e-2)


def test_baseline_matches_reference_and_model_beats_it_on_held_out_documents(
    spark, medium_data
):
    texts = dict(read_stored_rows(medium_data, "documents", "doc_id", "text"))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens(texts[doc_id])
    )
    rows = language_model_scores(spark, medium_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            reference_scores(texts[row.doc_id], counts)
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_broadcast_and_join_scores_match_on_edge_case_rows(spark):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    model = train_language_model(
        docs, ModelConfig(word_classes=5, ending_classes=8, steps=1)
    )
    counts = Counter(token for _, text in EDGE_CASE_ROWS for token in tokens(text))
    assert model.class_totals.sum() == counts.total() + len(counts) + 8

    truncated_model = replace(model, lexicon=model.lexicon.head(5))
    broadcast, joined = (
        np.array(sorted(row[1:5] for row in score_texts(docs, m).collect()))
        for m in (model, truncated_model)
    )
    assert joined == pytest.approx(broadcast)
    assert joined[:, :3] == pytest.approx(
        np.array(sorted(reference_scores(text, counts) for _, text in EDGE_CASE_ROWS))
    )


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    row = score_texts(documents(spark, [(1, "never seen")]), model).first()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (3, 0, 0.0)
    assert row.perplexity == pytest.approx(257, rel=0.1)
