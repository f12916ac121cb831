import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import regex

from riskframe.llm import window_network
from riskframe.llm.lm_scoring import train_masked_model
from riskframe.llm.window_network import WindowNetwork
from riskframe.llm.words import split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

TINY_NETWORK = WindowNetwork(
    radius=2, embedding_size=3, hidden_size=4, shortlist=3, clusters=2, cluster_size=4
)


def generate_markov_text(seed, num_words=400):
    """Generate a list of words from a 60-word Markov chain with two possible successors per word."""
    rng, word_ids = random.Random(seed), [seed % 60]
    while len(word_ids) < num_words:
        word_ids.append((7 * word_ids[-1] + rng.choice([1, 2])) % 60)
    return [f"word{word_id}" for word_id in word_ids]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(seed, " ".join(generate_markov_text(seed))) for seed in range(1200)]
    )
    return train_masked_model(
        docs,
        WindowNetwork(shortlist=16, clusters=4, cluster_size=16),
        rounds=2,
        epochs=2,
    )


def random_weights():
    rng = np.random.default_rng(0)
    return rng, rng.normal(0, 0.5, len(TINY_NETWORK.initial_weights(np.ones(3), 0)))


def test_split_words_returns_spans_and_normalised_forms():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words = split_words(pa.array(texts))
    for text, start, end in zip(texts, words.offsets, words.offsets[1:]):
        expected = [
            list(match.span()) for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)
        ]
        assert words.spans[start:end].tolist() == expected
    assert words.forms.take(words.codes[1:4]).to_pylist() == ["école"] * 3


def test_probabilities_sum_to_one():
    _, weights = random_weights()
    contexts = np.tile([1, 5, TINY_NETWORK.id_count, 9], (TINY_NETWORK.id_count, 1))
    assert np.exp(
        TINY_NETWORK.log_probabilities(
            weights, contexts, np.arange(TINY_NETWORK.id_count)
        )
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng, weights = random_weights()
    batch = rng.integers(TINY_NETWORK.id_count + 1, size=(30, 4)), rng.integers(
        TINY_NETWORK.id_count, size=30
    )
    gradient = np.zeros_like(weights)
    baseline = TINY_NETWORK.log_probabilities(weights, *batch, gradient).sum()
    perturbed_weights = weights + 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (TINY_NETWORK.log_probabilities(w, *batch).sum() - baseline) / 1e-6
        for w in perturbed_weights
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-3)


def test_context_window_excludes_target_word_and_other_documents():
    ((contexts, targets),) = TINY_NETWORK.windows(
        np.array([1, 2, 3, 4]), np.array([0, 0, 0, 2]), np.arange(4)
    )
    pad_id = TINY_NETWORK.id_count
    assert contexts.tolist() == [
        [pad_id, pad_id, 2, 3],
        [pad_id, 1, 3, pad_id],
        [1, 2, pad_id, pad_id],
        [pad_id] * 4,
    ]
    assert targets.tolist() == [1, 2, 3, 4]


def test_held_out_text_has_lower_perplexity_than_shuffled_text_and_gibberish(
    spark, model
):
    words = generate_markov_text(5000)
    rng = random.Random(1)
    texts = [
        words,
        rng.sample(words, len(words)),
        ["".join(rng.choices("qzjkx", k=6)) for _ in words],
    ]
    scored_df = model.score(documents(spark, enumerate(map(" ".join, texts)))).orderBy(
        "doc_id"
    )
    fluent, shuffled, gibberish = (row.pseudo_perplexity for row in scored_df.collect())
    # Baseline perplexity is 60 for a unigram model and 2 for a model with only left context.
    assert fluent < 1.9 and 60 < shuffled < gibberish


def test_rows_are_scored_independently_without_truncation(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "word1"),
        (20, "word1"),
        (20, "word1"),
        (21, " ".join(generate_markov_text(1, 700_000))),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_words")
    scored_rows = model.score(docs).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        expected = model.word_scores(split_words(pa.array([row.text or ""])))
        assert (row.n_words, row.row_key) == (len(expected), "own row_key")
        assert row.log_likelihood == pytest.approx(expected.sum(), rel=1e-4)
        assert row.pseudo_perplexity == (
            pytest.approx(np.exp(-expected.mean()), rel=1e-3) if len(expected) else None
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")]])
def test_model_trained_on_corpus_without_words_can_score(spark, rows):
    untrained_model = train_masked_model(documents(spark, rows), TINY_NETWORK, rounds=1)
    assert untrained_model.score(documents(spark, rows)).count() == len(rows)
    assert (
        -100
        < untrained_model.score(documents(spark, [(1, "new words")]))
        .first()
        .log_likelihood
        < 0
    )


@pytest.fixture(scope="module")
def wide_model(spark):
    # Synthetic corpus of 1,500 fixed word pairs, plus a few rare words that occur once or three times.
    rng = random.Random(0)
    texts = [
        f"left{i} right{i}"
        for i in rng.sample(range(1500), 150_000, counts=[100] * 1500)
    ]
    texts += ["lefty", "righty", *["qzjkxqzjkx"] * 3]
    return train_masked_model(
        documents(spark, enumerate(texts)), rounds=1, epochs=6, learning_rate=0.5
    )


def compute_word_scores(model, *texts):
    return model.word_scores(split_words(pa.array(texts))).reshape(len(texts), -1)


def test_words_in_large_vocabulary_are_predicted_from_context(wide_model):
    matched_scores = compute_word_scores(
        wide_model, *(f"left{i} right{i}" for i in range(1500))
    )
    mismatched_scores = compute_word_scores(
        wide_model, *(f"left{(i + 1) % 1500} right{i}" for i in range(1500))
    )
    assert np.mean(matched_scores[:, 1] > mismatched_scores[:, 1]) > 0.99


def test_rare_words_are_scored_by_frequency_and_unseen_words_by_spelling(wide_model):
    seen_once, also_seen_once, seen_thrice, likely_oov, unlikely_oov = (
        compute_word_scores(
            wide_model, "lefty", "righty", "qzjkxqzjkx", "left", "vwvw"
        )[:, 0]
    )
    assert seen_once == pytest.approx(
        also_seen_once
    ) and seen_thrice - seen_once == pytest.approx(np.log(3), abs=1e-4)
    assert unlikely_oov < likely_oov < seen_once


def test_different_rare_context_words_give_different_scores(wide_model):
    score_after_lefty, score_after_righty = compute_word_scores(
        wide_model, "lefty right1", "righty right1"
    )[:, 1]
    assert score_after_lefty != pytest.approx(score_after_righty)


def test_resized_network_starts_from_unigram_distribution_sums_to_one_and_applies_adagrad():
    counts = 1000 // np.arange(1, 61)
    rng = np.random.default_rng(0)
    network = TINY_NETWORK.sized_for(counts)
    weights = network.initial_weights(counts, 0)
    vocab_batch = (np.tile([1, 50, 60, 62], (60, 1)), np.arange(60))
    assert network.id_count == 60
    np.testing.assert_allclose(
        np.exp(network.log_probabilities(weights, *vocab_batch)),
        counts / counts.sum(),
        rtol=1e-3,
    )
    weights = rng.normal(0, 0.5, len(weights))
    assert np.exp(
        network.log_probabilities(weights, *vocab_batch)
    ).sum() == pytest.approx(1)

    batch = rng.integers(61 + network.hashed_ids, size=(90, 4)), rng.integers(
        60, size=90
    )
    gradient = np.zeros_like(weights)
    baseline = network.log_probabilities(weights, *batch, gradient).sum()
    perturbed_weights = weights + 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (network.log_probabilities(w, *batch).sum() - baseline) / 1e-6
        for w in perturbed_weights
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-3)
    expected = weights + 0.1 * gradient / np.sqrt(1 + gradient**2)
    network.learn(weights, np.ones_like(weights), *batch, 0.1)
    np.testing.assert_allclose(weights, expected)


def test_split_words_returns_same_words_without_spans():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    with_spans = split_words(texts)
    without_spans = split_words(texts, with_spans=False)
    assert without_spans.spans is None
    assert [field.tolist() for field in without_spans[:-1]] == [
        field.tolist() for field in with_spans[:-1]
    ]


def test_training_step_batches_updates_across_clusters(monkeypatch):
    rng = np.random.default_rng(0)
    add_to_rows = window_network._add_to_rows
    call_counts = []
    for clusters in (2, 40):
        network = WindowNetwork(clusters=clusters, cluster_size=4)
        weights = network.initial_weights(np.ones(3), 0)
        ids = rng.integers(network.id_count, size=(500, 5))
        monkeypatch.setattr(
            window_network, "_add_to_rows", spy := Mock(wraps=add_to_rows)
        )
        network.learn(weights, np.ones_like(weights), ids[:, 1:], ids[:, 0], 0.1)
        call_counts.append(spy.call_count)
    assert call_counts[0] == call_counts[1]


def test_probabilities_are_numerically_stable_with_large_weights():
    weights = 1000 * random_weights()[1].astype(np.float32)
    log_probs = TINY_NETWORK.log_probabilities(
        weights,
        np.tile([1, 5, 2, 9], (TINY_NETWORK.id_count, 1)),
        np.arange(TINY_NETWORK.id_count),
    )
    assert np.isfinite(log_probs).all() and np.exp(log_probs).sum() == pytest.approx(
        1, rel=1e-4
    )
