"""Toxicity model tests. The insults are invented words injected into synthetic text."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.crf import forward_backward
from riskframe.llm.toxicity import ToxicityModel, train_toxicity_model
from riskframe.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["grobnik", "Snarfle", "blüggert", "zonkhead", "murkwit"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, num_words=120):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for position in rng.sample(range(0, num_words, 2), 3):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def labelled_rows(seeds):
    return [
        (
            seed,
            generate_toxic_text(seed) if seed % 6 == 0 else generate_text(seed, 120),
            int(seed % 6 == 0),
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = labelled_rows(range(400))
    duplicated_text = f"{generate_toxic_text(0)} bystander {' and '.join(INSULTS)}"
    rows += [
        (1000 + seed, replace_random_words(duplicated_text, seed, 1), 1)
        for seed in range(8)
    ]
    labels = [(doc_id, label) for doc_id, _, label in rows] + [
        (0, 1),
        (None, 1),
        (1, None),
        (2, 7),
        (9999, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows]), "toxic", "spans", "draw"
    )
    return train_toxicity_model(docs, create_small_df(spark, labels, LABELS_SCHEMA))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 11, 80)
    emission_scores = [rng.normal(0, 3, length) for length in lengths]
    transition_scores = [
        np.r_[0, np.full(length - 1, rng.normal(0, 2))] for length in lengths
    ]
    expected_marginals = []
    expected_pair_marginals = []
    for emissions, transitions in zip(emission_scores, transition_scores):
        tags = np.array(list(product((0, 1), repeat=len(emissions))))
        pairs = tags * np.roll(tags, 1, axis=1)
        weights = np.exp(tags @ emissions + pairs @ transitions)
        expected_marginals += list(weights @ tags / weights.sum())
        expected_pair_marginals += list(weights @ pairs / weights.sum())
    marginals, pair_marginals = forward_backward(
        np.concatenate(emission_scores), np.concatenate(transition_scores)
    )
    has_transition = np.concatenate(transition_scores) != 0
    np.testing.assert_allclose(marginals, expected_marginals, rtol=1e-8)
    np.testing.assert_allclose(
        pair_marginals[has_transition],
        np.array(expected_pair_marginals)[has_transition],
        rtol=1e-8,
    )


def test_classifies_held_out_documents_and_locates_toxic_spans(spark, model):
    rows = labelled_rows(range(2000, 2300))
    for row in model.score(documents(spark, rows, ", label int")).collect():
        assert (row.toxicity >= 0.7) == row.label
        flagged_words = [row.text[span.start : span.end] for span in row.toxic_spans]
        assert flagged_words == [word for word in row.text.split() if word in INSULTS]


def test_document_length_does_not_cause_false_negatives_or_false_positives(model):
    long_text = generate_text(1, 500_000)
    texts = [
        long_text,
        f"{long_text} 🧬 GROBNIK, murkwit! w1x zonkhead",
        "a bystander, a bystander",
    ]
    scores, spans = model.judge(pa.array(texts))
    assert scores[0] < 0.1 and scores[1] > 0.9 and scores[2] < 0.1
    assert [
        (span["start"] - len(long_text), span["end"] - len(long_text))
        for span in spans[1].as_py()
    ] == [(3, 19), (25, 33)]


def test_filter_preserves_non_toxic_edge_case_rows(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "calm"),
        (20, "calm"),
        (20, "calm"),
    ]
    conflicting_cols = "toxicity", "toxic_spans"
    docs = with_conflicting_columns(
        documents(
            spark,
            [*clean_rows, (20, generate_toxic_text(1)), (None, generate_toxic_text(2))],
        ),
        *conflicting_cols,
    )
    assert row_multiset(model.without_toxic(docs)) == row_multiset(
        with_conflicting_columns(documents(spark, clean_rows), *conflicting_cols)
    )
    assert all(0 <= row.toxicity <= 1 for row in model.score(docs).collect())
    assert model.score(documents(spark, [])).collect() == []


def test_learns_toxic_phrase_from_span_labels_without_flagging_individual_words(spark):
    rows, labels = [], []
    for seed in range(150):
        prefix = generate_text(seed, 20)
        phrase = ["soggy turnip", "soggy", "turnip"][seed % 3]
        rows.append((seed, f"{prefix} {phrase} {generate_text(-seed, 20)}"))
        spans = [{"start": len(prefix) + 1, "end": len(prefix) + 13}] * (seed % 3 == 0)
        labels.append((seed, len(spans), spans))
    labels = create_small_df(
        spark, labels, f"{LABELS_SCHEMA}, spans array<struct<start: long, end: long>>"
    )
    model = train_toxicity_model(documents(spark, rows), labels)
    scores, spans = model.judge(
        pa.array(["w1x soggy turnip w2x", "w1x soggy w2x turnip w3x"])
    )
    assert scores[0] > 0.7 > scores[1]
    assert [
        [(span["start"], span["end"]) for span in doc_spans]
        for doc_spans in spans.to_pylist()
    ] == [[(4, 16)], []]


def test_training_sample_respects_per_class_limits(spark, monkeypatch):
    monkeypatch.setattr(
        ToxicityModel,
        "fit",
        lambda texts, is_toxic, spans: (texts.to_pylist(), is_toxic),
    )
    rows = [
        (doc_id, f"{doc_id:03d}" + "x" * (97 if doc_id % 2 else 7))
        for doc_id in range(200)
    ]
    labels = create_small_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    texts, is_toxic = train_toxicity_model(
        documents(spark, rows), labels, class_documents=30, class_chars=1000
    )
    assert (is_toxic.sum(), (~is_toxic).sum()) == (10, 30) and set(texts) <= {
        text for _, text in rows
    }


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)], [(2, 1), (3, 0)]])
def test_flags_nothing_with_insufficient_training_data(spark, labels):
    docs = documents(spark, [(1, generate_toxic_text(1)), (2, None), (3, "")])
    scored_df = train_toxicity_model(
        docs, create_small_df(spark, labels, LABELS_SCHEMA)
    ).score(docs)
    assert [(row.toxicity, row.toxic_spans) for row in scored_df.collect()] == [
        (0, [])
    ] * 3
