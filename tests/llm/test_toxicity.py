"""Tests that the classifier learns from document labels and detects toxic words at any position."""

import random

import numpy as np
import pytest

from offerlens.llm import recurrent, toxicity
from offerlens.llm.window_classifier import (
    STRIDE_WORDS,
    WINDOW_WORDS,
    build_sliding_windows,
)
from offerlens.llm.window_training import TrainingConfig
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_text,
    sort_null_safe,
    with_conflicting_columns,
    make_words,
)

# Made-up insults.
INSULTS = ("grumblewit", "snarkface", "dolthead", "blathercrank")


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


def text(doc_id):
    """Generate deterministic text for `doc_id`, inserting insults into every fifth document."""
    rng = random.Random(doc_id)
    words = make_words(doc_id, rng.randint(5, 150))
    for _ in range(2 * (doc_id % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def score_texts(spark, model, texts):
    docs_df = documents(spark, list(enumerate(texts)))
    return toxicity.score_toxicity(docs_df, model).orderBy("doc_id").collect()


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [(i, text(i)) for i in range(100, 500)] + EDGE_CASE_ROWS[:5]
    )
    label_rows = [(i, int(i % 5 == 0)) for i in range(500)] + [
        (None, 1),
        (101, None),
        (102, 7),
        (100, 0),
    ]
    return toxicity.train(
        with_conflicting_columns(docs_df),
        labels(spark, label_rows),
        settings=TrainingConfig(steps=150),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = recurrent.Network(
        *(w.astype(float) for w in recurrent.init_network(3, 4, rng))
    )
    inputs = rng.normal(size=(6, 3, 2))
    d_logits = rng.normal(size=2)
    _, trace = recurrent.forward(network, inputs, training=True)
    d_network, d_inputs = recurrent.gradients(network, trace, d_logits)
    for values, grads in zip((*network, inputs), (*d_network, d_inputs)):
        perturbation = 1e-6 * rng.normal(size=values.shape)
        losses = []
        for factor in (1, -2, 1):
            values += factor * perturbation
            losses.append(recurrent.forward(network, inputs)[0] @ d_logits)
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (grads * perturbation).sum(), rel=1e-5
        )


def test_windows_overlap_and_cover_all_words_within_document_bounds():
    word_counts = np.array([0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, 500])
    starts = np.cumsum(word_counts) - word_counts
    windows, offsets = build_sliding_windows(
        np.arange(word_counts.sum()), starts, word_counts
    )
    for doc_windows, start, count in zip(
        np.split(windows, offsets[1:-1]), starts, word_counts
    ):
        assert len(doc_windows) and set(doc_windows.ravel()) - {-1} == set(
            range(start, start + count)
        )
        assert (np.diff(doc_windows[:, 0]) == STRIDE_WORDS).all()


def test_classifies_held_out_texts(spark, model):
    scored_rows = score_texts(spark, model, map(text, range(1000, 1300)))
    assert sum((row.score >= 0.5) != (row.doc_id % 5 == 0) for row in scored_rows) <= 3


def test_detects_and_locates_toxic_passage_at_end_of_long_text(spark, model):
    clean_row, toxic_row = score_texts(
        spark,
        model,
        [make_text(1, 20_000), make_text(1, 20_000) + " Dolthead, SNARKFACE!"],
    )
    assert clean_row.score < 0.5 < toxic_row.score
    assert 20_000 - WINDOW_WORDS < toxic_row.worst_window_start <= 20_000


def test_character_features_generalize_to_unseen_spellings(spark, model):
    [row] = score_texts(
        spark,
        model,
        [make_text(1, 30) + " grumblewits snarkfaced doltheads blathercranky"],
    )
    assert row.score > 0.5


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (None, text(5)), (6, text(10))])
    )
    scored_df = toxicity.score_toxicity(docs_df, model)
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == docs_df.count()
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sort_null_safe(filtered_df.select("doc_id", "text")) == sort_null_safe(
        EDGE_CASE_ROWS
    )


def test_training_sample_respects_example_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit", lambda texts, targets, _: (texts.to_pylist(), targets)
    )
    docs_df = documents(spark, [(i, text(i % 200)) for i in range(400)])
    labels_df = labels(spark, [(i, int(i % 5 == 0)) for i in range(400)])
    texts, is_toxic = toxicity.train(docs_df, labels_df, max_examples=30)
    assert len(set(texts)) == len(texts) == 30 and is_toxic.sum() == 15
    assert (
        0
        < len(
            "".join(
                toxicity.train(docs_df, labels_df, max_example_bytes=5000)[0]
            ).encode()
        )
        <= 5000
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = toxicity.train(documents(spark, []), labels(spark, []))
    assert score_texts(spark, model, []) == []
    [score] = {row.score for row in score_texts(spark, model, [None, text(5), text(6)])}
    assert score < 0.5
