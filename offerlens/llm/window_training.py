"""Train a sliding-window classifier from text-level labels (multiple-instance learning).

Each step backpropagates through the highest-scoring window of each text. In positive texts this
locates the passages that explain the label, and in negative texts it mines hard negatives. Small
training sets contain many spurious features, so every step applies group-lasso shrinkage to the
embeddings, and only consistently useful ones stay nonzero.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from offerlens.llm import recurrent
from offerlens.llm import window_classifier as windows
from offerlens.llm.arrays import lengths_to_offsets, concat_ranges
from offerlens.llm.window_classifier import Classifier, Embedding, Features

# Noise added to the logits to break near-ties between windows at random.
_TIE_BREAK_NOISE = 0.01


class TrainingConfig(NamedTuple):
    """Model size and training hyperparameters.

    `max_features` is the size of each embedding table. `word_dropout` masks words in positive
    texts, so that one highly predictive word does not prevent learning the others. `head_start` is
    the initial vector norm of features that occur only in positive texts. `label_noise` must be
    above 0 and controls how readily a positive label with no supporting text is treated as noise.
    """

    embedding_size: int = 8
    hidden_size: int = 16
    max_features: int = 20_000
    steps: int = 300
    batch_texts: int = 32
    network_rate: float = 0.003
    embedding_rate: float = 1.0
    shrinkage: float = 0.002
    word_dropout: float = 0.3
    head_start: float = 2.0
    label_noise: float = 0.1
    seed: int = 0


def fit(
    texts: pa.Array, labels: np.ndarray, settings: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train on texts with boolean labels. Return a constant classifier if a class is missing."""
    trainer = _Trainer(texts, labels, settings)
    if labels.all() or not labels.any():
        return trainer.constant((labels.sum() + 0.5) / (len(labels) + 1.5))
    for step in range(settings.steps):
        trainer.step(pace=min(1.0, 3 * (1 - step / settings.steps)))
    return trainer.result()


class _Trainer:
    def __init__(
        self, texts: pa.Array, labels: np.ndarray, settings: TrainingConfig
    ) -> None:
        self._labels, self._settings = labels, settings
        self._random = np.random.default_rng(settings.seed)
        self._words = windows.tokenize_words(texts)
        input_size = 2 * settings.embedding_size
        self._network = recurrent.init_network(
            input_size, settings.hidden_size, self._random
        )
        self._optimiser = recurrent.Adam(self._network)
        features = windows.extract_word_features(self._words)
        directions = np.split(self._uphill(input_size), 2)
        self._embeddings = tuple(map(self._first_embedding, features, directions))
        self._rows = tuple(map(Embedding.rows, self._embeddings, features))

    def step(self, pace: float) -> None:
        """Run one training step on a class-balanced batch, scaling the learning rates by `pace`."""
        class_indices = (np.flatnonzero(self._labels), np.flatnonzero(~self._labels))
        texts_per_class = self._settings.batch_texts // 2
        batch = np.concatenate(
            [self._random.choice(indices, texts_per_class) for indices in class_indices]
        )
        labels = self._labels[batch]
        counts = self._words.counts[batch]
        ids, vocab_ids = pd.factorize(
            self._words.ids[concat_ranges(self._words.offsets[batch], counts)]
        )
        dropout_mask = self._random.random(len(ids)) < self._settings.word_dropout
        ids[dropout_mask & np.repeat(labels, counts)] = -1
        batch_rows = [vocab_rows.of(vocab_ids) for vocab_rows in self._rows]
        vectors = np.hstack(list(map(Embedding.pooled, self._embeddings, batch_rows)))

        batch_windows, offsets = windows.build_sliding_windows(
            ids, lengths_to_offsets(counts)[:-1], counts
        )
        logits = windows.window_logits(self._network, vectors, batch_windows)
        top_windows = batch_windows[
            windows.argmax_windows(
                self._random.normal(logits, _TIE_BREAK_NOISE), offsets
            )
        ]
        inputs = windows.embed_windows(np.pad(vectors, ((0, 1), (0, 0))), top_windows)
        logits, trace = recurrent.forward(self._network, inputs, training=True)
        probs = recurrent.sigmoid(logits)
        label_confidence = probs / (probs + self._settings.label_noise * (1 - probs))
        d_logits = (probs - labels * label_confidence) / len(batch)
        d_network, d_inputs = recurrent.gradients(self._network, trace, d_logits)

        self._optimiser.step(d_network, pace * self._settings.network_rate)
        is_word = top_windows.T >= 0
        d_vectors = _row_sums(
            top_windows.T[is_word], d_inputs.mT[is_word], len(vectors)
        )
        for embedding, rows, word_grads in zip(
            self._embeddings, batch_rows, np.hsplit(d_vectors, 2)
        ):
            self._descend(embedding.vectors, rows, word_grads, pace)

    def result(self) -> Classifier:
        """Return the trained classifier with all-zero embedding vectors pruned."""
        return Classifier(
            tuple(map(_drop_zero_vectors, self._embeddings)), self._network
        )

    def constant(self, probability: float) -> Classifier:
        """Return a classifier that predicts `probability` for every text."""
        self._network.readout[:] = 0
        self._network.readout_bias[:] = np.log(probability / (1 - probability))
        return self.result()

    def _descend(
        self, table: np.ndarray, rows: Features, word_grads: np.ndarray, pace: float
    ) -> None:
        feature_grads = np.repeat(word_grads, np.diff(rows.offsets), axis=0)
        gradient = _row_sums(rows.values, feature_grads, len(table))
        table -= pace * self._settings.embedding_rate * gradient
        norms = np.sqrt(np.einsum("ij,ij->i", table, table)) + 1e-12
        table *= np.maximum(1 - pace * self._settings.shrinkage / norms, 0)[:, None]

    def _uphill(self, input_size: int) -> np.ndarray:
        """Return the unit gradient of the untrained network's logit with respect to a word vector."""
        zero_inputs = np.zeros((windows.WINDOW_WORDS, input_size, 1), np.float32)
        _, trace = recurrent.forward(self._network, zero_inputs, training=True)
        _, d_inputs = recurrent.gradients(self._network, trace, np.ones(1, np.float32))
        gradient = d_inputs.sum(axis=(0, 2))
        return gradient / np.linalg.norm(gradient)

    def _first_embedding(self, features: Features, direction: np.ndarray) -> Embedding:
        """Select the most informative features, initialising positive-class ones along `direction`."""
        feature_ids, hashes = pd.factorize(features.values)
        encoded = Features(feature_ids, features.offsets)
        doc_freq = np.zeros((2, len(hashes)))
        for label, ids in zip(
            self._labels, np.split(self._words.ids, self._words.offsets[1:-1])
        ):
            doc_freq[int(label), encoded.of(ids).values] += 1
        class_priors = (doc_freq.sum(axis=1, keepdims=True) + 1) / (doc_freq.sum() + 2)
        lift = np.maximum(doc_freq, 1e-9) / (
            class_priors * np.maximum(doc_freq.sum(axis=0), 1)
        )
        log_likelihood_ratio = (doc_freq * np.log(lift)).sum(axis=0)
        selected = np.argsort(-log_likelihood_ratio, kind="stable")[
            : self._settings.max_features
        ]
        positive_rate = doc_freq[1, selected] / (doc_freq[:, selected].sum(axis=0) + 2)
        vectors = self._settings.head_start * positive_rate[:, None] ** 4 * direction
        return Embedding(hashes[selected], vectors.astype(np.float32))


def _drop_zero_vectors(embedding: Embedding) -> Embedding:
    is_nonzero = embedding.vectors.any(axis=1)
    return Embedding(embedding.hashes[is_nonzero], embedding.vectors[is_nonzero])


def _row_sums(row_indices: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    sums = [np.bincount(row_indices, column, num_rows) for column in values.T]
    return np.column_stack(sums).astype(np.float32)
