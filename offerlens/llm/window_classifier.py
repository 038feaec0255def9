"""Classify text with a recurrent network over overlapping sliding windows of words.

Each word is represented by its word embedding concatenated with its pooled character n-gram
embeddings, which generalizes to unseen spellings of known stems. A text's logit is the maximum
over its windows, so a short passage is not diluted by the text around it.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from offerlens.llm import recurrent
from offerlens.llm.arrays import lengths_to_offsets, concat_ranges, raw_bytes, to_binary
from offerlens.llm.words import Words, split_words

WINDOW_WORDS = 64
STRIDE_WORDS = 48
NGRAM_BYTES = (4, 7)

_WINDOW_BATCH_SIZE = 512
_SPACE_BYTE = ord(" ")
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else _SPACE_BYTE for byte in range(256)],
    np.uint8,
)


class Features(NamedTuple):
    """A ragged array of features per vocabulary word, stored as hashes or embedding row indices."""

    values: np.ndarray
    offsets: np.ndarray

    def of(self, word_ids: np.ndarray) -> "Features":
        """Select the features of the given words."""
        counts = self.offsets[word_ids + 1] - self.offsets[word_ids]
        return Features(
            self.values[concat_ranges(self.offsets[word_ids], counts)],
            lengths_to_offsets(counts),
        )


@dataclass(frozen=True)
class Embedding:
    """An embedding table keyed by feature hash. Unknown features are treated as zero vectors."""

    hashes: np.ndarray
    vectors: np.ndarray

    def rows(self, features: Features) -> Features:
        """Map feature hashes to embedding row indices, dropping unknown features."""
        rows = pd.Index(self.hashes).get_indexer(features.values)
        known = np.flatnonzero(rows >= 0)
        return Features(rows[known], known.searchsorted(features.offsets))

    def pooled(self, rows: Features) -> np.ndarray:
        """Sum-pool the feature vectors of each word."""
        sums = np.zeros((len(rows.offsets) - 1, self.vectors.shape[1]), np.float32)
        non_empty = np.flatnonzero(np.diff(rows.offsets))
        sums[non_empty] = np.add.reduceat(
            self.vectors[rows.values], rows.offsets[non_empty]
        )
        return sums


@dataclass(frozen=True)
class Classifier:
    """A recurrent network with its word and character n-gram embeddings."""

    embeddings: tuple[Embedding, Embedding]
    network: recurrent.Network

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's positive-class probability and its top window's word offset."""
        words = tokenize_words(texts)
        pairs = zip(self.embeddings, extract_word_features(words))
        vectors = np.hstack(
            [embedding.pooled(embedding.rows(feats)) for embedding, feats in pairs]
        )
        windows, offsets = build_sliding_windows(
            words.ids, words.offsets[:-1], words.counts
        )
        logits = window_logits(self.network, vectors, windows)
        top_windows = argmax_windows(logits, offsets)
        probabilities = recurrent.sigmoid(logits[top_windows].astype(np.float64))
        return probabilities, (top_windows - offsets[:-1]) * STRIDE_WORDS


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, treating ASCII punctuation as whitespace."""
    content, offsets = raw_bytes(pc.utf8_lower(texts))
    return split_words(
        to_binary(_PUNCTUATION_TO_SPACE[content], offsets).view(pa.string())
    )


def extract_word_features(words: Words) -> tuple[Features, Features]:
    """Return whole-word features and space-padded character n-grams for each vocabulary word."""
    word_features = Features(
        words.vocabulary_hashes(), np.arange(len(words.vocabulary) + 1)
    )
    content, offsets = raw_bytes(
        pc.binary_join_element_wise(" ", words.vocabulary, " " * 8, "")
    )
    counts = np.maximum(np.diff(offsets) - 6 - min(NGRAM_BYTES), 1)
    uint64_view = np.ndarray(max(len(content) - 7, 0), "<u8", content, strides=(1,))
    packed = uint64_view[concat_ranges(offsets[:-1], counts)]
    masks = np.array([256**size - 1 for size in NGRAM_BYTES], np.uint64)
    return word_features, Features(
        (packed[:, None] & masks).ravel(), lengths_to_offsets(counts * len(masks))
    )


def build_sliding_windows(
    ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return windows over each `ids[start:start + count]`, padded with -1, and per-text offsets."""
    n_windows = (
        1 + np.maximum(counts - WINDOW_WORDS + STRIDE_WORDS - 1, 0) // STRIDE_WORDS
    )
    window_starts = (
        np.repeat(starts, n_windows)
        + concat_ranges(0 * starts, n_windows) * STRIDE_WORDS
    )
    positions = window_starts[:, None] + np.arange(WINDOW_WORDS)
    positions[positions >= np.repeat(starts + counts, n_windows)[:, None]] = -1
    return np.append(ids, -1)[positions], lengths_to_offsets(n_windows)


def embed_windows(vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Look up the word vectors for each window. The last row of `vectors` is the padding vector."""
    return vectors.take(windows.T, axis=0).mT


def window_logits(
    network: recurrent.Network, vectors: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Compute the logit of each window from its word vectors."""
    padded = np.pad(vectors, ((0, 1), (0, 0)))
    batches = np.array_split(windows, 1 + len(windows) // _WINDOW_BATCH_SIZE)
    return np.concatenate(
        [recurrent.forward(network, embed_windows(padded, b))[0] for b in batches]
    )


def argmax_windows(logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of each text's highest-logit window. Ties go to the first window."""
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.lexsort((-logits, text_indices))[offsets[:-1]]
