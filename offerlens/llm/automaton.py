"""An n-gram model as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each state is a context seen in training. Its arcs are the words observed after it, and its failure
arc backs off to the context without its oldest word. The empty context has an arc for every word.

Probabilities are interpolated: p(w | h) = (c(h w) + m p(w | shorter h)) / (c(h) + m), down to
add-one unigrams. The backoff weight m grows with c(h), approximating the number of distinct
continuations by Heaps' law. This gives Witten-Bell smoothing from raw counts alone.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from offerlens.llm.arrays import GOLDEN_RATIO_64, run_offsets, mix64

# End-of-text token, which is also the initial context of the next text.
END = 0

ROOT = 0
_LANE_TOKENS = 128


class Smoothing(NamedTuple):
    """Smoothing parameters: a context seen c times has backoff weight `strength * c ** growth`."""

    strength: float = 10.0
    growth: float = 0.75


class NGrams(NamedTuple):
    """The distinct n-grams of one order in a token stream, sorted by ascending hash.

    `ends` holds one end position per n-gram. `at` maps each position to the n-gram ending there.
    """

    hashes: np.ndarray
    ends: np.ndarray
    at: np.ndarray


def distinct_ngrams(tokens: np.ndarray, token_hashes: np.ndarray, order: int) -> NGrams:
    """Return the distinct n-grams of a token stream that begins with `END`.

    `NGrams.at` is -1 where an n-gram would cross a document boundary.
    """
    unigram_hashes = token_hashes[tokens]
    hashes = unigram_hashes.copy()
    is_valid = np.ones(len(tokens), bool)
    for length in range(2, order + 1):
        hashes[1:] = mix64(hashes[:-1] * GOLDEN_RATIO_64 + unigram_hashes[1:])
        is_valid[1:] = is_valid[:-1] & ((tokens[:-1] != END) | (length == 2))
        is_valid[0] = False
    positions = np.flatnonzero(is_valid)
    positions = positions[hashes[positions].argsort()]
    offsets = run_offsets(hashes[positions])
    ngram_ids = np.full(len(tokens), -1, np.int32)
    ngram_ids[positions] = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    ends = positions[offsets[:-1]]
    return NGrams(hashes[ends], ends, ngram_ids)


@dataclass(frozen=True)
class BackoffAutomaton:
    """A backoff n-gram automaton with log10 weights.

    Arc i leaves state `arcs[i] // labels` on token `arcs[i] % labels`.
    """

    order: int
    labels: int
    arcs: pd.Index
    targets: np.ndarray
    weights: np.ndarray
    failures: np.ndarray
    failure_weights: np.ndarray

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and accumulated path weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.labels + tokens[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failures[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a single left-to-right pass.

        The stream is split into vectorised lanes. A state depends only on the last `order` - 1
        tokens, so overlapping the lanes by that much gives each one the correct initial state.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _LANE_TOKENS), constant_values=END
        )
        lanes = sliding_window_view(padded, overlap + _LANE_TOKENS)[::_LANE_TOKENS]
        states = np.full(len(lanes), ROOT)
        weights = np.empty(lanes.shape[::-1])
        for position, column in enumerate(np.ascontiguousarray(lanes.T)):
            states, weights[position] = self.step(states, column)
        return weights[overlap:].T.ravel()[: len(tokens)]


def build_automaton(
    tokens: np.ndarray,
    ngrams: Sequence[NGrams],
    counts: Sequence[np.ndarray],
    unigram_total: int,
    smoothing: Smoothing,
) -> BackoffAutomaton:
    """Build the part of the model's automaton that is reachable when reading `tokens`.

    `ngrams` holds the n-grams of `tokens` from lowest to highest order, and `counts` their counts
    in the training corpus. `unigram_total` is the denominator of the add-one unigram probabilities.
    """
    order = len(ngrams)
    num_labels = int(tokens.max()) + 1
    start_state = (
        1 + ngrams[0].at[0] if order > 1 and counts[0][ngrams[0].at[0]] else ROOT
    )
    arcs = []
    targets = []
    weights = []
    failures = [[ROOT]]
    failure_weights = [[0.0]]
    # State, count and probability of the (n-1)-gram ending at each position.
    state_at = np.full(len(tokens), ROOT)
    count_at = None
    probability_at = None
    for length, ((_, ends, ngram_ids), count) in enumerate(zip(ngrams, counts), 1):
        if length == 1:
            probability = (count + 1) / unigram_total
        else:
            context_counts = count_at[ends - 1]
            backoff = _backoff_weight(context_counts, smoothing)
            discounted_probability = (
                (1 - backoff) * count / np.maximum(context_counts, 1)
            )
            probability = discounted_probability + backoff * probability_at[ends]
        states = state_at[ends]
        if length < order:
            state_ids = sum(map(len, failures)) + np.arange(len(ends))
            failures.append(states)
            failure_weights.append(np.log10(_backoff_weight(count, smoothing)))
            states = np.where(count > 0, state_ids, states)
        has_arc = (count > 0) | (length == 1)
        arcs.append((state_at[ends - 1] * num_labels + tokens[ends])[has_arc])
        targets.append(np.where(tokens[ends] == END, start_state, states)[has_arc])
        weights.append(np.log10(probability[has_arc]))
        if length < order and len(ends):
            state_at = states[ngram_ids]
            count_at = count[ngram_ids]
            probability_at = probability[ngram_ids]
    arcs, *tables = map(
        np.concatenate, (arcs, targets, weights, failures, failure_weights)
    )
    return BackoffAutomaton(order, num_labels, pd.Index(arcs), *tables)


def _backoff_weight(context_counts: np.ndarray, smoothing: Smoothing) -> np.ndarray:
    weight = smoothing.strength * np.maximum(context_counts, 1) ** float(
        smoothing.growth
    )
    return weight / (context_counts + weight)
