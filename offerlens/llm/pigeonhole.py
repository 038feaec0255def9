"""Approximate multi-pattern string matching with a maximum edit distance per item.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle, any match
contains at least one piece exactly. Most piece hits are false positives, so the principle is
applied again: some group of g adjacent pieces has fewer than g edits and contains an exact piece.
Groups fit in a machine word and are checked in vectorized batches. Only hits that pass this filter
are verified against the full item. The filters introduce no false negatives.
"""

import functools
import itertools
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np

from offerlens.llm.arrays import lengths_to_offsets, concat_ranges
from offerlens.llm.edit_distance import (
    WORD_BITS,
    batch_min_distances,
    find_closest_span,
)

_PIECES_PER_GROUP = 4
_HIT_BATCH_SIZE = 8192


class NormalizedTexts(NamedTuple):
    """Concatenated, lowercased texts containing only letters, digits and single spaces.

    Text i is `text[offsets[i]:offsets[i + 1]]`. `origins` maps each character to its code point
    offset in the concatenated original input, where text i starts at `given_offsets[i]`.
    """

    text: str
    codes: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    given_offsets: np.ndarray

    def part(self, index: int) -> str:
        """Return the text at `index`, stripped of surrounding spaces."""
        return self.text[self.offsets[index] : self.offsets[index + 1]].strip()


class Match(NamedTuple):
    """The best match of an item in a text, with code point offsets into the original text."""

    text: int
    item: int
    distance: int
    start: int
    end: int


def normalize(texts: Sequence[str]) -> NormalizedTexts:
    """Lowercase the texts and collapse runs of non-alphanumeric characters to a single space."""
    original_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    codes = _build_normalization_table()[
        np.frombuffer(" ".join(texts).encode("utf-32-le"), "<u4")
    ]
    keep_mask = codes != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    codes = codes[keep_mask]
    origins = np.flatnonzero(keep_mask)
    text = codes.tobytes().decode("utf-32-le")
    return NormalizedTexts(
        text, codes, origins.searchsorted(original_offsets), origins, original_offsets
    )


class Matcher:
    """A fuzzy search index of items, allowing `error_rate` edits per normalized character."""

    def __init__(self, items: Sequence[str], error_rate: float, min_chars: int) -> None:
        normalized = normalize(items)
        self._items = [normalized.part(item_id) for item_id in range(len(items))]
        self._budgets = [int(error_rate * len(item) + 1e-9) for item in self._items]
        groups, postings = [], defaultdict(list)
        for item_id, (item, max_edits) in enumerate(zip(self._items, self._budgets)):
            if len(item) < max(min_chars, 1):
                continue
            for bounds in _group_piece_boundaries(len(item), max_edits + 1):
                for start, end in itertools.pairwise(bounds):
                    postings[item[start:end]].append((len(groups), end - bounds[0]))
                groups.append(
                    (
                        item_id,
                        bounds[0],
                        min(bounds[-1] - bounds[0], WORD_BITS),
                        len(bounds) - 2,
                    )
                )
        self._index_groups(groups)
        self._index_pieces(postings)

    def search(self, texts: Sequence[str]) -> list[Match]:
        """Return the best match for each matching (text, item) pair, taking the first on ties."""
        normalized = normalize(texts)
        candidates = defaultdict(set)
        for hits in self._piece_hits(normalized.text):
            for text_id, item_id, item_start in self._with_fitting_group(
                hits, normalized
            ):
                candidates[text_id, item_id].add(item_start)
        matches = (
            self._verified(normalized, *pair, starts)
            for pair, starts in candidates.items()
        )
        return sorted(filter(None, matches))

    def _index_groups(self, groups: list[tuple[int, int, int, int]]) -> None:
        """Store each group's item, start, length, allowed edits and its characters' low bytes."""
        self._groups = np.array(groups, np.int64).reshape(-1, 4)
        padded = (
            self._items[item_id][start : start + n].ljust(WORD_BITS)
            for item_id, start, n, _ in groups
        )
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        self._group_bytes = codes.astype(np.uint8).reshape(-1, WORD_BITS)

    def _index_pieces(self, postings: dict[str, list[tuple[int, int]]]) -> None:
        """Build an inverted index from each distinct piece to its (group, end offset) postings."""
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._pieces.add_word(piece, piece_id)
        self._pieces.make_automaton()
        self._uses = np.array(
            list(itertools.chain(*postings.values())), np.int64
        ).reshape(-1, 2)
        self._use_offsets = lengths_to_offsets(
            np.array([len(entries) for entries in postings.values()])
        )

    def _piece_hits(self, text: str) -> Iterator[np.ndarray]:
        """Yield bounded batches of (hit's last position, group, piece end within group) rows."""
        hits = self._pieces.iter(text) if len(self._pieces) else iter(())
        while batch := list(itertools.islice(hits, _HIT_BATCH_SIZE)):
            last_positions, piece_ids = np.array(batch).T
            posting_starts = self._use_offsets[piece_ids]
            counts = self._use_offsets[piece_ids + 1] - posting_starts
            n_chunks = min(len(batch), 1 + counts.sum() // (2 * _HIT_BATCH_SIZE))
            for chunk in np.array_split(np.arange(len(batch)), n_chunks):
                postings = self._uses[
                    concat_ranges(posting_starts[chunk], counts[chunk])
                ]
                yield np.column_stack(
                    [np.repeat(last_positions[chunk], counts[chunk]), postings]
                )

    def _with_fitting_group(
        self, hits: np.ndarray, texts: NormalizedTexts
    ) -> Iterator[tuple]:
        """Return (text, item, estimated item start) for hits whose group is within its edit limit.

        Comparing only low bytes can cause false positives, but never false negatives.
        """
        last_positions, group_ids, piece_ends = hits.T
        item_ids, group_starts, lengths, max_edits = self._groups[group_ids].T
        estimated_starts = last_positions + 1 - piece_ends
        window_indices = (estimated_starts - max_edits)[:, None] + np.arange(
            (lengths + 2 * max_edits).max()
        )
        windows = texts.codes.take(window_indices, mode="clip").astype(np.uint8)
        is_match = (
            batch_min_distances(self._group_bytes[group_ids], lengths, windows)
            <= max_edits
        )
        text_ids = texts.offsets.searchsorted(last_positions[is_match], "right") - 1
        return zip(
            text_ids.tolist(),
            item_ids[is_match].tolist(),
            (estimated_starts - group_starts)[is_match].tolist(),
        )

    def _verified(
        self, texts: NormalizedTexts, text_id: int, item_id: int, starts: set[int]
    ) -> Match | None:
        pattern = self._items[item_id]
        max_edits = self._budgets[item_id]
        first, last = texts.offsets[text_id : text_id + 2].tolist()
        last -= texts.text[last - 1] == " "
        windows = []
        for estimated_start in sorted(starts):
            low, high = max(estimated_start - max_edits, first), min(
                estimated_start + len(pattern) + max_edits, last
            )
            windows.append(
                (windows.pop()[0] if windows and low <= windows[-1][1] else low, high)
            )
        spans = (
            (find_closest_span(pattern, texts.text[low:high]), low)
            for low, high in windows
        )
        (distance, start, end), low = min(spans, key=lambda candidate: candidate[0][0])
        if distance > max_edits:
            return None
        start, last = (
            texts.origins[[low + start, low + end - 1]] - texts.given_offsets[text_id]
        )
        return Match(text_id, item_id, distance, int(start), int(last) + 1)


def _group_piece_boundaries(length: int, n_pieces: int) -> Iterator[list[int]]:
    """Yield the boundaries of evenly sized pieces, one list per group.

    Each group either fits in a machine word or consists of a single piece.
    """
    bounds = [length * piece // n_pieces for piece in range(n_pieces + 1)]
    pieces_per_group = max(
        1, min(_PIECES_PER_GROUP, WORD_BITS // (length // n_pieces + 1))
    )
    n_groups = -(-n_pieces // pieces_per_group)
    for group in range(n_groups):
        yield bounds[
            n_pieces * group // n_groups : n_pieces * (group + 1) // n_groups + 1
        ]


@functools.cache
def _build_normalization_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0] if c.isalnum() else " ") for c in characters), "<u4"
    )
