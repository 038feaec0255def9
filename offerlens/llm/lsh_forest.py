"""Shingling, MinHash labels and neighbour search with an LSH forest (Bawa et al., 2005).

Each tree assigns a set a label of MinHash digits. Sorting the labels puts the tree's leaves in
order: a run with a common prefix is a node, and sets with a longer common prefix are more likely
to be similar.
"""

import itertools
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from offerlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from offerlens.llm.words import split_words

SKETCH_BITS = 128

# MinHash makes many passes, so shingles are processed in chunks that fit in the CPU cache.
_CACHED_SHINGLES = 100_000


class ShingleSets(NamedTuple):
    """Sets of sorted 64-bit shingle hashes. Set i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        sets = (
            self.values[start:end] for start, end in itertools.pairwise(self.offsets)
        )
        return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct `width`-word shingles of each ASCII-lowercased text.

    A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.counts
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.vocabulary_hashes()[
        words.ids
    ]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for step in range(width):
        rolling_hashes ^= rolling_hashes >> 29
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    values = mix64(rolling_hashes[concat_ranges(starts[:-1], sizes)])
    offsets = lengths_to_offsets(sizes)
    for start, end in itertools.pairwise(offsets.tolist()):
        values[start:end].sort()
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_duplicate[offsets] = False
    duplicates = np.flatnonzero(is_duplicate)
    return ShingleSets(
        np.delete(values, duplicates), offsets - duplicates.searchsorted(offsets)
    )


@dataclass(frozen=True)
class Forest:
    """An LSH forest for finding sets with a Jaccard similarity of at least `threshold`.

    A region is a node at `min_depth`. The number of trees is chosen so that two similar sets share
    no region with probability at most `miss_rate`. Regions are split until a node has at most
    `leaf_size` sets or `max_depth` is reached.
    """

    threshold: float
    miss_rate: float = 1e-6
    min_depth: int = 4
    max_depth: int = 8
    leaf_size: int = 8

    @property
    def trees(self) -> int:
        """The number of trees."""
        tree_miss_rate = max(1 - self.threshold**self.min_depth, self.miss_rate)
        return math.ceil(math.log(self.miss_rate, tree_miss_rate))

    @property
    def max_sketch_distance(self) -> int:
        """The sketch Hamming distance that similar sets exceed with probability <= `miss_rate`."""
        p_flip, p_tail = (1 - self.threshold) / 2, 0.0
        for bits in range(SKETCH_BITS, 0, -1):
            p_tail += (
                math.comb(SKETCH_BITS, bits)
                * p_flip**bits
                * (1 - p_flip) ** (SKETCH_BITS - bits)
            )
            if p_tail > self.miss_rate:
                return bits
        return 0

    def sign(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's labels, prefixed with their tree index, and its 1-bit MinHash sketch."""
        num_sets = len(sets.offsets) - 1
        num_digits = self.trees * self.max_depth
        digits = mix64(
            _compute_minhashes(sets, max(num_digits, SKETCH_BITS)).astype(np.uint64)
        )
        labels = np.empty((num_sets, self.trees, 1 + self.max_depth), ">u2")
        labels[:, :, 0] = np.arange(self.trees)
        labels[:, :, 1:] = (digits[:, :num_digits] >> 48).reshape(
            num_sets, self.trees, self.max_depth
        )
        return labels, np.packbits(digits[:, -SKETCH_BITS:] & 1 == 1, axis=1)

    def neighbours(
        self, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find candidate pairs in a slice of sorted labels.

        Each row is paired with the rows in its leaf and, in a multi-leaf region, with its adjacent
        rows. Returns the pairs' left and right row indices, and the rows in unresolved regions.
        A region is unresolved if it is not a single leaf or may extend beyond the slice.
        """
        prefix_lengths = (
            np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
        )
        depths = self._leaf_depths(prefix_lengths)
        rows = np.flatnonzero(prefix_lengths >= self.min_depth)
        left_rows, right_rows = [rows], [rows + 1]
        shares_leaf_with_next = np.append(prefix_lengths, -1) >= depths
        rows = np.flatnonzero(shares_leaf_with_next)
        for distance in range(2, self.leaf_size):
            rows = rows[shares_leaf_with_next[rows + distance - 1]]
            left_rows.append(rows)
            right_rows.append(rows + distance)
        region_ids = lengths_to_offsets(prefix_lengths < self.min_depth)
        is_unresolved = (
            (depths > self.min_depth)
            | (region_ids == 0)
            | (region_ids == region_ids[-1])
        )
        return (
            np.concatenate(left_rows),
            np.concatenate(right_rows),
            np.flatnonzero(is_unresolved),
        )

    def _leaf_depths(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return each row's leaf depth.

        This is one more than the length of the longest prefix shared with `leaf_size` other rows,
        and at least `min_depth`.
        """
        padded = np.pad(
            prefix_lengths.astype(np.int8), self.leaf_size, constant_values=-1
        )
        overflow_depths = sliding_window_view(padded, self.leaf_size).min(axis=1)
        max_overflow_depths = sliding_window_view(
            overflow_depths, self.leaf_size + 1
        ).max(axis=1)
        return np.maximum(max_overflow_depths + 1, self.min_depth)


def _compute_minhashes(sets: ShingleSets, num_hashes: int) -> np.ndarray:
    """Return each set's minimum under `num_hashes` 32-bit permutations, or zeros if it is empty."""
    factors = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.zeros((len(sets.offsets) - 1, num_hashes), np.uint32)
    nonempty_rows = np.flatnonzero(np.diff(sets.offsets))
    split_indices = (
        np.flatnonzero(np.diff(sets.offsets[nonempty_rows] // _CACHED_SHINGLES)) + 1
    )
    for rows in filter(len, np.split(nonempty_rows, split_indices)):
        starts = sets.offsets[rows]
        values = sets.values[starts[0] : sets.offsets[rows[-1] + 1]].astype(np.uint32)
        permuted, starts = np.empty_like(values), starts - starts[0]
        minima = [
            np.minimum.reduceat(np.multiply(values, f, permuted), starts)
            for f in factors
        ]
        signatures[rows] = np.column_stack(minima)
    return signatures
