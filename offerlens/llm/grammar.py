"""Re-Pair grammar compression of token ids (Larsson and Moffat, 1999).

The most frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass
replaces many pairs in frequency order, so a long sequence needs a few passes instead of one per
rule. Counts fall steeply with rank, so each pass considers four times as many pairs as the last.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from offerlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# A rule costs up to four symbols of storage and saves one symbol per use.
MIN_USES = 5

_FIRST_PASS_PAIRS = 256
_MAX_PASS_PAIRS = 2**15
_SLOT_BITS = 18
_UNRANKED = np.iinfo(np.uint16).max

# Symbols are 16-bit if the vocabulary leaves capacity for this many rules, and 32-bit otherwise.
_MIN_RULE_CAPACITY = 4096


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence. Symbols below `terminals` are ids; `terminals + i` is `rules[i]`.

    `lengths[i]` is the number of ids that rule i expands to.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids in `[start, stop)`, decoding only the symbols that cover them."""
        start, stop, _ = slice(start, stop).indices(len(self))
        first_index = self._offsets.searchsorted(start, "right") - 1
        symbols = self.sequence[first_index : self._offsets.searchsorted(stop)]
        if len(symbols) > len(self._widths):
            expansions = self._spell(
                np.arange(len(self._widths), dtype=self.sequence.dtype)
            )
            ids = expansions[
                concat_ranges(
                    lengths_to_offsets(self._widths)[symbols], self._widths[symbols]
                )
            ]
        else:
            ids = self._spell(symbols)
        return ids[start - self._offsets[first_index] :][: max(stop - start, 0)]

    @cached_property
    def _widths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._widths[self.sequence])

    def _spell(self, symbols: np.ndarray) -> np.ndarray:
        while len(positions := np.flatnonzero(symbols >= self.terminals)):
            left, right = self.rules[symbols[positions] - self.terminals].T
            symbols = np.insert(symbols, positions + 1, right)
            symbols[positions + np.arange(len(positions))] = left
        return symbols


def symbol_dtype(terminals: int) -> np.dtype:
    """Return the symbol dtype for a grammar over token ids below `terminals`."""
    return np.dtype("<u2" if terminals + _MIN_RULE_CAPACITY <= 2**16 else "<u4")


def compress(ids: np.ndarray, terminals: int) -> Grammar:
    """Replace pairs with rules until none is frequent enough or the symbol range is exhausted."""
    sequence = ids.astype(symbol_dtype(terminals))
    rules = np.empty((0, 2), sequence.dtype)
    widths = np.ones(terminals, "<u4")
    pair_limit = _FIRST_PASS_PAIRS
    while len(sequence) > MIN_USES and (
        capacity := 256**sequence.itemsize - len(widths)
    ):
        pairs = _pack_adjacent_pairs(sequence)
        top_pairs = _most_frequent_pairs(pairs, pair_limit)
        pair_limit = min(4 * pair_limit, _MAX_PASS_PAIRS)
        if not len(top_pairs):
            break
        positions, ranks = _find_replacements(pairs, top_pairs)
        is_new_rule = np.bincount(ranks, minlength=len(top_pairs)) > 1
        is_new_rule &= np.cumsum(is_new_rule) <= capacity
        new_rules = top_pairs[is_new_rule].view(sequence.dtype).reshape(-1, 2)
        new_symbols = (len(widths) - 1 + np.cumsum(is_new_rule)).astype(sequence.dtype)
        is_replaced = is_new_rule[ranks]
        sequence[positions[is_replaced]] = new_symbols[ranks[is_replaced]]
        sequence = np.delete(sequence, positions[is_replaced] + 1)
        rules = np.concatenate([rules, new_rules])
        widths = np.concatenate([widths, widths[new_rules].sum(axis=1, dtype="<u4")])
    return Grammar(terminals, rules, widths[terminals:], sequence)


def _pack_adjacent_pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one integer of twice the width."""
    width = sequence.itemsize
    return np.ndarray(
        len(sequence) - 1, f"<u{2 * width}", sequence, strides=(width,)
    ).copy()


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return pairs * pairs.dtype.type(GOLDEN_RATIO_64 >> 64 - bits) >> bits - _SLOT_BITS


def _most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return up to `limit` pairs, most frequent first. Ties are broken by hash, not text order."""
    sorted_pairs = np.sort(pairs)
    repeats = sorted_pairs[MIN_USES - 1 :]
    repeats = repeats[repeats == sorted_pairs[: len(repeats)]]
    offsets = run_offsets(repeats)
    candidates = repeats[offsets[:-1]]
    return candidates[
        np.lexsort((_hash_to_slots(candidates), -np.diff(offsets)))[:limit]
    ]


def _find_replacements(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping replacement positions and the rank in `top_pairs` of the pair at each.

    Ranks are looked up by hash. On a collision, the less frequent pair is deferred to a later pass.
    """
    rank_table = np.full(2**_SLOT_BITS, _UNRANKED, np.uint16)
    np.minimum.at(
        rank_table,
        _hash_to_slots(top_pairs),
        np.arange(len(top_pairs), dtype=np.uint16),
    )
    ranks = rank_table.take(_hash_to_slots(pairs).view(f"i{pairs.itemsize}"))
    positions = np.flatnonzero(ranks != _UNRANKED)
    positions = positions[top_pairs.take(ranks[positions]) == pairs[positions]]
    is_selected = np.zeros(len(pairs), bool)
    pending = _resolve_run_overlaps(positions, ranks[positions])
    while len(pending):
        overlaps = np.diff(pending) == 1
        pending_ranks = ranks[pending]
        has_priority = np.ones(len(pending), bool)
        has_priority[1:] = ~(overlaps & (pending_ranks[:-1] < pending_ranks[1:]))
        has_priority[:-1] &= ~(overlaps & (pending_ranks[1:] < pending_ranks[:-1]))
        is_selected[pending] = has_priority
        is_resolved = has_priority.copy()
        is_resolved[1:] |= overlaps & has_priority[:-1]
        is_resolved[:-1] |= overlaps & has_priority[1:]
        pending = pending[~is_resolved]
    positions = np.flatnonzero(is_selected)
    return positions, ranks[positions]


def _resolve_run_overlaps(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Drop self-overlapping pairs in runs of one symbol, keeping every other one from the left."""
    repeats = np.flatnonzero((np.diff(positions) == 1) & (ranks[1:] == ranks[:-1])) + 1
    run_lengths = np.diff(run_offsets(repeats - np.arange(len(repeats))))
    return np.delete(
        positions,
        repeats[concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0],
    )
