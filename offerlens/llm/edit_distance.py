"""Approximate string matching using the bit-parallel algorithm of Myers (1999).

Each column of the edit distance matrix is delta-encoded as two bit vectors, so a text character
takes only a few bitwise operations. Names follow the paper: `pv` and `mv` mark vertical deltas of
+1 and -1, `ph` and `mh` mark the horizontal ones, and `eq` is the character match mask.
"""

from collections import defaultdict
from typing import TypeVar

import numpy as np

WORD_BITS = 64

Bits = TypeVar("Bits", int, np.ndarray)


def find_closest_span(pattern: str, text: str) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the substring of `text` closest to `pattern`.

    Ties are broken by earliest end, then by shortest length.
    """
    distance, end = _find_closest_end(pattern, text)
    _, length = _find_closest_end(
        pattern[::-1], text[max(0, end - len(pattern) - distance) : end][::-1]
    )
    return distance, end - length, end


def batch_min_distances(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return the minimum substring edit distance for each row of `patterns` and `texts`.

    Patterns have `lengths` from 1 to `WORD_BITS` and are padded to `WORD_BITS` columns.
    """
    last_row_mask = np.uint64(1) << (lengths - 1).astype(np.uint64)
    mv = np.zeros(len(lengths), np.uint64)
    pv = ~mv
    distances = lengths.copy()
    min_distances = lengths.copy()
    for characters in texts.T:
        eq = np.packbits(patterns == characters[:, None], bitorder="little").view("<u8")
        pv, mv, ph, mh = _next_column(eq, pv, mv)
        distances += (ph & last_row_mask) != 0
        distances -= (mh & last_row_mask) != 0
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances


def _find_closest_end(pattern: str, text: str) -> tuple[int, int]:
    char_masks = defaultdict(int)
    for row, character in enumerate(pattern):
        char_masks[character] |= 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) >> 1
    pv, mv, distance = all_rows_mask, 0, len(pattern)
    best = (distance, 0)
    for end, character in enumerate(text, 1):
        pv, mv, ph, mh = _next_column(char_masks[character], pv & all_rows_mask, mv)
        distance += bool(ph & last_row_mask) - bool(mh & last_row_mask)
        if distance < best[0]:
            best = (distance, end)
        if distance == 0:
            break
    return best


def _next_column(eq: Bits, pv: Bits, mv: Bits) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the next column's vertical and horizontal delta vectors as `(pv, mv, ph, mh)`."""
    xh = (((eq & pv) + pv) ^ pv) | eq
    ph, mh = mv | ~(xh | pv), pv & xh
    xv = eq | mv
    return mh << 1 | ~(xv | ph << 1), ph << 1 & xv, ph, mh
