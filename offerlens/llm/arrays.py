"""Ragged arrays and 64-bit hashing in NumPy.

A ragged array is stored as flat values and `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))

_LARGE_COUNT = 255


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of uint64 values with full avalanche."""
    for shift, factor in _MIX_STEPS:
        values = (values ^ (values >> shift)) * factor
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    if not lengths.all():
        starts = starts[lengths > 0]
        lengths = lengths[lengths > 0]
    offsets = lengths_to_offsets(lengths)
    steps = np.ones(offsets[-1], np.int64)
    steps[offsets[:-1]] = np.diff(starts - offsets[:-1], prepend=1) + 1
    return np.cumsum(steps, out=steps)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def to_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode each row as a single binary value to avoid per-element overhead in Spark."""
    offsets = np.array([0, values.size]) if offsets is None else offsets
    offset_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data]
    )


def raw_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column as a ragged array: flat bytes and offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset :][: len(column) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """Decode a column produced by `to_binary` into a flat array."""
    return raw_bytes(column)[0].view(dtype)


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode mostly small counts as two binary columns: one byte each, and int64 overflows."""
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT)
    return {
        "counts": to_binary(np.minimum(counts, _LARGE_COUNT).astype(np.uint8), offsets),
        "large_counts": to_binary(
            counts[large_indices].astype(np.int64), large_indices.searchsorted(offsets)
        ),
    }


def unpack_counts(rows: pa.Table) -> np.ndarray:
    """Decode the columns produced by `pack_counts` into a flat array."""
    counts = from_binary(rows["counts"], np.uint8).astype(np.int64)
    counts[counts == _LARGE_COUNT] = from_binary(rows["large_counts"], np.int64)
    return counts
