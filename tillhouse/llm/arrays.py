"""NumPy helpers for ragged arrays: many short sequences stored contiguously in one flat array.

Sequence ``i`` is the slice ``offsets[i]:offsets[i + 1]``, as in Arrow.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts, lengths) + places(lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers. Empty sequences sum to 0."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_sequences(
    values: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each sequence of 64-bit values. Different seeds give independent hashes."""
    salts = (places(lengths) + (seed << 32 | 1)).view(np.uint64) * GOLDEN_GAMMA
    return segment_sums(mix64(values + salts), lengths_to_offsets(lengths))


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offset buffers. Inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each sequence of non-negative integers as one binary value, using seven bits per byte."""
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    write_positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[write_positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        write_positions = write_positions[has_more] + 1
    return from_byte_buffers(data, byte_offsets[offsets])


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint sequences into values and offsets. Inverse of :func:`encode_varints`."""
    data, offsets = to_byte_buffers(encoded)
    ends = np.flatnonzero(data <= 0x7F)
    widths = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.int64)
    for offset_from_end in range(1, widths.max(initial=0)):
        has_more = widths > offset_from_end
        values[has_more] = (
            values[has_more] << 7 | data[ends[has_more] - offset_from_end] & 0x7F
        )
    return values, np.searchsorted(ends, offsets)
