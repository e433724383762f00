"""Executor-side NumPy and Arrow helpers shared by several operators."""

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with the bijective SplitMix64 mixer."""
    bits = values.astype(np.uint64)
    bits += GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        bits ^= bits >> np.uint64(shift)
        bits *= multiplier
    bits ^= bits >> np.uint64(31)
    return bits


def hash_bytes(data: bytes) -> np.uint64:
    """Return a 64-bit hash that is stable across processes."""
    return np.uint64(int.from_bytes(blake2b(data, digest_size=8).digest()))


def crc32_checksums(texts: pa.Array) -> np.ndarray:
    """Return the CRC-32 checksum of each text."""
    return np.fromiter(
        map(zlib.crc32, texts.to_numpy(zero_copy_only=False)), np.uint64, len(texts)
    )


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to a float in the open interval (0, 1)."""
    return ((hashes >> np.uint64(12)) + 0.5) / 2**52


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_RATIO
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, is_gap)], ends[np.append(is_gap, True)]


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of consecutive equal values."""
    if len(values):
        starts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()]
        yield from zip(
            values[starts].tolist(), map(slice, starts, [*starts[1:], len(values)])
        )


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below ``limit``."""
    return (
        run_slice
        for _, run_slice in iter_runs(lengths_to_offsets(weights)[:-1] // limit)
    )


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element's value."""
    codes, uniques = pd.factorize(values)
    first_indices = np.full(len(uniques), len(values))
    np.minimum.at(first_indices, codes, np.arange(len(values)))
    return first_indices[codes]


def lookup_values(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if missing. ``keys`` must be unique."""
    return np.append(values, default)[pd.Index(keys).get_indexer(query_keys)]


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and ascending ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``keys``, which must be integers below 2**36."""
    if not len(keys):
        return np.empty(0, np.intp)
    keys = keys - keys.min()
    if (max_key := keys.max()) < 2**16:
        return np.argsort(keys.astype(np.min_scalar_type(max_key)), kind="stable")
    # NumPy's sort is much faster than argsort, so pack each index into the bits below its key.
    index_bits = len(keys).bit_length()
    packed = (keys.astype(np.int64) << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1)
