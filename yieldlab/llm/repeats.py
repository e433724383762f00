"""Shared helpers for word-level and byte-level substring deduplication.

A window's *anchor* is its fixed-length substring with the smallest hash (a minimizer; Roberts et
al., 2004). Equal windows have equal anchors, and adjacent windows usually share one. A window whose
anchor is unique in the corpus cannot be a duplicate, so counting the relatively few anchors filters
out most of the text before the suffix structures are built, with no false negatives.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from yieldlab.llm.arrays import lengths_to_offsets, merge_spans, mix64, segment_ids_at

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

_CACHED_WINDOWS = 2**15


@dataclass(frozen=True)
class Removal:
    """The merged ``spans`` to remove from each text in a batch, and their total length per text."""

    spans: pa.Array
    lengths: np.ndarray
    is_kept: np.ndarray

    @classmethod
    def of(
        cls, starts: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
    ) -> "Removal":
        """Merge the spans marked for removal. Each span must lie within a single text."""
        # Pad each text by one position so that spans in adjacent texts are not merged.
        padded_offsets = offsets + np.arange(len(offsets))
        starts = starts + segment_ids_at(offsets, starts)
        starts, ends = merge_spans(starts, starts + lengths)
        text_ids = segment_ids_at(padded_offsets, starts)
        span_offsets = np.searchsorted(starts, padded_offsets)
        local_spans = pa.record_batch(
            {
                "start": starts - padded_offsets[text_ids],
                "end": ends - padded_offsets[text_ids],
            }
        )
        spans = pa.ListArray.from_arrays(span_offsets, local_spans.to_struct_array())
        edges = np.stack([starts - text_ids, ends - text_ids], axis=1).ravel()
        run_lengths = np.diff(edges, prepend=0, append=offsets[-1])
        is_kept = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        return cls(
            spans, np.diff(lengths_to_offsets(ends - starts)[span_offsets]), is_kept
        )


def find_anchor_runs(
    hash_fn: Callable[[int, int], np.ndarray],
    offsets: np.ndarray,
    window_size: int,
    anchor_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first window, window count and label of each anchor occurrence.

    ``offsets`` delimit the concatenated texts, and ``hash_fn(start, stop)`` hashes every substring
    of ``anchor_size`` symbols in that range. Each window within a text belongs to exactly one run.
    """
    num_windows = max(offsets[-1] - window_size + 1, 0)
    boundaries = np.sort(np.concatenate([offsets, offsets - window_size + 1]))
    starts = [np.empty(0, np.int64)]
    labels = [np.empty(0, np.uint64)]
    for batch_start in range(0, num_windows, _CACHED_WINDOWS):
        low = max(batch_start - 1, 0)
        high = min(batch_start + _CACHED_WINDOWS, num_windows)
        hashes = hash_fn(low, high + window_size - 1)
        min_hashes = _sliding_minima(hashes, window_size - anchor_size + 1)
        anchor_expired = hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        is_run_start = np.append(
            False, anchor_expired | (min_hashes[1:] != min_hashes[:-1])
        )
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [batch_start, high]))] - low
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        starts.append(low + run_starts)
        labels.append(min_hashes[run_starts])
    starts = np.concatenate(starts)
    labels = mix64(np.concatenate(labels))
    in_bounds = starts + window_size <= offsets[segment_ids_at(offsets, starts) + 1]
    return (
        starts[in_bounds],
        np.diff(starts, append=num_windows)[in_bounds],
        labels[in_bounds],
    )


def duplicate_mask(group_ids: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Flag elements that sort strictly after another in their group. Group IDs must be dense."""
    is_duplicate = np.zeros(len(group_ids), bool)
    sentinel = np.iinfo(np.int64).max
    for key in sort_keys:
        group_min = np.full(group_ids.max(initial=0) + 1, sentinel)
        np.minimum.at(group_min, group_ids, np.where(is_duplicate, sentinel, key))
        is_duplicate |= key > group_min[group_ids]
    return is_duplicate


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
