"""Approximate corpus-wide frequency counts for the keys in each chunk."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from yieldlab.llm.arrays import lookup_values
from yieldlab.llm.blocks import (
    INT,
    Blocks,
    Columns,
    GroupReader,
    concatenate,
    empty_columns,
    select,
    shuffle_groups,
)

_EXTRA_HASH_BITS = 10
# Columns: key, count within the chunk, source chunk ID.
_COUNT_LAYOUT = INT, INT, INT
_NO_SENDER = -1


@dataclass(frozen=True)
class ApproxKeyCounter:
    """Approximate counter for about ``expected`` hashed keys, with counts capped at ``ceiling``.

    Keys are truncated to their leading bits before the shuffle, so about one in a thousand collides.
    Counts are never underestimated, rarely overestimated, and consistent for a key across chunks.
    """

    expected: int
    ceiling: int

    def shortened(self, keys: np.ndarray) -> np.ndarray:
        """Truncate keys to the hash prefix used for counting."""
        prefix_bits = min(self.expected.bit_length() + _EXTRA_HASH_BITS, 63)
        return (keys >> np.uint64(64 - prefix_bits)).view(INT)

    def counts(self, keys: np.ndarray, counts_reader: GroupReader) -> np.ndarray:
        """Look up each key's corpus-wide count in the chunk's ``count_duplicate_keys`` output."""
        return lookup_values(self.shortened(keys), *counts_reader.all(), default=1)


def count_duplicate_keys(
    counter: ApproxKeyCounter, chunks: Blocks, key_fn: Callable[[Columns], np.ndarray]
) -> Blocks:
    """Return each chunk's keys that occur more than once in the corpus, with their counts."""
    num_groups = chunks.sizing.groups_for(8 * len(_COUNT_LAYOUT) * counter.expected)

    def count_chunk_keys(chunk_id: int, reader: GroupReader) -> Iterator[Columns]:
        keys, counts = np.unique(
            counter.shortened(key_fn(reader.all())), return_counts=True
        )
        yield keys % num_groups, keys // num_groups, counts, np.full(
            len(keys), chunk_id
        )

    def merge_counts(group_id: int, reader: GroupReader) -> Iterator[Columns]:
        for chunk_ids, keys, totals in _aggregate_counts(reader, counter.ceiling):
            yield chunk_ids, keys * num_groups + group_id, totals

    partial_counts = shuffle_groups(
        count_chunk_keys, chunks, layout=_COUNT_LAYOUT, groups=num_groups
    )
    return shuffle_groups(
        merge_counts, partial_counts, layout=(INT, INT), groups=chunks.groups
    ).stored()


def _aggregate_counts(reader: GroupReader, max_count: int) -> Iterator[Columns]:
    """Sum counts by key, flushing keys at ``max_count`` after each batch to bound memory for hot keys."""
    batches = reader.batches()
    partial_counts = next(batches, empty_columns(_COUNT_LAYOUT))
    while True:
        keys, counts, chunk_ids = partial_counts
        codes, unique_keys = pd.factorize(keys)
        totals = np.minimum(np.bincount(codes, counts), max_count).astype(INT)
        next_batch = next(batches, None)
        row_totals = totals[codes]
        is_final = row_totals > 1 if next_batch is None else row_totals == max_count
        yield select(
            (chunk_ids, keys, row_totals), is_final & (chunk_ids != _NO_SENDER)
        )
        if next_batch is None:
            return
        capped_counts = select(
            (unique_keys, totals, np.full(len(totals), _NO_SENDER)), totals == max_count
        )
        partial_counts = concatenate(
            select(partial_counts, ~is_final), capped_counts, next_batch
        )
