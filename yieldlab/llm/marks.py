"""Mark later occurrences of repeated windows for removal, with any number of ties.

Tied occurrences, such as those in duplicate rows or rows with null ids, are kept or removed together.
Buffering them all until the outcome is known would take unbounded memory. Instead, one
*representative* stays in the search, and its marks are propagated to the tied *duplicates* at the end.
"""

from collections.abc import Iterator

import numpy as np

from yieldlab.llm.arrays import (
    lookup_values,
    merge_spans,
    mix64,
    segment_ids,
    concat_ranges,
)
from yieldlab.llm.blocks import (
    FLAG,
    INT,
    Blocks,
    Columns,
    GroupReader,
    select,
    shuffle_groups,
)
from yieldlab.llm.repeats import duplicate_mask

# A span's position and length in its chunk, a tied-duplicate flag, and its representative's chunk
# and position. If the flag is not set, every window in the span has an earlier occurrence.
MARK_LAYOUT = INT, INT, FLAG, INT, INT
# A tied duplicate's chunk, position and length, and its representative's position.
_DUPLICATE_LAYOUT = INT, INT, INT, INT


def make_removal_marks(positions: np.ndarray, lengths: np.ndarray) -> Columns:
    """Build marks for spans that are confirmed for removal."""
    zeros = np.zeros(len(positions), INT)
    return positions, lengths, zeros.astype(FLAG), zeros, zeros


def get_removed_spans(mark_reader: GroupReader) -> Columns:
    """Return the positions and lengths of the spans to remove from one chunk."""
    positions, lengths, is_duplicate, _, _ = mark_reader.all()
    return select((positions, lengths), ~is_duplicate)


def select_representatives(
    group_ids: np.ndarray, spans: Columns, *sort_keys: np.ndarray
) -> tuple[np.ndarray, Columns]:
    """Return a mask selecting one representative per group, and marks for the other members.

    ``group_ids`` must be dense. ``spans`` holds the members' chunk ids, positions and lengths, and
    each mark is prefixed with its chunk id. Ties on ``sort_keys`` are broken by a hash of the
    location, which spreads the representatives of a hot text across its chunks and keeps the ranking
    deterministic across task retries.
    """
    chunk_ids, positions, _ = spans
    is_first = ~duplicate_mask(group_ids, *sort_keys)
    tied = np.flatnonzero(is_first & (np.bincount(group_ids[is_first])[group_ids] > 1))
    tiebreakers = mix64(mix64(chunk_ids[tied]).view(INT) + positions[tied]).view(INT)
    loses_tiebreak = duplicate_mask(
        group_ids[tied], tiebreakers, chunk_ids[tied], positions[tied]
    )
    duplicates = tied[loses_tiebreak]
    representatives = tied[~loses_tiebreak]
    rep_indices = lookup_values(
        group_ids[duplicates], group_ids[representatives], representatives, default=0
    )

    is_duplicate = np.zeros(len(group_ids), FLAG)
    rep_locations = np.zeros((2, len(group_ids)), INT)
    is_duplicate[duplicates], rep_locations[:, duplicates] = True, (
        chunk_ids[rep_indices],
        positions[rep_indices],
    )
    is_representative = is_first & ~is_duplicate
    return is_representative, select(
        (*spans, is_duplicate, *rep_locations), ~is_representative
    )


def propagate_to_duplicates(marks: Blocks, window_size: int) -> Blocks:
    """Extend the stored ``marks`` by copying each representative's removals to its tied duplicates.

    Iterates until no new marks are produced, since a representative may itself be a duplicate.
    """

    def route_to_representatives(
        chunk_id: int, mark_reader: GroupReader
    ) -> Iterator[Columns]:
        for (
            positions,
            lengths,
            is_duplicate,
            rep_chunk_ids,
            rep_starts,
        ) in mark_reader.batches():
            chunk_ids = np.full(len(positions), chunk_id)
            yield select(
                (rep_chunk_ids, chunk_ids, positions, lengths, rep_starts), is_duplicate
            )

    def propagate_marks(
        _: int, mark_reader: GroupReader, duplicate_reader: GroupReader
    ) -> Iterator[Columns]:
        removed_starts, removed_lengths = get_removed_spans(mark_reader)
        starts, ends = merge_spans(
            removed_starts, removed_starts + removed_lengths - window_size + 1
        )
        for chunk_ids, positions, lengths, rep_starts in duplicate_reader.batches():
            rep_ends = rep_starts + lengths - window_size + 1
            first_overlap = np.searchsorted(ends, rep_starts, "right")
            overlap_counts = np.searchsorted(starts, rep_ends) - first_overlap
            dup_idx = segment_ids(overlap_counts)
            span_idx = concat_ranges(first_overlap, overlap_counts)
            low = np.maximum(starts[span_idx], rep_starts[dup_idx])
            high = np.minimum(ends[span_idx], rep_ends[dup_idx])
            target_positions = positions[dup_idx] + low - rep_starts[dup_idx]
            yield chunk_ids[dup_idx], *make_removal_marks(
                target_positions, high - low + window_size - 1
            )

    duplicates = shuffle_groups(
        route_to_representatives, marks, layout=_DUPLICATE_LAYOUT, groups=marks.groups
    ).stored()
    new_marks, pending_size = marks, duplicates.size()
    while pending_size:
        new_marks = shuffle_groups(
            propagate_marks,
            new_marks,
            duplicates,
            layout=MARK_LAYOUT,
            groups=marks.groups,
        ).stored()
        marks = marks | new_marks
        pending_size = new_marks.size()
    return marks
