"""Exact substring deduplication over a corpus, using one suffix array per shard.

Texts are split into overlapping segments, one per run of windows that share an anchor, and the
segments are partitioned by anchor. All occurrences of a window therefore land in the same shard.
There they are adjacent in the suffix array, with a longest common prefix (LCP) of a full window,
and all but the earliest are marked. ``induced_sorting`` builds the arrays in bounded memory.

Two kinds of skew could overload a shard. Duplicate segments are deduplicated up front, keeping the
earliest, so a shard holds each segment once. Segments of a hot anchor, one that still has too many,
are split into single windows, which distribute evenly and are deduplicated in the same way.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yieldlab.llm.arrays import (
    GOLDEN_RATIO,
    from_bytes_and_offsets,
    lengths_to_offsets,
    crc32_checksums,
    merge_spans,
    mix64,
    segment_ids_at,
    to_bytes_and_offsets,
    slices_by_weight,
)
from yieldlab.llm.blocks import (
    FLAG,
    HASH,
    INT,
    TEXT,
    Blocks,
    Columns,
    GroupReader,
    SizingSettings,
    concatenate,
    chunk_documents,
    map_to_dataframe,
    map_groups,
    empty_columns,
    select,
    shuffle_groups,
)
from yieldlab.llm.census import ApproxKeyCounter, count_duplicate_keys
from yieldlab.llm.induced_sorting import sorted_suffixes
from yieldlab.llm.marks import (
    MARK_LAYOUT,
    select_representatives,
    propagate_to_duplicates,
    make_removal_marks,
    get_removed_spans,
)
from yieldlab.llm.repeats import SPANS_TYPE, Removal, find_anchor_runs, duplicate_mask
from yieldlab.llm.spill import BucketQueue, PagedArray, Spill
from yieldlab.llm.stores import resolve_uri, workspace
from yieldlab.sources.scratch import new_scratch_path

_HASHED_BYTES = 8


class _Segments(NamedTuple):
    """Text segments, each with its offset in a document and position in that document's chunk."""

    labels: np.ndarray
    repeats_anchor: np.ndarray
    docs: np.ndarray
    offsets: np.ndarray
    chunks: np.ndarray
    positions: np.ndarray
    texts: pa.Array


_SEGMENT_LAYOUT = HASH, FLAG, INT, INT, INT, INT, TEXT
# Chunk id and mark columns for the duplicates, followed by the columns of the distinct segments.
_DEDUPED_LAYOUT = INT, *MARK_LAYOUT, *_SEGMENT_LAYOUT
_OUTPUT_SCHEMA = {
    "doc_id": pa.int64(),
    "kept": pa.binary(),
    "n_bytes": pa.int64(),
    "n_removed": pa.int64(),
    "removed": SPANS_TYPE,
}


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 100,
    memory_bytes: int = 96 * 2**20,
    segments_per_anchor: int = 4096,
    sizing: SizingSettings = SizingSettings(),
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that also occurs earlier.

    Earlier means in a smaller ``doc_id``, or at a smaller offset in the same one. Substrings are
    matched byte for byte against the original input, may overlap and never cross documents. Returns
    one row per document: ``doc_id``, the ``kept`` bytes, which may split a character, ``n_bytes``,
    ``n_removed`` and the ``removed`` spans. The last three parameters never affect the result.

    Null or empty text has no bytes; long text is not truncated. Duplicate rows tie and get the same
    result, and null ids sort last. Other columns are ignored, and empty input produces empty
    output.
    """
    if window < _HASHED_BYTES:
        raise ValueError(f"A window has at least {_HASHED_BYTES} bytes")
    chunks = chunk_documents(docs, sizing)
    anchor_size = max(window // 3, _HASHED_BYTES)
    with workspace(docs.sparkSession) as output_store:
        dedup_stages = _deduplicate_segments(
            chunks, _documents_to_segments, window, anchor_size
        )
        candidates = _filter_shared_anchors(
            dedup_stages[-1], window, segments_per_anchor
        )
        hot_segments = map_groups(
            _filter_hot_anchors, candidates, layout=_SEGMENT_LAYOUT
        ).stored()
        if hot_segments.size():
            dedup_stages += _deduplicate_segments(
                hot_segments, lambda _, columns: _Segments(*columns), window, window
            )
        marks = _search_shards(candidates, window, memory_bytes, chunks.groups)
        for stage in dedup_stages:
            marks |= shuffle_groups(
                _get_duplicate_marks, stage, layout=MARK_LAYOUT, groups=chunks.groups
            )
        marks = marks.stored(output_store)

    def remove_marked_spans(
        _: int, chunk: GroupReader, marks_reader: GroupReader
    ) -> Iterator[Columns]:
        doc_ids, is_null_id, texts = chunk.all()
        data, bounds = to_bytes_and_offsets(texts)
        removal = Removal.of(*get_removed_spans(marks_reader), bounds)
        kept_bytes = from_bytes_and_offsets(
            data[removal.is_kept], bounds - lengths_to_offsets(removal.lengths)
        )
        yield pa.array(doc_ids, mask=is_null_id), kept_bytes, np.diff(
            bounds
        ), removal.lengths, removal.spans

    return map_to_dataframe(
        remove_marked_spans,
        chunks,
        propagate_to_duplicates(marks, window),
        schema=_OUTPUT_SCHEMA,
    )


def _deduplicate_segments(
    blocks: Blocks,
    to_segments: Callable[[int, Columns], _Segments],
    window: int,
    anchor_size: int,
) -> list[Blocks]:
    """Deduplicate segments with a repeated anchor, first within each chunk, then across chunks."""
    counter = ApproxKeyCounter(
        2 * blocks.size() // (window - anchor_size + 2), ceiling=2
    )
    anchor_counts = count_duplicate_keys(
        counter,
        blocks,
        lambda columns: _find_text_anchor_runs(columns[-1], window, anchor_size)[2],
    )

    def deduplicate_locally(
        group_id: int, inbox: GroupReader, counts_reader: GroupReader
    ) -> Iterator[Columns]:
        source = to_segments(group_id, inbox.all())
        runs = _find_text_anchor_runs(source.texts, window, anchor_size)
        runs = select(runs, counter.counts(runs[2], counts_reader) > 1)
        return _deduplicate_batches(
            _extract_segments(source, runs, window, anchor_size, inbox.batch_bytes // 4)
        )

    locally_deduped = map_groups(
        deduplicate_locally, blocks, anchor_counts, layout=_DEDUPED_LAYOUT
    ).stored()
    num_groups = blocks.sizing.groups_for(locally_deduped.size())

    def partition_by_text(_: int, inbox: GroupReader) -> Iterator[Columns]:
        segments = _get_deduped_segments(inbox.all())
        yield crc32_checksums(segments.texts) % num_groups, *segments

    by_text = shuffle_groups(
        partition_by_text, locally_deduped, layout=_SEGMENT_LAYOUT, groups=num_groups
    )
    return [
        locally_deduped,
        map_groups(
            lambda _, inbox: _deduplicate_batches(inbox.batches()),
            by_text,
            layout=_DEDUPED_LAYOUT,
        ).stored(),
    ]


def _filter_shared_anchors(
    deduped: Blocks, window: int, segments_per_anchor: int
) -> Blocks:
    """Keep the distinct segments whose anchor still repeats, and prepend a hot-anchor flag."""
    counter = ApproxKeyCounter(deduped.size() // window, segments_per_anchor + 1)

    def get_anchor_hashes(columns: Columns) -> np.ndarray:
        segments = _get_deduped_segments(columns)
        return segments.labels.repeat(1 + segments.repeats_anchor)

    def filter_segments(
        _: int, inbox: GroupReader, counts_reader: GroupReader
    ) -> Iterator[Columns]:
        segments = _get_deduped_segments(inbox.all())
        counts = counter.counts(segments.labels, counts_reader)
        yield select((counts > segments_per_anchor, *segments), counts > 1)

    anchor_counts = count_duplicate_keys(counter, deduped, get_anchor_hashes)
    return map_groups(
        filter_segments, deduped, anchor_counts, layout=(FLAG, *_SEGMENT_LAYOUT)
    ).stored()


def _search_shards(
    candidates: Blocks, window: int, memory_bytes: int, num_chunks: int
) -> Blocks:
    spark = candidates.rows.sparkSession
    spill_uri = resolve_uri(spark, new_scratch_path(spark, "spill"))
    # Sorting needs tens of bytes per input byte, so shards are smaller than other groups.
    num_shards = candidates.sizing.groups_for(6 * candidates.size())

    def partition_by_anchor(_: int, inbox: GroupReader) -> Iterator[Columns]:
        is_hot, anchor_hashes, *rest = inbox.all()
        yield select((anchor_hashes % num_shards, anchor_hashes, *rest), ~is_hot)

    def mark_duplicates(_: int, inbox: GroupReader) -> Iterator[Columns]:
        with Spill(spill_uri, memory_bytes) as spill:
            yield from _Shard(inbox.batches(), spill).later_windows(window)

    shards = shuffle_groups(
        partition_by_anchor, candidates, layout=_SEGMENT_LAYOUT, groups=num_shards
    )
    return shuffle_groups(
        mark_duplicates, shards, layout=MARK_LAYOUT, groups=num_chunks
    )


def _find_text_anchor_runs(texts: pa.Array, window: int, anchor_size: int) -> Columns:
    data, bounds = to_bytes_and_offsets(texts)

    def hash_anchors(start: int, stop: int) -> np.ndarray:
        block_hashes = mix64(
            np.ndarray(stop - start - _HASHED_BYTES + 1, "<u8", data, start, (1,))
        )
        hashes = block_hashes[anchor_size - _HASHED_BYTES :].copy()
        for offset in range(0, anchor_size - _HASHED_BYTES, _HASHED_BYTES):
            hashes *= GOLDEN_RATIO
            hashes += block_hashes[offset : offset + len(hashes)]
        return hashes

    return find_anchor_runs(hash_anchors, bounds, window, anchor_size)


def _extract_segments(
    source: _Segments, runs: Columns, window: int, anchor_size: int, batch_bytes: int
) -> Iterator[_Segments]:
    """Yield the text segments covered by the runs, in batches of ``batch_bytes`` bytes.

    Periodic text produces many tiny runs, which are merged up to the maximum length of one run.
    """
    (data, bounds), (starts, counts, anchor_hashes) = (
        to_bytes_and_offsets(source.texts),
        runs,
    )
    ends = starts + counts
    max_run_length = window - anchor_size + 1
    is_continuation = (starts == np.roll(ends, 1)) & (
        anchor_hashes == np.roll(anchor_hashes, 1)
    )
    is_continuation &= starts // max_run_length == np.roll(starts, 1) // max_run_length
    first = np.flatnonzero(~is_continuation)
    last = np.flatnonzero(np.roll(~is_continuation, -1))
    starts = starts[first]
    stops = ends[last] + window - 1
    text = data.tobytes()
    source_indices = segment_ids_at(bounds, starts)
    relative_offsets = starts - bounds[source_indices]
    metadata = (
        anchor_hashes[first],
        last > first,
        source.docs[source_indices],
        source.offsets[source_indices] + relative_offsets,
        source.chunks[source_indices],
        source.positions[source_indices] + relative_offsets,
    )
    for batch_slice in slices_by_weight(stops - starts, batch_bytes):
        spans = map(slice, starts[batch_slice].tolist(), stops[batch_slice].tolist())
        texts = pa.array(list(map(text.__getitem__, spans)), pa.large_binary())
        yield _Segments(*(column[batch_slice] for column in metadata), texts)


class _Shard:
    """Concatenated segments, with lookup tables that map shard positions back to the corpus."""

    def __init__(self, batches: Iterable[Columns], spill: Spill):
        self.spill = spill
        self.texts = []
        tables = []
        num_bytes = 0
        num_segments = 0
        for segments in map(_Segments._make, batches):
            data, bounds = to_bytes_and_offsets(segments.texts)
            starts = num_bytes + bounds[:-1]
            segment_ids = num_segments + np.arange(len(segments.texts))
            table = [
                segment_ids,
                np.diff(bounds),
                num_bytes + bounds[1:],
                segments.docs,
                segments.chunks,
            ]
            table = np.stack(
                [*table, segments.offsets - starts, segments.positions - starts]
            )
            for batch_slice in slices_by_weight(table[1], spill.batch_length):
                tables.append(spill.put(table[:, batch_slice]))
                self.texts.append(
                    spill.put(
                        data[bounds[batch_slice.start] : bounds[batch_slice.stop]]
                    )
                )
            num_bytes = num_bytes + len(data)
            num_segments = num_segments + len(segment_ids)
        segment_ids = (np.repeat(*spill.get(table)[:2]) for table in tables)
        self.segment_at = PagedArray(
            spill, np.int32 if num_segments < 2**31 else np.int64, segment_ids
        )
        self.ends, self.docs, self.chunks, self.to_offset, self.to_position = (
            PagedArray(spill, np.int64, (spill.get(table)[row] for table in tables))
            for row in range(2, 7)
        )

    def later_windows(self, window: int) -> Iterator[Columns]:
        """Yield the chunk id and removal mark for each run of windows that also occur earlier."""
        length = self.segment_at.length
        bucket_bounds = np.append(
            np.arange(0, length, 16 * self.spill.batch_length), length
        )
        duplicate_starts = BucketQueue(self.spill, bucket_bounds)
        for starts in self._later_starts(window):
            duplicate_starts.push(starts[None])
        for bucket in range(len(bucket_bounds) - 1):
            if batches := list(duplicate_starts.drain(bucket)):
                (starts,) = np.concatenate(batches, axis=1)
                starts, ends = merge_spans(starts, starts + 1)
                segment_ids = self.segment_at.take(starts)
                positions = self.to_position.take(segment_ids) + starts
                yield self.chunks.take(segment_ids), *make_removal_marks(
                    positions, ends - starts + window - 1
                )

    def _later_starts(self, window: int) -> Iterator[np.ndarray]:
        """Scan the LCP intervals of equal windows and yield the start positions of duplicates.

        If an interval continues into the next batch, its earliest occurrences are carried over.
        """
        carryover = np.empty(0, np.int64)
        for starts, lcp in sorted_suffixes(
            map(self.spill.pop, self.texts), self.spill, window
        ):
            is_continuation = np.concatenate(
                [np.ones(len(carryover), bool), lcp == window, [True]]
            )
            interval_ids = np.cumsum(~is_continuation)
            members = np.concatenate([carryover, starts]), interval_ids[:-1]
            starts, match_ids = select(
                members, is_continuation[:-1] | is_continuation[1:]
            )
            segment_ids = self.segment_at.take(starts)
            is_within_segment = starts + window <= self.ends.take(segment_ids)
            starts, match_ids, segment_ids = select(
                (starts, match_ids, segment_ids), is_within_segment
            )
            sort_keys = (
                self.docs.take(segment_ids),
                self.to_offset.take(segment_ids) + starts,
            )
            is_duplicate = duplicate_mask(match_ids, *sort_keys)
            yield starts[is_duplicate]
            carryover = starts[~is_duplicate & (match_ids == interval_ids[-1])]


def _documents_to_segments(chunk: int, columns: Columns) -> _Segments:
    doc_ids, _, texts = columns
    zeros = np.zeros_like(doc_ids)
    return _Segments(
        zeros,
        zeros,
        doc_ids,
        zeros,
        zeros + chunk,
        to_bytes_and_offsets(texts)[1][:-1],
        texts,
    )


def _deduplicate_batches(batches: Iterable[Columns]) -> Iterator[Columns]:
    """Yield the duplicate marks for each batch, then one earliest occurrence of each segment."""
    representatives = empty_columns(_SEGMENT_LAYOUT)
    for batch in batches:
        segments = _Segments(*concatenate(representatives, batch))
        text_ids = segments.texts.dictionary_encode().indices.to_numpy()
        locations = (
            segments.chunks,
            segments.positions,
            np.diff(to_bytes_and_offsets(segments.texts)[1]),
        )
        representative_rows, marks = select_representatives(
            text_ids, locations, segments.docs, segments.offsets
        )
        yield *marks, *empty_columns(_SEGMENT_LAYOUT)
        representatives = select(segments, representative_rows)
    yield *empty_columns((INT, *MARK_LAYOUT)), *representatives


def _get_deduped_segments(columns: Columns) -> _Segments:
    return _Segments(*columns[-len(_SEGMENT_LAYOUT) :])


def _filter_hot_anchors(_: int, inbox: GroupReader) -> Iterator[Columns]:
    is_hot, *segments = inbox.all()
    yield select(segments, is_hot)


def _get_duplicate_marks(_: int, inbox: GroupReader) -> Iterator[Columns]:
    return (columns[: -len(_SEGMENT_LAYOUT)] for columns in inbox.batches())
