"""Remove passages that occur in an earlier document, using prefix-partitioned suffix trees.

The suffix tree of a full corpus does not fit on one machine, but its subtrees are independent
(Mansour et al., 2011). Suffixes are partitioned into groups by their first word. If a group would
not fit in memory, its prefixes are extended by one word and it is repartitioned. A task then builds
each group's subtrees top-down.

An internal node at depth ``window`` represents a repeated passage, and all leaves below it are
marked as duplicates except those from the earliest document. Deeper levels cannot change the
result, so the trees are truncated at that depth: a longer repeat marks consecutive leaves, which
are merged into its maximal span.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yieldlab.llm.arrays import (
    from_bytes_and_offsets,
    lengths_to_offsets,
    first_occurrence_indices,
    merge_spans,
    mix64,
    segment_ids_at,
    concat_ranges,
    to_bytes_and_offsets,
    stable_argsort,
    window_hashes,
)
from yieldlab.llm.blocks import (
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
from yieldlab.llm.marks import (
    MARK_LAYOUT,
    select_representatives,
    propagate_to_duplicates,
    get_removed_spans,
)
from yieldlab.llm.repeats import SPANS_TYPE, Removal, find_anchor_runs
from yieldlab.llm.stores import workspace
from yieldlab.llm.words import SPACE, Words

# If a prefix length has more oversized groups than this, extend all prefixes of that length instead.
_MAX_LISTED_GROUPS = 100_000
_BYTES_PER_WORD = 7
# Each leaf carries a full window of text, so process groups in passes and free disk space in between.
_NUM_PASSES = 3

# Per chunk: vocabulary and word ids; leaf starts, document ids and positions; local duplicate marks.
_CHUNK_TREE_LAYOUT = TEXT, INT, INT, INT, INT, *MARK_LAYOUT
# Per leaf: window text, document id, position and chunk id.
_LEAF_LAYOUT = TEXT, INT, INT, INT
_OUTPUT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.binary(),
    "n_words": pa.int64(),
    "n_removed": pa.int64(),
    "removed": SPANS_TYPE,
}


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, sizing: SizingSettings = SizingSettings()
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per document: ``doc_id``, ``text`` (the remaining words joined by single spaces),
    ``n_words``, ``n_removed`` and the ``removed`` word spans. Sequences are compared word by word
    against the original input. Repeats within a single document are kept.

    Null or empty text has zero words, and long text is not truncated. Rows with the same id, such
    as duplicate rows, are not deduplicated against each other, and null ids sort last. Other
    columns are ignored, and empty input produces empty output.
    """
    chunks = chunk_documents(docs, sizing)
    with workspace(docs.sparkSession) as result_store:
        trees = _build_chunk_trees(chunks, window).stored()
        partitioner = plan_prefix_partitions(trees, window)
        mark_parts = [
            map_groups(
                lambda _, tree_reader: [tree_reader.all()[-len(MARK_LAYOUT) :]],
                trees,
                layout=MARK_LAYOUT,
            )
        ]
        mark_parts += [
            _mark_duplicate_leaves(trees, partitioner, window, pass_index)
            for pass_index in range(_NUM_PASSES)
        ]
        marks = reduce(or_, (part.stored(result_store) for part in mark_parts))
    marks = propagate_to_duplicates(marks, window)

    def remove_marked_spans(
        _: int, chunk_reader: GroupReader, mark_reader: GroupReader
    ) -> Iterator[Columns]:
        doc_ids, is_null_id, texts = chunk_reader.all()
        words = Words.split(texts)
        removal = Removal.of(*get_removed_spans(mark_reader), words.bounds)
        kept_offsets = lengths_to_offsets(words.counts - removal.lengths)
        kept_words = pa.LargeListArray.from_arrays(
            kept_offsets, words.spelled(removal.is_kept)
        )
        text = pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary()))
        yield pa.array(
            doc_ids, mask=is_null_id
        ), text, words.counts, removal.lengths, removal.spans

    return map_to_dataframe(
        remove_marked_spans, chunks, marks, schema=_OUTPUT_SCHEMA
    ).withColumn("text", col("text").cast("string"))


@dataclass(frozen=True)
class PrefixPartitioner:
    """Hash-partitions suffixes by prefix into ``groups`` groups per prefix length.

    ``overfull`` lists, for each length, the oversized groups whose prefixes are extended by one
    word. None means all groups of that length.
    """

    groups: int
    overfull: tuple[list[int] | None, ...] = ()

    def group_of(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the group id of each suffix. Successive prefix lengths use consecutive id ranges."""
        group_ids = np.empty(len(starts), np.int64)
        pending = np.arange(len(starts))
        hashes = np.zeros(len(starts), np.uint64)
        for length, oversized_ids in enumerate([*self.overfull, []]):
            hashes = mix64(hashes + word_hashes[starts[pending] + length])
            group_ids[pending] = length * self.groups + hashes % self.groups
            if oversized_ids is not None:
                pending, hashes = select(
                    (pending, hashes), np.isin(group_ids[pending], oversized_ids)
                )
        return group_ids


def plan_prefix_partitions(trees: Blocks, window: int) -> PrefixPartitioner:
    """Count leaves per group and extend prefixes until all groups fit or prefixes span the full window."""
    max_leaves = (
        2
        * trees.sizing.group_bytes
        // (_BYTES_PER_WORD * window + 8 * len(_LEAF_LAYOUT))
        + 1
    )
    # A leaf takes 32 bytes in a chunk's tree. Groups are one-third full on average.
    partitioner = PrefixPartitioner(groups=3 * trees.size() // 32 // max_leaves + 1)
    for length in range(1, window):
        is_current_length = col("group") >= (length - 1) * partitioner.groups
        sizes_df = _group_sizes(trees, partitioner).filter(is_current_length)
        oversized_rows = sizes_df.filter(col("leaves") > max_leaves).take(
            _MAX_LISTED_GROUPS + 1
        )
        if not oversized_rows:
            break
        oversized_ids = (
            [row.group for row in oversized_rows]
            if len(oversized_rows) <= _MAX_LISTED_GROUPS
            else None
        )
        partitioner = replace(
            partitioner, overfull=(*partitioner.overfull, oversized_ids)
        )
    return partitioner


def find_nodes_at_depth(
    words: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Build a tree of the given suffixes level by level and return each one's ancestor at ``depth``.

    A node's id is the index of its first leaf. Leaves with the same next word as that leaf stay on
    its edge. The others branch into one new child per distinct word.
    """
    nodes = np.zeros(len(starts), np.int64)
    vocab_size = words.max(initial=0) + 1
    for level in range(depth):
        next_words = words[starts + level]
        branching = np.flatnonzero(next_words != next_words[nodes])
        edges = nodes[branching] * vocab_size + next_words[branching]
        nodes[branching] = branching[first_occurrence_indices(edges)]
    return nodes


def _build_chunk_trees(chunks: Blocks, window: int) -> Blocks:
    """Deduplicate within each chunk so that a frequent passage is shuffled only once per chunk."""
    anchor_size = (window + 1) // 2
    counter = ApproxKeyCounter(
        chunks.size() // _BYTES_PER_WORD * 2 // (window - anchor_size + 2), ceiling=2
    )

    def get_anchor_runs(words: Words) -> Columns:
        hashes = words.hashes()

        def hash_anchors(start: int, stop: int) -> np.ndarray:
            return window_hashes(hashes[start:stop], anchor_size)

        return find_anchor_runs(hash_anchors, words.bounds, window, anchor_size)

    def build_tree(
        chunk_id: int, chunk_reader: GroupReader, count_reader: GroupReader
    ) -> Iterator[Columns]:
        doc_ids, _, texts = chunk_reader.all()
        words = Words.split(texts)
        *runs, anchor_keys = get_anchor_runs(words)
        run_starts, run_lengths = select(
            runs, counter.counts(anchor_keys, count_reader) > 1
        )
        positions = concat_ranges(run_starts, run_lengths)
        leaf_doc_ids = doc_ids[segment_ids_at(words.bounds, run_starts)].repeat(
            run_lengths
        )
        span_starts, span_ends = merge_spans(
            run_starts, run_starts + run_lengths + window - 1
        )
        covered_positions = concat_ranges(span_starts, span_ends - span_starts)
        word_ids, vocabulary = words.numbered(covered_positions)
        starts = concat_ranges(
            np.searchsorted(covered_positions, run_starts), run_lengths
        )
        locations = (
            np.full(len(leaf_doc_ids), chunk_id),
            positions,
            np.full(len(leaf_doc_ids), window),
        )
        representatives, (_, *marks) = select_representatives(
            find_nodes_at_depth(word_ids, starts, window), locations, leaf_doc_ids
        )
        yield vocabulary, word_ids, *select(
            (starts, leaf_doc_ids, positions), representatives
        ), *marks

    anchor_counts = count_duplicate_keys(
        counter, chunks, lambda columns: get_anchor_runs(Words.split(columns[-1]))[2]
    )
    return map_groups(build_tree, chunks, anchor_counts, layout=_CHUNK_TREE_LAYOUT)


def _group_sizes(trees: Blocks, partitioner: PrefixPartitioner) -> DataFrame:
    def count_leaves(_: int, tree_reader: GroupReader) -> Iterator[Columns]:
        vocabulary, word_ids, starts, *_ = tree_reader.all()
        group_ids = partitioner.group_of(
            Words.split(vocabulary).hashes()[word_ids], starts
        )
        yield np.unique(group_ids, return_counts=True)

    counts_df = map_to_dataframe(
        count_leaves, trees, schema={"group": pa.int64(), "leaves": pa.int64()}
    )
    return counts_df.groupBy("group").agg(F.sum("leaves").alias("leaves"))


def _mark_duplicate_leaves(
    trees: Blocks, partitioner: PrefixPartitioner, window: int, pass_index: int
) -> Blocks:
    """Return, per chunk, the positions of this pass's leaves that also occur in an earlier document."""
    batch_size = trees.sizing.group_bytes // (8 * window) + 1

    def partition_leaves(chunk_id: int, tree_reader: GroupReader) -> Iterator[Columns]:
        vocabulary, word_ids, starts, doc_ids, positions, *_ = tree_reader.all()
        group_ids = partitioner.group_of(
            Words.split(vocabulary).hashes()[word_ids], starts
        )
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        delimited_vocab = pc.binary_join_element_wise(vocabulary, empty, space)
        order = stable_argsort(group_ids)
        order = order[group_ids[order] % _NUM_PASSES == pass_index]
        for leaf_indices in np.split(order, range(batch_size, len(order), batch_size)):
            tokens = delimited_vocab.take(
                word_ids[starts[leaf_indices, None] + np.arange(window)].ravel()
            )
            data, offsets = to_bytes_and_offsets(tokens)
            suffixes = from_bytes_and_offsets(data, offsets[::window])
            chunk_ids = np.full(len(leaf_indices), chunk_id)
            yield group_ids[leaf_indices], suffixes, doc_ids[leaf_indices], positions[
                leaf_indices
            ], chunk_ids

    def mark_duplicates(_: int, leaf_reader: GroupReader) -> Iterator[Columns]:
        # Only identical suffixes make a group exceed one batch, so one representative of each is enough.
        earliest_leaves = empty_columns(_LEAF_LAYOUT)
        for batch in leaf_reader.batches():
            suffixes, doc_ids, positions, chunk_ids = leaves = concatenate(
                earliest_leaves, batch
            )
            data, _ = to_bytes_and_offsets(suffixes)
            tokens = from_bytes_and_offsets(
                data, np.append(0, np.flatnonzero(data == SPACE) + 1)
            )
            word_ids = tokens.dictionary_encode().indices.to_numpy()
            nodes = find_nodes_at_depth(
                word_ids, window * np.arange(len(doc_ids)), window
            )
            representatives, marks = select_representatives(
                nodes, (chunk_ids, positions, np.full(len(doc_ids), window)), doc_ids
            )
            yield marks
            earliest_leaves = select(leaves, representatives)

    num_groups = partitioner.groups * (len(partitioner.overfull) + 1) // _NUM_PASSES + 1
    subtrees = shuffle_groups(
        partition_leaves, trees, layout=_LEAF_LAYOUT, groups=num_groups
    )
    return shuffle_groups(
        mark_duplicates, subtrees, layout=MARK_LAYOUT, groups=trees.groups
    )
