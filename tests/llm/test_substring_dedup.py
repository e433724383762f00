"""Check word- and byte-level substring deduplication against a brute-force reference."""

import itertools
import os
import random

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    TINY_SIZING,
    make_documents_df,
    make_edge_case_corpus,
    generate_text,
    split_words,
)
from yieldlab.llm import suffix_tree_dedup
from yieldlab.llm.blocks import SizingSettings
from yieldlab.llm.induced_sorting import sorted_suffixes
from yieldlab.llm.marks import select_representatives
from yieldlab.llm.spill import BucketQueue, Spill
from yieldlab.llm.suffix_array_dedup import remove_repeated_bytes
from yieldlab.llm.suffix_tree_dedup import (
    PrefixPartitioner,
    find_nodes_at_depth,
    remove_repeated_passages,
)


def brute_force_dedup(rows, window, within_documents):
    """Yield (doc_id, symbols, kept symbols, removed spans) for each (doc_id, symbols) row."""

    def iter_windows(doc_id, symbols):
        for start in range(len(symbols) - window + 1):
            rank = doc_id is None, doc_id or 0, start if within_documents else 0
            yield start, symbols[start : start + window], rank

    min_ranks = {}
    for row in rows:
        for _, ngram, rank in iter_windows(*row):
            min_ranks[ngram] = min(rank, min_ranks.get(ngram, rank))
    for doc_id, symbols in rows:
        removal_mask = [False] * len(symbols)
        for start, ngram, rank in iter_windows(doc_id, symbols):
            if min_ranks[ngram] < rank:
                removal_mask[start : start + window] = [True] * window
        mask_pairs = enumerate(itertools.pairwise([False, *removal_mask, False]))
        boundaries = [
            offset for offset, (before, after) in mask_pairs if before != after
        ]
        kept_symbols = [
            symbol for symbol, removed in zip(symbols, removal_mask) if not removed
        ]
        yield doc_id, symbols, kept_symbols, list(
            zip(boundaries[::2], boundaries[1::2])
        )


def collect_with_span_tuples(df):
    return [(*row[:-1], [tuple(span) for span in row.removed]) for row in df.collect()]


@pytest.mark.parametrize(
    "window, sizing, listed_groups",
    [(13, SizingSettings(), 100), (13, TINY_SIZING, 100), (3, TINY_SIZING, 0)],
)
def test_passage_dedup_matches_brute_force(
    spark, monkeypatch, window, sizing, listed_groups
):
    monkeypatch.setattr(suffix_tree_dedup, "_MAX_LISTED_GROUPS", listed_groups)
    rows = [
        (doc_id, tuple(split_words(text))) for doc_id, text in make_edge_case_corpus()
    ]
    expected = [
        (doc_id, " ".join(kept_words), len(words), len(words) - len(kept_words), spans)
        for doc_id, words, kept_words, spans in brute_force_dedup(rows, window, False)
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, make_edge_case_corpus()), window, sizing
    )
    assert_rows_equal(collect_with_span_tuples(result), expected)


@pytest.mark.parametrize(
    "window, limits",
    [
        (100, {}),
        (100, {"sizing": TINY_SIZING, "segments_per_anchor": 5}),
        (24, {"memory_bytes": 200_000}),
    ],
)
def test_byte_dedup_matches_brute_force(spark, window, limits):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in make_edge_case_corpus()]
    expected = [
        (doc_id, bytes(kept_bytes), len(data), len(data) - len(kept_bytes), spans)
        for doc_id, data, kept_bytes, spans in brute_force_dedup(rows, window, True)
    ]
    result = remove_repeated_bytes(
        make_documents_df(spark, make_edge_case_corpus()), window, **limits
    )
    assert_rows_equal(collect_with_span_tuples(result), expected)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_corpus_without_text(spark, remove, rows):
    result = remove(make_documents_df(spark, rows)).select("doc_id", "n_removed")
    assert_rows_equal(result.collect(), [(doc_id, 0) for doc_id, _ in rows])


def make_corpus_with_ties():
    """Build duplicate and null-ID rows spanning many chunks, all overlapping an earlier document."""
    repeated = generate_text(7, 60)
    header = generate_text(8, 50)
    return [
        *[(9, repeated)] * 150,
        *((None, f"{header} {generate_text(100 + seed, 20)}") for seed in range(100)),
        (3, f"{repeated[40:190]} | {header[30:170]}"),
        (12, repeated),
    ]


@pytest.mark.parametrize(
    "remove, window, symbols_of",
    [
        (remove_repeated_passages, 13, lambda text: tuple(split_words(text))),
        (remove_repeated_bytes, 100, str.encode),
    ],
)
def test_removes_same_spans_from_tied_rows(spark, remove, window, symbols_of):
    rows = [(doc_id, symbols_of(text)) for doc_id, text in make_corpus_with_ties()]
    reference = brute_force_dedup(rows, window, remove is remove_repeated_bytes)
    expected = [(doc_id, spans) for doc_id, _, _, spans in reference]
    assert all(spans for doc_id, spans in expected if doc_id != 3)
    result = remove(
        make_documents_df(spark, make_corpus_with_ties()),
        window,
        sizing=SizingSettings(2000, 1500),
    )
    assert_rows_equal(
        collect_with_span_tuples(result.select("doc_id", "removed")), expected
    )


def test_selects_one_representative_per_group_regardless_of_ties_and_order():
    def get_representatives(members):
        positions = members // 10, members % 10, np.ones(len(members), np.int64)
        selected, (_, _, _, is_tied, *targets) = select_representatives(
            members % 2, positions, members // 900
        )
        representatives = {divmod(member, 10) for member in members[selected].tolist()}
        assert is_tied.sum() == 898 and (~is_tied).sum() == 100
        assert (
            set(zip(*(column[is_tied].tolist() for column in targets)))
            == representatives
        )
        return representatives

    representatives = get_representatives(np.arange(1000))
    assert len(representatives) == 2
    assert (
        get_representatives(np.random.default_rng(0).permutation(1000))
        == representatives
    )


def collect_sorted_suffixes(data, spill, max_lcp):
    batches = sorted_suffixes([np.frombuffer(data, np.uint8)], spill, max_lcp)
    return [
        pair for starts, lcps in batches for pair in zip(starts.tolist(), lcps.tolist())
    ]


def brute_force_suffixes(data, max_lcp):
    suffix_array = sorted(range(len(data)), key=lambda start: data[start:])
    return [
        (
            start,
            len(
                os.path.commonprefix(
                    [data[prev_start:][:max_lcp], data[start:][:max_lcp]]
                )
            ),
        )
        for prev_start, start in zip([len(data), *suffix_array], suffix_array)
    ]


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\x00\x01\xff", bytes(range(256))], ids=len
)
@pytest.mark.parametrize("budget", [4000, 2**26])
def test_induced_sorting_matches_brute_force(tmp_path, alphabet, budget):
    rng = random.Random(0)
    for length, max_lcp in [(0, 5), (1, 1), (2, 5), (40, 2), (40, 1000), (200, 30)]:
        text = bytes(rng.choices(alphabet, k=length))
        for data in (text, text[:9] * 7 + text + text[:70]):
            with Spill(tmp_path.as_uri(), budget) as spill:
                assert collect_sorted_suffixes(
                    data, spill, max_lcp
                ) == brute_force_suffixes(data, max_lcp)


def test_shard_over_memory_budget_spills_to_disk_and_cleans_up(tmp_path):
    data = (
        generate_text(1, 500) + generate_text(2, 200) + generate_text(1, 500)
    ).encode()
    budget = 4000
    with Spill(tmp_path.as_uri(), budget) as spill:
        spill.batch_length = 256
        assert collect_sorted_suffixes(data, spill, 100) == brute_force_suffixes(
            data, 100
        )
        assert len(data) > budget and spill.written_bytes > 50 * budget
    assert not list(tmp_path.iterdir())


def test_bucket_queue_is_stable_and_yields_items_pushed_during_drain(tmp_path):
    with Spill(tmp_path.as_uri(), 16) as spill:
        queue = BucketQueue(spill, np.array([0, 1, 2]))
        queue.push(np.array([[1, 0, 1, 0], [10, 11, 12, 13]]))
        batches = queue.drain(0)
        assert next(batches)[1].tolist() == [11, 13]
        queue.push(np.array([[1, 0], [14, 15]]))
        assert [batch[1].tolist() for batch in (*batches, *queue.drain(1))] == [
            [15],
            [10, 12, 14],
        ]


def test_partitioner_extends_prefixes_only_for_oversized_groups():
    hashes = np.array([7, 1, 7, 2, 8, 3, 8, 4], np.uint64)
    starts = np.array([0, 2, 4, 6])
    initial_groups = PrefixPartitioner(1000).group_of(hashes, starts)
    refined_groups = PrefixPartitioner(1000, ([initial_groups[0]],)).group_of(
        hashes, starts
    )
    assert (
        initial_groups[0] == initial_groups[1]
        and refined_groups[0] != refined_groups[1]
    )
    assert refined_groups[2] == refined_groups[3] == initial_groups[2]


def test_leaves_share_nodes_up_to_common_prefix_length():
    words = np.array([1, 2, 3, 1, 2, 4, 1, 2, 3, 5, 2, 3])
    starts = np.array([0, 3, 6, 9])
    assert find_nodes_at_depth(words, starts, 2).tolist() == [0, 0, 0, 3]
    assert find_nodes_at_depth(words, starts, 3).tolist() == [0, 1, 0, 3]
