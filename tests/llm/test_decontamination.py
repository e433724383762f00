"""Tests for SimHash and the Hamming index against brute force, and for contamination detection."""

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_edge_case_corpus,
    generate_text,
    table,
    with_conflicting_columns,
)
from yieldlab.llm.decontamination import (
    HammingIndex,
    MatchSettings,
    _batch_benchmark_items,
    flag_contamination,
    simhashes,
    weighted_jaccard,
    weighted_shingles,
)

BENCHMARK_ITEMS = {
    item_id: generate_text(100 + item_id, 14 + 3 * item_id) for item_id in range(30)
}


def run_flag_contamination(spark, rows, items, *settings):
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "matches", "item_id"
    )
    return flag_contamination(
        docs, table(spark, items, "item_id long, text string"), *settings
    )


def similarity(left, right):
    shingles = (
        weighted_shingles(text.lower().encode().split(), 5) for text in (left, right)
    )
    return weighted_jaccard(*shingles)


def test_simhash_bits_match_signs_of_weighted_sums():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 9000, np.uint64)
    weights = rng.integers(1, 8, 9000)
    bit_positions = np.arange(64, dtype=np.uint64)
    signed_weights = (
        np.where(hashes[:, None] >> bit_positions & 1, 1, -1) * weights[:, None]
    )
    prefix_sums = np.cumsum(np.vstack([np.zeros(64, int), signed_weights]), axis=0)
    for window_sizes in ([1, 2, 33], [5, 6000, 9001]):
        for size, actual in zip(window_sizes, simhashes(hashes, weights, window_sizes)):
            signs = (prefix_sums[size:] > prefix_sums[:-size]).astype(np.uint64)
            assert actual.tolist() == (signs << bit_positions).sum(axis=1).tolist()


@pytest.mark.parametrize("radius", [0, 3, 6, 11, 15])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(1)
    indexed = rng.integers(0, 2**64, 100, np.uint64).repeat(2)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 19, False)) for n in range(3000)
    ]
    queries = rng.choice(indexed, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ indexed) <= radius)
    assert HammingIndex(indexed, radius).search(queries) == set(
        map(tuple, expected.tolist())
    )


def test_similarity_weights_shingles_by_frequency_and_length():
    left = [b"a", b"a", b"a", b"elephants"]
    right = [b"a", b"a", b"elephants"]
    assert (
        weighted_jaccard(weighted_shingles(left, 2), weighted_shingles(right, 2))
        == 3 / 4
    )


@pytest.mark.parametrize("settings", [{}, {"size_step": 1, "block_bytes": 4000}])
def test_detects_all_injected_items_without_false_positives(spark, settings):
    edge_case_items = [
        (50, "Große Straße, 7!"),
        (51, None),
        (52, " ?! "),
        (None, generate_text(99, 20)),
    ]
    contaminated_rows = [
        (n, f"{generate_text(n, n)} {text} {generate_text(n, n % 3)}")
        for n, text in BENCHMARK_ITEMS.items()
    ]
    expected = [(n, [(n, 1.0, n)]) for n in BENCHMARK_ITEMS]
    contaminated_rows += [
        (31, "x GROSSE\nSTRASSE 7."),
        (32, f"{generate_text(7, 20_000)} {BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[0]}"),
    ]
    expected += [(31, [(50, 1.0, 1)]), (32, [(0, 1.0, 20_000)])]
    contaminated_rows += [(None, generate_text(99, 20))] * 2
    expected += [(None, [(None, 1.0, 0)])] * 2
    partial_item_rows = [(33, BENCHMARK_ITEMS[9][:100]), (34, BENCHMARK_ITEMS[9][100:])]
    items = [*BENCHMARK_ITEMS.items(), *edge_case_items, (0, BENCHMARK_ITEMS[0])]
    rows = contaminated_rows + partial_item_rows + make_edge_case_corpus()
    result = run_flag_contamination(
        spark, rows, items, MatchSettings(**settings)
    ).collect()
    assert len(result) == len(rows)
    assert all(row.contaminated == bool(row.matches) for row in result)
    actual = [
        (row.doc_id, list(map(tuple, row.matches)))
        for row in result
        if row.contaminated
    ]
    assert_rows_equal(actual, expected)


def test_detects_lightly_edited_but_not_heavily_edited_items(spark):
    items = {item_id: generate_text(200 + item_id, 120) for item_id in range(40)}
    rows = [
        (num_edits, replace_random_words(text, n, num_edits))
        for n, text in items.items()
        for num_edits in (1, 12)
    ]
    flagged_rows = (
        run_flag_contamination(spark, rows, items.items())
        .filter("contaminated")
        .collect()
    )
    assert {row.doc_id for row in flagged_rows} == {1} and len(
        flagged_rows
    ) >= 0.9 * len(items)
    assert all(0.8 <= row.matches[0].similarity < 1 for row in flagged_rows)


def test_detects_edited_items_just_above_threshold(spark):
    items = {
        item_id: generate_text(300 + item_id, 15 + item_id % 45)
        for item_id in range(1200)
    }
    rows = [
        (item_id, replace_random_words(text, item_id, 1))
        for item_id, text in items.items()
    ]
    rows = [(n, text) for n, text in rows if 0.8 <= similarity(items[n], text) < 0.85]
    flagged_count = (
        run_flag_contamination(spark, rows, [(n, items[n]) for n, _ in rows])
        .filter("contaminated")
        .count()
    )
    assert len(rows) > 200 and flagged_count >= 0.98 * len(rows)


def test_texts_shorter_than_window_are_compared_in_full(spark):
    rows = [
        (n, " ".join(text.split()[num_dropped:]))
        for n, text in BENCHMARK_ITEMS.items()
        for num_dropped in (1, 2, 12)
    ]
    rows += [
        (n, " ".join(text.split()[:-num_dropped]))
        for n, text in BENCHMARK_ITEMS.items()
        for num_dropped in (1, 2, 12)
    ]
    scored = [(n, text, similarity(BENCHMARK_ITEMS[n], text)) for n, text in rows]
    expected = [(text, n, score, 0) for n, text, score in scored if score >= 0.8]
    result = run_flag_contamination(spark, rows, BENCHMARK_ITEMS.items()).collect()
    assert_rows_equal(
        [(row.text, *match) for row in result for match in row.matches], expected
    )


def test_small_multi_partition_benchmark_fits_in_one_batch(spark):
    benchmark = table(
        spark, BENCHMARK_ITEMS.items(), "item_id long, text string"
    ).repartition(9)
    assert list(map(len, _batch_benchmark_items(benchmark, 2**20))) == [
        len(BENCHMARK_ITEMS)
    ]


def test_empty_tables(spark):
    assert run_flag_contamination(spark, [], BENCHMARK_ITEMS.items()).isEmpty()
    assert (
        not run_flag_contamination(spark, [(1, BENCHMARK_ITEMS[0])], [])
        .first()
        .contaminated
    )
