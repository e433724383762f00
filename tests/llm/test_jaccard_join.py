"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_rows_equal, brute_force_components
from tests.llm.corpus import (
    TINY_SIZING,
    make_documents_df,
    replace_random_words,
    make_edge_case_corpus,
    generate_text,
    split_words,
)
from yieldlab.llm import jaccard_join
from yieldlab.llm.jaccard_join import (
    JoinSettings,
    choose_match_counts,
    drop_near_duplicates,
    assign_near_duplicate_groups,
    find_similar_pairs,
)


def make_corpus():
    """Build the edge-case corpus plus a chain of edits and nested sets of 9, 10 and 8 shingles."""
    chain = [generate_text(7, 120)]
    for seed in range(8):
        chain.append(replace_random_words(chain[-1], seed, 1))
    nested = [" ".join("abcdefghijkl"[:length]) for length in (11, 12, 10)]
    return make_edge_case_corpus() + list(enumerate([*reversed(chain), *nested], 1000))


def shingles(text, width):
    words = split_words(text, lower=True)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_edges(rows, settings):
    shingle_sets = {
        text: shingles(text, settings.shingle_words)
        for _, text in rows
        if split_words(text)
    }
    for a, b in combinations(shingle_sets, 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if 100 * intersection_size >= settings.percent * union_size:
            yield a, b, intersection_size / union_size


def min_doc_id(rows, texts):
    return min(
        (doc_id for doc_id, text in rows if text in texts and doc_id is not None),
        default=None,
    )


def brute_force_groups(rows, settings):
    components = brute_force_components(
        edge[:2] for edge in brute_force_edges(rows, settings)
    )
    for doc_id, text in rows:
        num_shingles = len(shingles(text, settings.shingle_words))
        group = next((texts for texts in components if text in texts), {text})
        yield doc_id, num_shingles, min_doc_id(rows, group) if num_shingles else doc_id


def assert_groups(spark, rows, settings):
    docs = make_documents_df(spark, rows)
    result = assign_near_duplicate_groups(docs, settings)
    assert result.columns == [*docs.columns, "n_shingles", "component_id"]
    actual = result.select("doc_id", "n_shingles", "component_id").collect()
    assert_rows_equal(actual, brute_force_groups(rows, settings))


def test_groups_match_brute_force(spark):
    assert_groups(spark, make_corpus(), JoinSettings(3, 90))


@pytest.mark.usefixtures("as_if_large")
def test_groups_match_brute_force_with_large_input_plans(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_BITS", 2)
    assert_groups(spark, make_corpus(), JoinSettings(5, 80, sizing=TINY_SIZING))


@pytest.mark.parametrize("most_edits", [2, 5])
def test_candidate_pair_count_is_linear_for_large_near_duplicate_group(
    spark, monkeypatch, most_edits
):
    pair_counts = []
    original_links = jaccard_join._links

    def links_spy(candidate_pairs, *args):
        pair_counts.append(
            candidate_pairs.select("a.node", "b.node").distinct().count()
        )
        return original_links(candidate_pairs, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    rows = [
        (
            seed,
            replace_random_words(generate_text(1, 150), seed, seed % (most_edits + 1)),
        )
        for seed in range(200)
    ]
    assert_groups(spark, rows, JoinSettings(3, 90))
    assert sum(pair_counts) < (most_edits + 1) * len(rows)


def test_near_threshold_chains_stay_connected_with_large_group_present(spark):
    texts = [
        replace_random_words(generate_text(1, 150), seed, 1) for seed in range(300)
    ]
    for chain in range(150):
        texts.append(generate_text(1000 + chain, 70 + chain % 60))
        for step in range(9):
            texts.append(replace_random_words(texts[-1], 1000 + 10 * chain + step, 1))
    assert_groups(spark, list(enumerate(texts)), JoinSettings(3, 90))


@pytest.mark.parametrize(
    "settings", [JoinSettings(3, 90, max_matches=1), JoinSettings(2, 45)]
)
def test_pairs_match_brute_force(spark, settings):
    rows = make_corpus()
    expected = [
        (*sorted([min_doc_id(rows, {a}), min_doc_id(rows, {b})]), similarity)
        for a, b, similarity in brute_force_edges(rows, settings)
    ]
    assert_rows_equal(
        find_similar_pairs(make_documents_df(spark, rows), settings).collect(), expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, replace_random_words(text, 0, 1)),
        (3, replace_random_words(text, 0, 1)),
        (None, text),
    ]
    rows += [(None, other_text), (None, other_text), (7, None), (8, None), (9, "alone")]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text").collect(), [rows[1], *rows[5:]]
    )


def test_empty_input_returns_empty_output(spark):
    assert assign_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_prefix_extends_only_over_low_frequency_shingles():
    sizes = np.array([200, 200, 10])
    frequencies = np.array([*[5] * 200, *[5] * 12, *[60_000] * 188, 2, *[900] * 9])
    assert choose_match_counts(
        sizes, sizes, frequencies, JoinSettings(3, 90)
    ).tolist() == [7, 2, 1]
