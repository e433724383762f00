"""Tests for source mixing targets, pivotal sampling invariants and reproducibility."""

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import table, with_conflicting_columns
from yieldlab.llm.mixing import (
    assign_copies,
    fixed_weights,
    pivotal_sample,
    explode_copies,
    cyclic_weights,
)


def make_sources_df(spark, rows):
    docs = table(spark, rows, "doc_id long, text string, source string")
    return with_conflicting_columns(docs, "size", "weight", "mass", "rows")


def make_corpus():
    """Build sources B, a, b, c, e-acute and null with 6000, 100, 700, 0, 3000 and 200 words."""
    rows = [(n, "w " * (n % 3 * 10 + 10), "B") for n in range(300)]
    rows += [(1000 + n, "w " * 10, "a") for n in range(10)]
    rows += [(2000 + n, "w\n" * 7, "b") for n in range(100)]
    rows += [
        (3000, None, "c"),
        (3001, " ", "c"),
        (3002, None, "B"),
        (4000, "w " * 3000, "é"),
    ]
    return rows + [(None, "w " * 5, None)] * 40


def test_source_sizes_are_within_one_document_of_targets(spark):
    assigned_df = assign_copies(
        make_sources_df(spark, make_corpus()), cyclic_weights([1, 2, 3])
    )
    rows = assigned_df.collect()
    assert_rows_equal([row[:3] for row in rows], make_corpus())
    targets = {"B": 7000 / 3, "a": 300, "b": 2100, "c": 0, "é": 14_000 / 3, None: 600}
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert source_rows[0].target == pytest.approx(target)
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)
        sampling_rate = target / max(source_rows[0].source_size, 1)
        assert all(
            abs(row.copies - sampling_rate) < 1 if row.size else not row.copies
            for row in source_rows
        )
    mixed_rows = (
        explode_copies(assigned_df).select("doc_id", "text", "source").collect()
    )
    assert_rows_equal(mixed_rows, [row[:3] for row in rows for _ in range(row.copies)])


@pytest.mark.usefixtures("as_if_large")
def test_result_depends_on_seed_but_not_tree_partitioning(spark):
    def collect_copy_counts(docs, **settings):
        weights = fixed_weights({"B": 1, None: 0.02})
        assigned_df = assign_copies(docs, weights, share=0.4, **settings)
        return sorted(map(repr, assigned_df.select("doc_id", "copies").collect()))

    docs = make_sources_df(spark, make_corpus())
    single_task_result = collect_copy_counts(docs)
    assert (
        collect_copy_counts(docs.repartition(5), subtree_bits=3) == single_task_result
    )
    assert collect_copy_counts(docs, seed=1) != single_task_result


def test_targets_are_capped_when_all_sources_reach_max_copies(spark):
    docs = make_sources_df(spark, [(1, "a b", "x"), (2, "c", "y")])
    assigned_df = assign_copies(docs, fixed_weights({"x": 1, "y": 1}), share=10)
    assert_rows_equal(
        assigned_df.select("target", "copies").collect(), [(6.0, 3), (3.0, 3)]
    )


def test_pivotal_sampling_preserves_total_mass_and_expected_values():
    rng = np.random.default_rng(0)
    capacities = np.array([100, 700, 300, 50, 400])
    masses = np.array([30, 100, 290, 25, 200])
    outcomes = []
    for _ in range(1500):
        outcome = pivotal_sample(
            np.sort(rng.integers(0, 2**64, 5, np.uint64)), masses, capacities
        )
        assert (
            outcome.sum() == masses.sum()
            and ((outcome > 0) & (outcome < capacities)).sum() <= 1
        )
        outcomes.append(outcome / capacities)
    np.testing.assert_allclose(
        np.mean(outcomes, axis=0), masses / capacities, atol=0.04
    )


def test_pivotal_sampling_handles_duplicate_keys():
    outcome = pivotal_sample(np.zeros(5, np.uint64), np.full(5, 4), np.full(5, 10))
    assert sorted(outcome) == [0, 0, 0, 10, 10]


def test_empty_input_returns_empty_output(spark):
    assert assign_copies(make_sources_df(spark, []), cyclic_weights([1])).isEmpty()
