"""Tests for placement tree invariants and contiguous slot numbering within shards."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_corpus,
    with_conflicting_columns,
)
from yieldlab.llm.sharding import (
    assign_shards,
    map_keys_to_shards,
    build_balanced_tree,
    shard_for_key,
    write_shards,
)
from yieldlab.session import temporary_settings

KEYS = np.arange(200_000)


def test_shard_sizes_are_proportional_to_weights():
    tree = [
        replace(leaf, weight=1 + index % 4)
        for index, leaf in enumerate(build_balanced_tree(24))
    ]
    weights = np.array([leaf.weight for leaf in tree[:24]])
    key_fractions = np.bincount(map_keys_to_shards(KEYS, tree)) / len(KEYS)
    np.testing.assert_allclose(key_fractions, weights / weights.sum(), rtol=0.06)


@pytest.mark.parametrize("shards", [1, 9, 24, 35])
def test_adding_shard_remaps_only_its_share_of_keys(shards):
    before, after = (
        map_keys_to_shards(KEYS[:50_000], build_balanced_tree(n))
        for n in (shards, shards + 1)
    )
    assert set(after[before != after]) == {shards}
    assert (before != after).mean() == pytest.approx(1 / (shards + 1), rel=0.08)


def test_increasing_leaf_weight_moves_keys_only_into_subtrees_containing_it():
    tree = build_balanced_tree(36)
    before = map_keys_to_shards(KEYS, tree)
    after = map_keys_to_shards(KEYS, [replace(tree[0], weight=3), *tree[1:]])
    moves = set(zip(before[before != after], after[before != after]))
    assert moves
    for source, target in moves:
        level = next(
            n for n in (1, 2, 3) if tree[source].path[:n] != tree[target].path[:n]
        )
        assert tree[target].path[:level] == tree[0].path[:level]


def test_slots_are_contiguous_and_independent_of_partitioning(spark, tmp_path):
    rows = make_edge_case_corpus() + [(doc_id, None) for doc_id in range(1000, 1500)]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "slot")
    docs = docs.withColumn("tags", create_map(lit("a"), lit(1)))
    sharded = assign_shards(docs, build_balanced_tree(5))
    result = sharded.select("doc_id", "text", "shard", "slot").collect()
    assert_rows_equal([row[:2] for row in result], rows)
    shard_slots = defaultdict(list)
    doc_shards = defaultdict(set)
    for row in result:
        shard_slots[row.shard].append(row.slot)
        doc_shards[row.doc_id].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in shard_slots.values()
    )
    assert set(shard_slots) == set(range(5)) and all(
        len(ids) == 1 for ids in doc_shards.values()
    )

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 17}):
        write_shards(
            assign_shards(docs.repartition(3), build_balanced_tree(5)),
            str(tmp_path / "out"),
        )
    written = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(
        written.select("doc_id", "text", "shard", "slot").collect(), result
    )


def test_empty_input_returns_empty_result(spark):
    assert assign_shards(make_documents_df(spark, []), build_balanced_tree(3)).isEmpty()


def test_rejects_tree_without_shards(spark):
    with pytest.raises(ValueError):
        shard_for_key(col("doc_id"), build_balanced_tree(1)[1:])
