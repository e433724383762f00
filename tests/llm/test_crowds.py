"""Tests that hot keys with many identical rows are numbered in bounded splits without row loss."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import table, with_conflicting_columns
from yieldlab.llm import crowds
from yieldlab.llm.mixing import assign_copies, fixed_weights
from yieldlab.llm.sharding import assign_shards, build_balanced_tree

HOT_KEY_ROWS = 600
ROWS = [
    *[(7, "a b c", "web")] * HOT_KEY_ROWS,
    *[(None, None, None)] * 11,
    *[(8, "a b c", "books")] * 10,
    *((doc_id, "a b c", "books") for doc_id in range(100, 290)),
]


@pytest.fixture
def docs(spark, monkeypatch):
    monkeypatch.setattr(crowds, "PART_ROWS", 10)
    df = table(spark, ROWS, "doc_id long, text string, source string").coalesce(1)
    return with_conflicting_columns(df, "part", "before", "is_crowded")


def collect_with_task_ids(df):
    rows = df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:3] for row in rows) == Counter(ROWS)
    assert {(row.part, row.before, row.is_crowded) for row in rows} == {("extra",) * 3}
    return rows


def max_hot_key_rows_per_task(rows):
    return max(Counter(row.task for row in rows if row.doc_id == 7).values())


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_gets_contiguous_slots_across_tasks(docs):
    rows = collect_with_task_ids(assign_shards(docs, build_balanced_tree(2)))
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    hot_key_slots = [row.slot for row in rows if row.doc_id == 7]
    assert max(hot_key_slots) - min(hot_key_slots) == HOT_KEY_ROWS - 1
    assert max_hot_key_rows_per_task(rows) < HOT_KEY_ROWS / 2


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_gets_exact_copy_count_across_tasks(docs):
    rows = collect_with_task_ids(
        assign_copies(docs, fixed_weights({"web": 453, "books": 347}))
    )
    assert Counter(row.copies for row in rows if row.doc_id == 7) == {
        1: 453,
        0: HOT_KEY_ROWS - 453,
    }
    assert max_hot_key_rows_per_task(rows) < HOT_KEY_ROWS / 2
