"""Tests for each pipeline stage on injected cases, and for the pipeline end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import replace_random_words, table, with_conflicting_columns
from yieldlab.llm.quality import select_trusted_documents
from yieldlab.llm.queries import read_table
from yieldlab.sources.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, small_dir):
    sample_docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    trusted_doc = (
        select_trusted_documents(sample_docs, labels)
        .filter("length(text) > 3000")
        .orderBy("doc_id")
        .first()
    )
    words = trusted_doc.text.split()
    first, second, third, fourth = (" ".join(words[start::4]) for start in range(4))
    benchmark_text = read_table(spark, small_dir, "benchmark").first().text
    texts = {
        1: first,
        2: first,
        3: replace_random_words(first, 0, 1),
        4: f"{second} {benchmark_text}",
        5: third.replace(" ", "### "),
        6: None,
        7: "",
        8: "again " * 20_000,
        None: fourth,
    }
    rows = [
        (doc_id, text, None, doc_id and "web", None) for doc_id, text in texts.items()
    ]
    docs = table(spark, rows + rows[:1], SCHEMA)
    docs = with_conflicting_columns(
        docs, "doc", "kept", "contaminated", "size", "copies", "tie"
    )
    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, small_dir))
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        id_counts[name] = Counter(row.doc_id for row in docs.collect())
    assert id_counts["quality"] == Counter([1, 1, 2, 3, 4, None])
    assert id_counts["near_duplicates"] == Counter([1, 4, None])
    assert id_counts["decontamination"] == Counter([1, None])
    assert id_counts["mixing"][1] in (0, 1) and id_counts["mixing"][None] in (1, 2)
    assert id_counts["sharding"] == id_counts["mixing"]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_empty_output(spark, small_dir, stage):
    assert stage(spark, table(spark, [], SCHEMA), small_dir).isEmpty()


def test_pipeline_shards_sample_documents_end_to_end(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    items = [item.text for item in read_table(spark, small_dir, "benchmark").collect()]
    assert len({(row.shard, row.slot) for row in rows}) == len(rows) > 100
    assert len({row.text for row in rows}) == len({row.doc_id for row in rows})
    assert max(Counter(row.doc_id for row in rows).values()) <= 3
    assert not any(item in row.text for item in items for row in rows)
