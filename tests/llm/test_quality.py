"""Tests for quality metrics against plain Python, and filter decisions against held-out labels."""

import random
from collections import Counter

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_corpus,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.test_query_plans import plan
from yieldlab.llm.quality import (
    METRIC_COLUMNS,
    DECISION_COLUMNS,
    QualitySettings,
    evaluate_quality,
    select_trusted_documents,
)
from yieldlab.llm.queries import read_table


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        dup_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab# \n\r", k=600)) for _ in range(30)]
    texts += ["a\n\na\n \n \na\r\na", "x y z", "<a|b> 5% & *$#"]
    texts += [
        f"1 2 3 4 5 {generate_text(8, length, 10**9)} 1 2 3 4 5" for length in (39, 40)
    ]
    rows = make_edge_case_corpus() + list(enumerate(texts))
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "lines", "keys"
    )
    result = evaluate_quality(docs, docs.limit(0), QualitySettings(min_log_ratio=0))
    actual = result.select(
        "doc_id", *METRIC_COLUMNS, *DECISION_COLUMNS, "words"
    ).collect()
    expected = [(doc_id, *brute_force_metrics(text)) for doc_id, text in rows]
    assert_rows_equal(actual, [(*row, not row[-1], 0.0, "extra") for row in expected])


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs, select_trusted_documents(docs, labels.where("doc_id % 2 = 0"))
    )
    held_out_df = evaluated_df.where("NOT base_failed").join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = (
        held_out_df.select("quality", "kept").toPandas().groupby("quality").kept.mean()
    )
    assert keep_rates[1] == 1 and keep_rates[0] <= 0.1


def test_trusted_documents_require_positive_label_and_no_negative_labels(spark):
    rows = [
        (1, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 1, 0),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
    ]
    labels = table(spark, rows, "doc_id long, quality int, toxic int")
    docs = make_documents_df(
        spark, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, None)]
    )
    assert select_trusted_documents(docs, labels).collect() == [(1, "text")]


def test_quality_filter_tokenizes_once_without_python_udfs_or_shuffles(
    spark, small_dir
):
    docs = read_table(spark, small_dir, "documents")
    query_plan = plan(
        evaluate_quality(docs, docs, QualitySettings(buckets=8)).where("kept")
    )
    assert "Python" not in query_plan and "Exchange" not in query_plan
    assert query_plan.count("regexp_extract_all") == 3


@pytest.mark.parametrize("trusted", [[], [(1, "some text")]])
def test_empty_input_returns_empty_output(spark, trusted):
    assert evaluate_quality(
        make_documents_df(spark, []), make_documents_df(spark, trusted)
    ).isEmpty()
