"""Tests that the distributed language model matches a reference Katz backoff implementation."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    TINY_SIZING,
    make_documents_df,
    make_edge_case_corpus,
    generate_text,
    split_words,
)
from yieldlab.llm import katz
from yieldlab.llm.blocks import SizingSettings
from yieldlab.llm.katz_files import load_model, save_model
from yieldlab.session import temporary_settings
from yieldlab.sources.scratch import scratch_scope

END, UNKNOWN = " end ", " unknown "


class ReferenceKatzModel:
    """In-memory reference implementation of Katz backoff."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][word] += 1
        self.types = Counter(
            (len(context), count)
            for context, word_counts in self.followers.items()
            for count in word_counts.values()
        )
        self.sums, self.weight = cache(self.sums), cache(self.weight)

    def events(self, text):
        padded = [END] * (self.order - 1) + split_words(text, lower=True) + [END]
        for start in range(len(padded) - self.order + 1):
            *context, word = padded[start : start + self.order]
            yield tuple(context), word

    def discount(self, context, r):
        n = [self.types[len(context), count] for count in range(7)]
        if r > 5 or not n[1] or 6 * n[6] == n[1]:
            return 1
        ratio = ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return ratio if 0 < ratio < 1 else 1

    def sums(self, context):
        counts = self.followers[context].values()
        backoff_mass = sum(
            count * (1 - self.discount(context, count)) for count in counts
        )
        return (sum(counts), backoff_mass) if backoff_mass else (sum(counts) + 1, 1)

    def weight(self, context):
        total, backoff_mass = self.sums(context)
        seen_probability = sum(
            self.probability(context[1:], word) for word in self.followers[context]
        )
        return backoff_mass / total / (1 - seen_probability)

    def probability(self, context, word):
        total, backoff_mass = self.sums(context)
        if count := self.followers[context][word]:
            return count * self.discount(context, count) / total
        if not context:
            return backoff_mass / total
        return self.weight(context) * self.probability(context[1:], word)

    def row(self, doc_id, text):
        ngrams = list(self.events(text))
        unigrams = self.followers[()]
        counts = [unigrams[word] for _, word in ngrams]
        smoothed_total = unigrams.total() + 0.5 * (len(unigrams) + 1)
        unigram_log_prob = sum(
            math.log10((count + 0.5) / smoothed_total) for count in counts
        )
        katz_log_prob = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            sum(map(bool, counts)),
            unigram_log_prob,
            katz_log_prob,
        )


@pytest.mark.parametrize("order, sizing", [(2, TINY_SIZING), (3, SizingSettings())])
def test_scores_match_reference_model(spark, order, sizing):
    training_rows = make_edge_case_corpus()
    rows = training_rows + [
        (700 + seed, generate_text(900 + seed, 80, 9000)) for seed in range(10)
    ]
    model = katz.train(make_documents_df(spark, training_rows), order, sizing)
    reference = ReferenceKatzModel([text for _, text in training_rows], order)
    assert model.unigrams.tokens == reference.followers[()].total()
    scores = katz.score(model, make_documents_df(spark, rows)).collect()
    assert_rows_equal(scores, [reference.row(*row) for row in rows])


def test_saved_model_is_independent_of_scratch_tables_and_session_settings(
    spark, tmp_path
):
    rows = [(seed, generate_text(seed, 300)) for seed in range(12)]
    path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    with scratch_scope(spark), temporary_settings(
        spark, {"spark.sql.shuffle.partitions": 3}
    ):
        save_model(katz.train(make_documents_df(spark, rows[:9]), order=3), path)
    model = load_model(spark, path)
    reference = ReferenceKatzModel([text for _, text in rows[:9]], 3)
    scores = katz.score(model, make_documents_df(spark, rows)).collect()
    assert_rows_equal(scores, [reference.row(*row) for row in rows])
    with pytest.raises(FileExistsError):
        save_model(model, path)


def test_reference_probabilities_sum_to_one_per_context():
    model = ReferenceKatzModel([text for _, text in make_edge_case_corpus()], order=3)
    vocabulary = [*model.followers[()], UNKNOWN]
    for context in [*list(model.followers)[::150], ("ha", "ha"), ("never", "seen")]:
        total = sum(model.probability(context, word) for word in vocabulary)
        assert total == pytest.approx(1, abs=1e-12)


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    model = katz.train(make_documents_df(spark, []))
    assert katz.score(model, make_documents_df(spark, [])).isEmpty()
    assert_rows_equal(
        katz.score(model, make_documents_df(spark, [(1, "a b")])).collect(),
        [(1, 3, 0, 0.0, 0.0)],
    )
