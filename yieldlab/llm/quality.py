"""Judging the quality of documents with column expressions alone.

Tokens and pairs of tokens are hashed into a fixed number of buckets. One multinomial over the
buckets is counted on trusted documents and one on the raw corpus (Xie et al., 2023). A document's
score is its log-likelihood ratio between the two, divided by its number of features. It is kept
unless that falls below a fixed threshold, or it is too short or repetitive to be worth scoring.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from yieldlab.llm.words import WORD_PATTERN, split_words
from yieldlab.operators.lookups import join_lookup

# A token is a run of ASCII punctuation, or a run of anything else but white space.
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW_WORDS = 5
# Log ratios are whole multiples of this, so a sum is the same in any order.
_LOG_RATIO_RESOLUTION = 1e-4

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
DECISION_COLUMNS = ("base_failed", "kept", "log_ratio")


@dataclass(frozen=True)
class QualitySettings:
    """The model's size and the limits that a document must meet."""

    # The model is one number per bucket, whatever the size of the corpus.
    buckets: int = 2**14
    # Features added to each bucket, which pull the ratios of rare buckets towards one.
    smoothing: float = 8.0
    # Ordinary prose is about as likely under both models, so the limit lies somewhat below zero.
    min_log_ratio: float = -0.25
    min_words: int = 10
    max_repeat_percent: int = 20


def evaluate_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Add the ``MEASURES`` and the ``VERDICT`` of each ``text``, given some ``trusted`` texts.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, and
    ``n_dup_lines`` the lines with a word that equal an earlier one. ``n_repeat_words`` counts words
    in five-word windows that occur twice or more. ``base_failed`` marks texts with too few words or
    too many repeats. Any other is ``kept`` if its ``log_ratio`` reaches the threshold; a tie stays.

    A null or empty text has zeros and fails. Long texts are read whole. Without trusted texts every
    ratio is zero. Repeated rows count each and get the same verdict. Existing columns with these
    names are replaced, all others are kept, and an empty table stays empty.
    """
    ratios = log_ratios(
        _bucket_counts(trusted, settings), _bucket_counts(docs, settings), settings
    )
    text = col("text")
    rows = docs.drop(*METRIC_COLUMNS, *DECISION_COLUMNS).select(
        struct("*").alias("row"), _text_or_empty().alias("text")
    )
    rows = rows.withColumns(
        {
            "words": split_words(text),
            "tokens": _tokenize(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    measures = struct(
        size("words").cast("long").alias("n_words"),
        length(concat_ws("", "words")).cast("long").alias("word_chars"),
        regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        _count_covered_words(col("repeat_starts")).alias("n_repeat_words"),
        _mean_log_ratio(col("tokens"), ratios).alias("log_ratio"),
    )
    # A generator keeps a later filter on the verdict from working out every measure again.
    measured = _with_repeat_starts(rows).select("row", inline(array(measures)))
    n_words = col("n_words")
    base_failed = (n_words < settings.min_words) | (
        100 * col("n_repeat_words") > settings.max_repeat_percent * n_words
    )
    kept = ~base_failed & (col("log_ratio") >= settings.min_log_ratio)
    return measured.select(
        "row.*",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        kept.alias("kept"),
        "log_ratio",
    )


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts that all their labels call good and none calls toxic; null labels say nothing."""
    is_good = (F.min("quality") == 1) & ~F.max("toxic").eqNullSafe(1)
    good = (
        labels.groupBy("doc_id")
        .agg(is_good.alias("is_good"))
        .filter("is_good")
        .select("doc_id")
    )
    return join_lookup(docs.select("doc_id", "text"), good, ["doc_id"], "semi")


def log_ratios(
    target: list[int], raw: list[int], settings: QualitySettings
) -> list[float]:
    """Each bucket's log of target over raw probability.

    Both counts are scaled to the smaller total first, so smoothing weighs the same in both.
    """
    if not (total := min(sum(target), sum(raw))):
        return [0.0] * len(raw)
    target_scale = total / sum(target)
    raw_scale = total / sum(raw)
    extra = settings.smoothing
    return [
        math.log((in_target * target_scale + extra) / (in_raw * raw_scale + extra))
        for in_target, in_raw in zip(target, raw)
    ]


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _array_tail(values: Column) -> Column:
    return F.slice(values, 2, size(values))


def _feature_buckets(token: Column, follower: Column, buckets: int) -> list[Column]:
    """The buckets of a token and of its pair; the last token is paired with the end."""
    hashes = F.hash(token), F.hash(lit(0), token, follower)
    return [pmod(value, lit(buckets)) for value in hashes]


def _bucket_counts(docs: DataFrame, settings: QualitySettings) -> list[int]:
    tokens = docs.select(_tokenize(_text_or_empty()).alias("token"))
    pairs = tokens.select(
        inline(arrays_zip("token", _array_tail(col("token")).alias("next")))
    )
    features = array(*_feature_buckets(col("token"), col("next"), settings.buckets))
    counts = dict(pairs.select(explode(features)).groupBy("col").count().collect())
    return [counts.get(bucket, 0) for bucket in range(settings.buckets)]


def _mean_log_ratio(tokens: Column, ratios: list[float]) -> Column:
    # Passed as one string, the table costs a single call to the JVM and is folded to a constant.
    steps = ",".join(str(round(ratio / _LOG_RATIO_RESOLUTION)) for ratio in ratios)
    table = split(lit(steps), ",").cast("array<int>")

    def of_token(token: Column, follower: Column) -> Column:
        single, pair = _feature_buckets(token, follower, len(ratios))
        return get(table, single) + get(table, pair)

    total = _array_sum(zip_with(tokens, _array_tail(tokens), of_token))
    return total * _LOG_RATIO_RESOLUTION / greatest(2 * size(tokens), lit(1))


def _with_repeat_starts(rows: DataFrame) -> DataFrame:
    """Add the sorted starts of the windows of ``words`` that occur more than once.

    Sorting a long per window, its hash above its start, rules out most windows. Only those with a
    neighbour of equal hash are then sorted and compared by their words.
    """
    count = greatest(size("words") - (_REPEAT_WINDOW_WORDS - 1), lit(0))
    shifted = (
        F.slice("words", first + 1, count).alias(f"w{first}")
        for first in range(_REPEAT_WINDOW_WORDS)
    )

    def hash_and_start(window: Column, start: Column) -> Column:
        return shiftleft(F.hash(window).cast("long"), 32).bitwiseOR(start.cast("long"))

    def spelled(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        words = (get("words", start + step) for step in range(_REPEAT_WINDOW_WORDS))
        return struct(concat_ws(" ", *words).alias("window"), start.alias("start"))

    keys = sort_array(transform(arrays_zip(*shifted), hash_and_start))
    suspects = _filter_adjacent_duplicates(col("keys"), lambda key: shiftright(key, 32))
    repeats = _filter_adjacent_duplicates(
        col("suspects"), lambda suspect: suspect["window"]
    )
    return (
        rows.withColumn("keys", keys)
        .withColumn("suspects", sort_array(transform(suspects, spelled)))
        .withColumn("repeat_starts", sort_array(repeats["start"]))
    )


def _filter_adjacent_duplicates(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    def has_one(value: Column, index: Column) -> Column:
        before = key(get(values, index - 1))
        after = key(get(values, index + 1))
        return (key(value) == before) | (key(value) == after)

    return F.filter(values, has_one)


def _count_covered_words(starts: Column) -> Column:
    def newly_covered(start: Column, following: Column) -> Column:
        return least(following - start, lit(_REPEAT_WINDOW_WORDS))

    return _array_sum(zip_with(starts, _array_tail(starts), newly_covered))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda total, value: total + value)
