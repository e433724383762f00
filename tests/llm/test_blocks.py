"""Tests for the operators' primitives: block encoding, shuffling, key counting and tokenization."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    TINY_SIZING,
    make_documents_df,
    make_edge_case_corpus,
    split_words,
)
from yieldlab.llm.blocks import (
    FLAG,
    FLOAT,
    HASH,
    INT,
    TEXT,
    SizingSettings,
    chunk_documents,
    map_to_dataframe,
    encode_block,
    shuffle_groups,
    decode_block,
)
from yieldlab.llm.census import ApproxKeyCounter, count_duplicate_keys
from yieldlab.llm.words import Words

FAST_SETTINGS = settings(max_examples=60, deadline=None, database=None)


@FAST_SETTINGS
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.lists(st.integers(0, 2**64 - 1)),
    st.lists(st.floats(allow_nan=False)),
    st.lists(st.booleans()),
    st.lists(st.binary()),
)
def test_block_encoding_round_trips(integers, hashes, floats, flags, texts):
    layout = (INT, HASH, FLOAT, FLAG, TEXT)
    values = [integers, hashes, floats, flags, texts]
    columns = [
        *map(np.array, values[:-1], layout),
        pa.array([b"x", *texts], pa.binary())[1:],
    ]
    assert [
        column.tolist()
        for column in decode_block(encode_block(columns, layout), layout)
    ] == values


@FAST_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAZÉ\x00\x1c\x85 \t\n\x0b\r", "x" * 15])).map(
            "".join
        )
    )
)
def test_words_and_hashes_match_regex_tokenizer(texts):
    words = Words.split(pa.array(texts, pa.string()), lower=True)
    expected = [
        [word.encode() for word in split_words(text, lower=True)] for text in texts
    ]
    tokens = words.spelled().to_pylist()
    hashes = words.hashes().tolist()
    assert tokens == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_key_counter_counts_up_to_ceiling_with_multi_hop_shuffle(spark):
    chunks = chunk_documents(
        make_documents_df(spark, make_edge_case_corpus() * 2), TINY_SIZING
    )
    key_counter = ApproxKeyCounter(expected=40_000, ceiling=9)
    duplicate_counts = count_duplicate_keys(
        key_counter, chunks, lambda columns: Words.split(columns[-1]).hashes()
    )

    def lookup_word_counts(_, chunk, chunk_counts):
        words = Words.split(chunk.all()[-1])
        yield words.spelled(), key_counter.counts(words.hashes(), chunk_counts)

    actual = map_to_dataframe(
        lookup_word_counts,
        chunks,
        duplicate_counts,
        schema={"word": pa.binary(), "count": pa.int64()},
    )
    counts = Counter(
        word.encode()
        for _, text in make_edge_case_corpus() * 2
        for word in split_words(text)
    )
    assert set(actual.distinct().collect()) == {
        (word, min(n, 9)) for word, n in counts.items()
    }


def test_shuffle_merges_small_blocks_within_task(spark):
    docs = make_documents_df(
        spark, [(doc_id, "x" * 2000) for doc_id in range(30)]
    ).coalesce(1)
    chunks = chunk_documents(docs, SizingSettings(chunk_bytes=2000))

    def route_to_both_groups(_, reader):
        yield np.arange(2), reader.all()[0].repeat(2)

    def with_group(group, reader):
        (ids,) = reader.all()
        yield np.full(len(ids), group), ids

    shuffled = shuffle_groups(route_to_both_groups, chunks, layout=(INT,), groups=2)
    assert (chunks.groups, shuffled.rows.count()) == (30, 2)
    actual = map_to_dataframe(
        with_group, shuffled, schema={"group": pa.int64(), "doc_id": pa.int64()}
    ).collect()
    assert sorted(actual) == [
        (group, doc_id) for group in range(2) for doc_id in range(30)
    ]
