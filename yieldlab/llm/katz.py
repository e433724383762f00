"""An n-gram language model with Good-Turing discounts and backoff (Katz, 1987).

An n-gram seen r times in a context seen t times has probability ``discount(r) * r / t``. An unseen
n-gram gets the context's backoff weight times its lower-order probability, with the first word
dropped. The weight is the discounted mass divided by the lower-order mass of the unseen words, so
every context sums to one. The mass discounted from unigrams is assigned to the unknown word.

No training n-grams are pruned. Each order is stored as a table partitioned by context, with frequent
contexts salted across partitions. Lookups are shuffled to the partition that holds their n-gram, and
misses drop their first word and back off to the next lower-order table.

Tokens are the words, with A-Z lowercased, followed by an end-of-sequence (EOS) token that also pads
the initial contexts. Words are identified by a 64-bit hash.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from yieldlab.llm.arrays import (
    lengths_to_offsets,
    first_occurrence_indices,
    lookup_values,
    mix64,
    segment_ids_at,
    segment_ids,
    concat_ranges,
    stable_argsort,
)
from yieldlab.llm.blocks import (
    FLAG,
    FLOAT,
    HASH,
    INT,
    Blocks,
    Columns,
    GroupReader,
    SizingSettings,
    concatenate,
    chunk_documents,
    map_to_dataframe,
    map_groups,
    empty_columns,
    select,
    shuffle_groups,
)
from yieldlab.llm.stores import workspace
from yieldlab.llm.words import Words

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_EOS_HASH = 0
# N-grams that occur at least this often in a chunk are looked up once for all occurrences.
_FREQUENT_NGRAM_THRESHOLD = 4
_BYTES_PER_NGRAM = 16
# Document ids, their null mask, token counts per document, and the flattened token ids.
_TOKEN_LAYOUT = INT, FLAG, INT, INT
_SCORE_SCHEMA = {
    "doc_id": pa.int64(),
    "n_tokens": pa.int64(),
    "n_known": pa.int64(),
    "base_score": pa.float64(),
    "score": pa.float64(),
}


@dataclass(frozen=True)
class Discounts:
    """Discount ratios (the fraction retained) indexed by count, from 0 to the first reliable count."""

    ratios: np.ndarray

    @classmethod
    def good_turing(cls, counts_of_counts: Mapping[int, int]) -> "Discounts":
        """Estimate discounts from the number of n-grams per count. Ratios outside (0, 1) become 1."""
        n = np.array(
            [
                counts_of_counts.get(count, 0)
                for count in range(1, MAX_DISCOUNTED_COUNT + 2)
            ],
            float,
        )
        r = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            correction = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[0]
            ratios = ((r + 1) * n[1:] / (r * n[:-1]) - correction) / (1 - correction)
        return cls(
            np.pad(
                np.where((ratios > 0) & (ratios < 1), ratios, 1), 1, constant_values=1
            )
        )

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts."""
        return counts * self.ratios.take(counts, mode="clip")


@dataclass(frozen=True)
class Unigrams:
    """Counts and probabilities by word id. Ids are in descending count order, unknown word last.

    Stores one entry per distinct count, so at most ``sqrt(2 * tokens)`` entries.
    """

    counts: np.ndarray
    first_ids: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def of(cls, counts_of_counts: Mapping[int, int]) -> "Unigrams":
        """Build the unigram distribution from the number of words per count."""
        counts, num_types = (
            np.array(sorted(counts_of_counts.items(), reverse=True), INT)
            .reshape(-1, 2)
            .T
        )
        discounted = Discounts.good_turing(counts_of_counts).kept(counts)
        total, unseen_mass = _reserve_unseen_mass(
            counts @ num_types, (counts - discounted) @ num_types
        )
        return cls(
            np.append(counts, 0),
            lengths_to_offsets(num_types),
            np.append(discounted, unseen_mass) / total,
        )

    @property
    def unknown(self) -> int:
        """The id of the unknown word, which equals the vocabulary size."""
        return int(self.first_ids[-1])

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.counts[:-1] @ np.diff(self.first_ids))

    def count(self, word_ids: np.ndarray) -> np.ndarray:
        return self.counts[segment_ids_at(self.first_ids, word_ids)]

    def probability(self, word_ids: np.ndarray) -> np.ndarray:
        return self.probabilities[segment_ids_at(self.first_ids, word_ids)]


@dataclass(frozen=True)
class NgramPartitioner:
    """Partitions n-grams by context, salted by the last word."""

    unigrams: Unigrams
    parts: int

    def salts(self, context: Columns) -> np.ndarray:
        """Return the number of salt buckets for each context.

        A context's frequency is bounded by that of its rarest word, which has the largest id.
        """
        max_frequency = self.unigrams.count(np.maximum.reduce(context)) / max(
            self.unigrams.tokens, 1
        )
        return np.minimum(8 * max_frequency * self.parts + 1, self.parts).astype(HASH)

    def part(self, context: Columns, salt: np.ndarray | int) -> np.ndarray:
        return (mix64(_hash_columns(context)) % self.parts + salt) % self.parts

    def part_of(self, ngrams: Columns) -> np.ndarray:
        return self.part(ngrams[:-1], mix64(ngrams[-1]) % self.salts(ngrams[:-1]))


@dataclass(frozen=True)
class KatzModel:
    """A trained model. ``tables[0]`` and ``discounts[0]`` correspond to bigrams.

    Each table partition holds n-grams and their counts, followed by the total count and backoff
    weight of each context, in order of first occurrence.
    """

    vocabulary: Blocks
    partitioning: NgramPartitioner
    tables: tuple[Blocks, ...] = ()
    discounts: tuple[Discounts, ...] = ()

    @property
    def order(self) -> int:
        return len(self.tables) + 1

    @property
    def unigrams(self) -> Unigrams:
        return self.partitioning.unigrams


def train(
    docs: DataFrame, order: int = 2, sizing: SizingSettings = SizingSettings()
) -> KatzModel:
    """Train on all n-grams of ``text`` up to ``order``, storing tables in the shared scratch directory.

    A null or empty text yields only the EOS token, and long texts are not truncated. Duplicate rows
    are each counted. With empty input, every token maps to the unknown word, with probability one.
    """
    if order < 2:
        raise ValueError("A backoff model has order 2 or more")
    spark = docs.sparkSession
    with workspace(spark) as output_dir:
        with workspace(spark) as training_dir:
            chunks = chunk_documents(
                docs.select(lit(0).alias("doc_id"), "text"), sizing
            )
            vocabulary, unigrams = _build_vocabulary(chunks, output_dir)
            tokens = _tokenize(chunks, vocabulary, unigrams.unknown).stored(
                training_dir
            )
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(
            sizing.groups_for(_BYTES_PER_NGRAM * unigrams.tokens), shuffle_partitions
        )
        model = KatzModel(vocabulary, NgramPartitioner(unigrams, num_partitions))
        while model.order < order:
            counts = _count_ngrams(tokens, model.partitioning, model.order + 1).stored()
            discounts = Discounts.good_turing(_counts_of_counts(counts))
            table = _with_backoff_weights(counts, discounts, model).stored(output_dir)
            model = replace(
                model,
                tables=(*model.tables, table),
                discounts=(*model.discounts, discounts),
            )
    return model


def score(model: KatzModel, docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each document.

    ``score`` is the log10 probability of the text under the model, and ``base_score`` is a unigram
    baseline with add-0.5 smoothing. A null or empty text yields only the EOS token, and long texts
    are not truncated. Ids are passed through, so they may be null or duplicated. Other columns are
    ignored. Empty input produces empty output.
    """
    order = model.order
    unigrams = model.unigrams
    partitioner = model.partitioning
    with workspace(docs.sparkSession) as output_dir:
        chunks = chunk_documents(docs, model.vocabulary.sizing)
        tokens = _tokenize(chunks, model.vocabulary, unigrams.unknown).stored(
            output_dir
        )

    def emit_requests(chunk_id: int, reader: GroupReader) -> Iterator[Columns]:
        ngrams, slots, needs_lookup = _build_ngram_requests(*reader.all()[2:], order)
        *ngrams, slots = _sort_by_first_word(select((*ngrams, slots), needs_lookup))
        yield partitioner.part_of(ngrams), *ngrams, np.full(len(slots), chunk_id), slots

    def aggregate_scores(
        _: int, reader: GroupReader, response_reader: GroupReader
    ) -> Iterator[Columns]:
        ids, is_null_id, lengths, word_ids = reader.all()
        _, slots, _ = _build_ngram_requests(lengths, word_ids, order)
        slot_scores = np.bincount(*response_reader.all(), minlength=len(ids))
        counts = unigrams.count(word_ids)
        starts = lengths_to_offsets(lengths)[:-1]
        base_scores = np.log10(
            (counts + 0.5) / (unigrams.tokens + 0.5 * (unigrams.unknown + 1))
        )
        per_token = (
            (counts > 0).astype(INT),
            base_scores,
            slot_scores[slots] * (slots >= len(ids)),
        )
        num_known, base_scores, frequent_scores = (
            np.add.reduceat(values, starts) for values in per_token
        )
        yield pa.array(
            ids, mask=is_null_id
        ), lengths, num_known, base_scores, slot_scores[: len(ids)] + frequent_scores

    requests = shuffle_groups(
        emit_requests, tokens, layout=(INT,) * (order + 2), groups=partitioner.parts
    )
    responses = _score_with_backoff(model, order, requests, tokens.groups).stored()
    return map_to_dataframe(aggregate_scores, tokens, responses, schema=_SCORE_SCHEMA)


def _score_with_backoff(
    model: KatzModel, order: int, requests: Blocks, num_chunks: int
) -> Blocks:
    """Emit log probabilities for seen n-grams; for unseen ones, emit log backoff weights and recurse."""
    table = model.tables[order - 2]
    discounts = model.discounts[order - 2]
    partitioner = model.partitioning

    def score_requests(
        _: int, table_reader: GroupReader, request_reader: GroupReader
    ) -> Iterator[Columns]:
        for (*ngrams, chunk_ids, slots), factors, is_seen in _lookup_ngrams(
            table_reader, request_reader, discounts
        ):
            if order == 2:
                factors[~is_seen] *= partitioner.unigrams.probability(
                    ngrams[-1][~is_seen]
                )
            yield _sum_by_key((chunk_ids, slots), np.log10(factors))

    def back_off(
        _: int, table_reader: GroupReader, request_reader: GroupReader
    ) -> Iterator[Columns]:
        for columns, _, is_seen in _lookup_ngrams(
            table_reader, request_reader, discounts
        ):
            lower_order = select(columns[1:], ~is_seen)
            yield partitioner.part_of(lower_order[:-2]), *lower_order

    responses = shuffle_groups(
        score_requests, table, requests, layout=(INT, FLOAT), groups=num_chunks
    )
    if order == 2:
        return responses
    backoff_requests = shuffle_groups(
        back_off, table, requests, layout=requests.layout[1:], groups=table.groups
    )
    return responses | _score_with_backoff(
        model, order - 1, backoff_requests, num_chunks
    )


def _lookup_ngrams(
    table_reader: GroupReader, request_reader: GroupReader, discounts: Discounts
) -> Iterator[tuple]:
    """Yield each request batch, its probabilities (backoff weights if unseen) and a seen mask."""
    *ngrams, counts, totals, weights = table_reader.all()
    ngram_index = pd.Index(_hash_columns(ngrams))
    context_index = pd.Index(pd.unique(_hash_columns(ngrams[:-1])))
    # Append defaults for missing keys, which get index -1.
    counts = np.append(counts, 0)
    totals = np.append(totals, 1)
    weights = np.append(weights, 1)
    for requests in request_reader.batches():
        ngram_counts = counts[ngram_index.get_indexer(_hash_columns(requests[:-2]))]
        context_ids = context_index.get_indexer(_hash_columns(requests[:-3]))
        factors = np.where(
            ngram_counts > 0,
            discounts.kept(ngram_counts) / totals[context_ids],
            weights[context_ids],
        )
        yield requests, factors, ngram_counts > 0


def _build_ngram_requests(
    lengths: np.ndarray, word_ids: np.ndarray, order: int
) -> tuple:
    """Return each token's n-gram, the slot that accumulates its score, and whether to look it up.

    The first slots are per document. Each frequent n-gram is looked up once and has its own slot.
    """
    ngrams = _build_ngrams(lengths, word_ids, order)
    first_indices = first_occurrence_indices(_hash_columns(ngrams))
    is_first_frequent = (
        np.bincount(first_indices, minlength=len(first_indices))
        >= _FREQUENT_NGRAM_THRESHOLD
    )
    is_frequent = is_first_frequent[first_indices]
    frequent_slots = len(lengths) + np.cumsum(is_first_frequent) - 1
    slots = np.where(is_frequent, frequent_slots[first_indices], segment_ids(lengths))
    return ngrams, slots, is_first_frequent | ~is_frequent


def _build_vocabulary(chunks: Blocks, output_dir: str) -> tuple[Blocks, Unigrams]:
    """Build the table mapping word hashes to ids, and the unigram statistics for those ids."""
    num_partitions = chunks.sizing.groups_for(chunks.size())

    def count_words(_: int, reader: GroupReader) -> Iterator[Columns]:
        hashes, counts = np.unique(_hash_tokens(reader.all()[2])[1], return_counts=True)
        yield hashes % num_partitions, hashes, counts

    partial_counts = shuffle_groups(
        count_words, chunks, layout=(HASH, INT), groups=num_partitions
    )
    word_counts = map_groups(
        _merge_counts, partial_counts, layout=partial_counts.layout
    ).stored()
    unigrams = Unigrams.of(_counts_of_counts(word_counts))

    def request_id_ranges(partition_id: int, reader: GroupReader) -> Iterator[Columns]:
        counts, num_types = np.unique(reader.all()[1], return_counts=True)
        yield counts % num_partitions, counts, np.full(
            len(counts), partition_id
        ), num_types

    def allocate_id_ranges(_: int, reader: GroupReader) -> Iterator[Columns]:
        requests = reader.all()
        counts, partition_ids, num_types = select(requests, np.lexsort(requests[1::-1]))
        offsets = lengths_to_offsets(num_types)[:-1]
        first_ids = lookup_values(
            counts, unigrams.counts, unigrams.first_ids, default=0
        )
        yield partition_ids, counts, first_ids + offsets - offsets[
            first_occurrence_indices(counts)
        ]

    def assign_word_ids(
        _: int, reader: GroupReader, range_reader: GroupReader
    ) -> Iterator[Columns]:
        hashes, counts = reader.all()
        hashes, counts = select((hashes, counts), np.argsort(counts, kind="stable"))
        rank_within_count = np.arange(len(counts)) - first_occurrence_indices(counts)
        yield hashes, lookup_values(
            counts, *range_reader.all(), default=0
        ) + rank_within_count

    requests = shuffle_groups(
        request_id_ranges, word_counts, layout=(INT, INT, INT), groups=num_partitions
    )
    id_ranges = shuffle_groups(
        allocate_id_ranges, requests, layout=(INT, INT), groups=num_partitions
    )
    return (
        map_groups(assign_word_ids, word_counts, id_ranges, layout=(HASH, INT)).stored(
            output_dir
        ),
        unigrams,
    )


def _tokenize(chunks: Blocks, vocabulary: Blocks, unknown_id: int) -> Blocks:
    num_partitions = vocabulary.groups

    def emit_requests(chunk_id: int, reader: GroupReader) -> Iterator[Columns]:
        hashes = pd.unique(_hash_tokens(reader.all()[2])[1])
        yield hashes % num_partitions, hashes, np.full(
            len(hashes), chunk_id
        ), np.arange(len(hashes))

    def lookup_word_ids(
        _: int, vocab_reader: GroupReader, request_reader: GroupReader
    ) -> Iterator[Columns]:
        vocab_columns = vocab_reader.all()
        for hashes, chunk_ids, indices in request_reader.batches():
            yield chunk_ids, indices, lookup_values(
                hashes, *vocab_columns, default=unknown_id
            )

    def encode_tokens(
        _: int, reader: GroupReader, response_reader: GroupReader
    ) -> Iterator[Columns]:
        ids, is_null_id, texts = reader.all()
        lengths, hashes = _hash_tokens(texts)
        indices, word_ids = response_reader.all()
        yield ids, is_null_id, lengths, word_ids[stable_argsort(indices)][
            pd.factorize(hashes)[0]
        ]

    requests = shuffle_groups(
        emit_requests, chunks, layout=(HASH, INT, INT), groups=num_partitions
    )
    responses = shuffle_groups(
        lookup_word_ids, vocabulary, requests, layout=(INT, INT), groups=chunks.groups
    )
    return map_groups(encode_tokens, chunks, responses, layout=_TOKEN_LAYOUT)


def _count_ngrams(tokens: Blocks, partitioner: NgramPartitioner, order: int) -> Blocks:
    def count_chunk_ngrams(_: int, reader: GroupReader) -> Iterator[Columns]:
        ngrams = _build_ngrams(*reader.all()[2:], order)
        ngram_counts = _sort_by_first_word(_sum_by_key(ngrams, np.ones_like(ngrams[0])))
        yield partitioner.part_of(ngram_counts[:-1]), *ngram_counts

    partial_counts = shuffle_groups(
        count_chunk_ngrams,
        tokens,
        layout=(INT,) * (order + 1),
        groups=partitioner.parts,
    )
    return map_groups(_merge_counts, partial_counts, layout=partial_counts.layout)


def _with_backoff_weights(
    counts: Blocks, discounts: Discounts, lower_model: KatzModel
) -> Blocks:
    """Add each context's total count and backoff weight, aggregating across partitions if salted."""
    partitioner = lower_model.partitioning
    unigrams = lower_model.unigrams
    context_size = lower_model.order
    inputs = (
        [counts]
        if context_size == 1
        else [counts, _lower_order_probabilities(counts, lower_model)]
    )
    sums_layout = (INT,) * (context_size + 1) + (FLOAT, FLOAT)

    def compute_terms(
        reader: GroupReader, lower_reader: GroupReader | None = None
    ) -> Columns:
        """Return each n-gram, its count, the amount discounted, and its lower-order probability."""
        *ngrams, ngram_counts = reader.all()
        lower_probs = (
            np.bincount(*lower_reader.all())
            if lower_reader
            else unigrams.probability(ngrams[1])
        )
        return (
            *ngrams,
            ngram_counts,
            ngram_counts - discounts.kept(ngram_counts),
            lower_probs.astype(FLOAT),
        )

    def emit_partial_sums(_: int, *readers: GroupReader) -> Iterator[Columns]:
        columns = compute_terms(*readers)
        columns = select(columns, partitioner.salts(columns[:context_size]) > 1)
        sums = _sum_by_key(columns[:context_size], *columns[-3:])
        yield partitioner.part(sums[:context_size], 0), *sums

    def merge_and_replicate_sums(_: int, reader: GroupReader) -> Iterator[Columns]:
        columns = reader.all()
        sums = _sum_by_key(columns[:context_size], *columns[-3:])
        num_salts = partitioner.salts(sums[:context_size]).astype(INT)
        sums = select(sums, segment_ids(num_salts))
        yield partitioner.part(
            sums[:context_size], concat_ranges(0, num_salts).astype(HASH)
        ), *sums

    def compute_weights(_: int, *readers: GroupReader) -> Iterator[Columns]:
        local_terms = compute_terms(*readers[:-1])
        salted_sums = readers[-1].all()
        # Placeholder rows ensure every partition of a salted context has it, with its global sums.
        zeros = np.zeros_like(salted_sums[0])
        placeholders = (
            *salted_sums[:context_size],
            zeros + unigrams.unknown,
            *[zeros] * 3,
        )
        columns = concatenate(placeholders, local_terms)
        totals, unseen_mass, lower_seen_mass = sums = _sum_by_key(
            columns[:context_size], *columns[-3:]
        )[-3:]
        for local_sum, global_sum in zip(sums, salted_sums[-3:]):
            local_sum[: len(global_sum)] = global_sum
        totals, unseen_mass = _reserve_unseen_mass(totals, unseen_mass)
        yield *columns[:-2], totals, unseen_mass / totals / (1 - lower_seen_mass)

    partial_sums = shuffle_groups(
        emit_partial_sums, *inputs, layout=sums_layout, groups=counts.groups
    )
    global_sums = shuffle_groups(
        merge_and_replicate_sums, partial_sums, layout=sums_layout, groups=counts.groups
    )
    return map_groups(
        compute_weights, *inputs, global_sums, layout=(*counts.layout, INT, FLOAT)
    )


def _lower_order_probabilities(counts: Blocks, lower_model: KatzModel) -> Blocks:
    """Return each n-gram's index in its partition and its probability with the first word dropped."""
    partitioner = lower_model.partitioning
    discounts = lower_model.discounts[-1]

    def emit_requests(partition_id: int, reader: GroupReader) -> Iterator[Columns]:
        _, *suffixes, ngram_counts = reader.all()
        partition_ids = np.full(len(ngram_counts), partition_id)
        indices = np.arange(len(ngram_counts))
        yield partitioner.part_of(suffixes), *suffixes, partition_ids, indices

    def lookup_probabilities(
        _: int, table_reader: GroupReader, request_reader: GroupReader
    ) -> Iterator[Columns]:
        for requests, probabilities, _ in _lookup_ngrams(
            table_reader, request_reader, discounts
        ):
            yield *requests[-2:], probabilities

    requests = shuffle_groups(
        emit_requests, counts, layout=counts.layout, groups=counts.groups
    )
    responses = shuffle_groups(
        lookup_probabilities,
        lower_model.tables[-1],
        requests,
        layout=(INT, FLOAT),
        groups=counts.groups,
    )
    return responses.stored()


def _reserve_unseen_mass(
    totals: np.ndarray, unseen_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a pseudocount for unseen words to contexts in which no count was discounted."""
    return totals + (unseen_mass == 0), unseen_mass + (unseen_mass == 0)


def _merge_counts(_: int, tallies: GroupReader) -> Iterator[Columns]:
    merged = empty_columns(tallies.layout)
    for batch in tallies.batches():
        *keys, counts = concatenate(merged, batch)
        merged = _sum_by_key(keys, counts)
    yield _sort_by_first_word(merged)


def _counts_of_counts(table: Blocks) -> dict[int, int]:
    def build_histogram(_: int, reader: GroupReader) -> Iterator[Columns]:
        yield np.unique(reader.all()[-1], return_counts=True)

    histograms = map_to_dataframe(
        build_histogram, table, schema={"count": pa.int64(), "types": pa.int64()}
    )
    return dict(histograms.groupBy("count").agg(F.sum("types")).collect())


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts, lower=True)
    return words.counts + 1, np.insert(words.hashes(), words.bounds[1:], _EOS_HASH)


def _build_ngrams(lengths: np.ndarray, word_ids: np.ndarray, order: int) -> Columns:
    positions = concat_ranges(0, lengths)
    eos_id = word_ids[-1]
    return [
        np.where(positions < lag, eos_id, np.roll(word_ids, lag))
        for lag in reversed(range(order))
    ]


def _hash_columns(columns: Columns) -> np.ndarray:
    key = np.zeros(len(columns[0]), HASH)
    for column in columns:
        key = mix64(key + column.view(HASH))
    return key


def _sum_by_key(keys: Columns, *value_columns: np.ndarray) -> Columns:
    """Group by ``keys`` and sum each value column, returning groups in order of first occurrence."""
    codes, unique_hashes = pd.factorize(_hash_columns(keys))
    key_indices = np.empty(len(unique_hashes), np.intp)
    key_indices[codes] = np.arange(len(codes))
    sums = (np.bincount(codes, values).astype(values.dtype) for values in value_columns)
    return [*select(keys, key_indices), *sums]


def _sort_by_first_word(columns: Columns) -> Columns:
    """Sort records by the first column to improve compression."""
    return select(columns, np.argsort(columns[0]))
