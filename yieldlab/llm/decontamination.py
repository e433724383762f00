"""Detect benchmark contamination in documents with SimHash (Charikar, 2002) and exact verification.

Each text is scanned with an item-sized sliding window and a stride of one word. A window's
fingerprint is the sign of the weighted bit votes of its shingles, computed from prefix sums.
Candidates are retrieved by multi-index hashing (Norouzi, Punjani and Fleet, 2012): fingerprints are
split into four blocks, and items are indexed under every value within a quarter of the Hamming
radius of each block. Two fingerprints within the radius must be that close in at least one block,
so the lookup has no false negatives. Each candidate is then verified by the weighted Jaccard
similarity of the actual shingles.

Items of similar length share a window size and are indexed by their first and last windows.
A text shorter than a window is looked up by the fingerprint of all its shingles.
Matching ignores case and ASCII punctuation. A shingle's weight increases with its length, because
longer words tend to be rarer.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from yieldlab.llm.arrays import (
    lengths_to_offsets,
    segment_ids_at,
    concat_ranges,
    to_bytes_and_offsets,
    slices_by_weight,
    window_hashes,
)
from yieldlab.llm.stores import materialize
from yieldlab.llm.words import Words, text_digest, encode_utf8
from yieldlab.operators.lookups import join_lookup
from yieldlab.sources.literals import create_empty_df

_BLOCKS, _BLOCK_VALUES = 4, 2**16
_LETTERS_PER_WEIGHT, _MAX_WEIGHT = 8, 7
_CACHED_WINDOWS = 4096
_SCAN_BATCH_BYTES = 2**19
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_MATCH_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "first_word": pa.int64(),
    }
)
_OUTPUT_COLUMNS = ("contaminated", "matches")


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark items against documents."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    # Maximum Hamming distance for a candidate; None derives it from ``min_similarity``.
    radius: int | None = None
    # Maximum ratio of item length to window size; 1 uses a separate window size per length.
    size_step: float = 1.15
    # Target size of a batch of benchmark items. The corpus is scanned once per batch.
    block_bytes: int = 2**20

    def search_radius(self) -> int:
        """Return ``radius`` if set, otherwise derive a Hamming radius from ``min_similarity``.

        The default is the expected distance plus two standard deviations. Each bit differs with
        probability equal to the angle between the two windows divided by pi. At a similarity of 0.8
        the mean is 9.7 bits and the standard deviation is 2.9, so the radius is 15.
        """
        if self.radius is not None:
            return self.radius
        flip_prob = (
            math.acos(2 * self.min_similarity / (1 + self.min_similarity)) / math.pi
        )
        return round(64 * flip_prob + 2 * math.sqrt(64 * flip_prob * (1 - flip_prob)))


def flag_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Match each ``text`` against the benchmark and add ``contaminated`` and ``matches`` columns.

    Each match holds the ``item_id`` and the ``similarity`` and ``first_word`` of the best window,
    with ties broken by earliest position. Items shorter than a shingle must match in full, items
    with no words never match, and a null ``item_id`` is reported as null. Verbatim items are always
    found; an edited item is missed in the rare case that none of its fingerprints is within the
    search radius.

    Null and empty texts are not flagged, and long texts are not truncated. Matching depends only on
    the text, so null ids and duplicate rows are allowed. Existing ``contaminated`` and ``matches``
    columns are overwritten, and all other columns are preserved. Empty input gives empty output,
    and an empty benchmark flags no documents.
    """
    digest_col = text_digest(col("text")).alias("digest")
    texts_df = docs_df.select(digest_col, encode_utf8(col("text")).alias("text"))
    match_dfs = [
        create_empty_df(docs_df.sparkSession, from_arrow_schema(_MATCH_SCHEMA))
    ]
    for item_batch in _batch_benchmark_items(benchmark_df, settings.block_bytes):
        match_dfs.append(materialize(_find_matches(texts_df, item_batch, settings)))

    match_col = struct("item_id", "similarity", "first_word")
    matches_by_text = reduce(DataFrame.union, match_dfs).groupBy("digest")
    matches_by_text = matches_by_text.agg(
        sort_array(collect_set(match_col)).alias("matches")
    )
    keyed_df = docs_df.drop(*_OUTPUT_COLUMNS).select(
        struct("*").alias("row"), digest_col
    )
    return join_lookup(keyed_df, matches_by_text, ["digest"], "left").select(
        "row.*",
        isnotnull("matches").alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
    )


def simhashes(
    hashes: np.ndarray, weights: np.ndarray, sizes: Sequence[int]
) -> list[np.ndarray]:
    """Compute the SimHash of every sliding window of shingles, one array per window size."""
    chunks_by_size = [[np.empty(0, np.uint8)] for _ in sizes]
    step = max(_CACHED_WINDOWS, *sizes)
    for start in range(0, len(hashes), step):
        chunk = slice(start, start + step + max(sizes) - 1)
        lane_dtype = np.int16 if len(hashes[chunk]) * _MAX_WEIGHT < 2**15 else np.int32
        sums = np.zeros((len(hashes[chunk]) + 1, 64), lane_dtype)
        sums[1:] = np.unpackbits(hashes[chunk].view(np.uint8)).reshape(-1, 64)
        # Lanes cannot overflow, so multiply and sum several at once as a packed int64 (SWAR).
        packed = sums.view(np.int64)
        packed[1:] *= weights[chunk, None]
        np.cumsum(packed, axis=0, out=packed)
        sums += sums - lengths_to_offsets(weights[chunk]).astype(lane_dtype)[:, None]
        for fingerprints, size in zip(chunks_by_size, sizes):
            fingerprints.append(np.packbits(sums[size:][:step] > sums[:-size][:step]))
    return [
        np.concatenate(fingerprints).view(np.uint64) for fingerprints in chunks_by_size
    ]


class HammingIndex:
    """Multi-index hash tables for finding all fingerprints within Hamming distance ``radius``."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        for block in self._blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            offsets = lengths_to_offsets(
                np.bincount(keys, minlength=_BLOCK_VALUES)
            ).astype(np.int32)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self.tables.append((np.diff(offsets) > 0, offsets, entries))

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the radius."""
        pairs = set()
        for block, (is_occupied, offsets, entries) in zip(
            self._blocks(queries), self.tables
        ):
            active = np.flatnonzero(is_occupied.take(block))
            keys = block.take(active).astype(np.intp)
            cursors = offsets.take(keys)
            ends = offsets.take(keys + 1)
            while len(active):
                entry_ids = entries.take(cursors)
                distances = np.bitwise_count(
                    queries.take(active) ^ self.fingerprints.take(entry_ids)
                )
                hits = np.flatnonzero(distances <= self.radius)
                pairs.update(zip(active[hits].tolist(), entry_ids[hits].tolist()))
                remaining = np.flatnonzero(cursors + 1 < ends)
                active = active[remaining]
                cursors = cursors[remaining] + 1
                ends = ends[remaining]
        return pairs

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


def weighted_shingles(words: Sequence[bytes], width: int) -> Counter:
    """Return the total weight of each distinct shingle."""
    counts = Counter(zip(*(words[offset:] for offset in range(width))))
    weights = _shingle_weights(
        np.array([sum(map(len, shingle)) for shingle in counts], np.int64)
    )
    return Counter(dict(zip(counts, (weights * list(counts.values())).tolist())))


def weighted_jaccard(left: Counter, right: Counter) -> float:
    """Return the weighted Jaccard similarity: sum of minimum weights / sum of maximum weights."""
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (left.total() + right.total() - overlap)


def _shingle_weights(lengths: np.ndarray) -> np.ndarray:
    return np.minimum(lengths // _LETTERS_PER_WEIGHT + 1, _MAX_WEIGHT)


def _normalize_and_tokenize(texts: pa.Array) -> Words:
    casefolded = (
        text.decode(errors="replace").casefold().encode() for text in texts.to_pylist()
    )
    return Words.split(
        pa.array(
            [text.translate(_PUNCTUATION_TO_SPACE) for text in casefolded], pa.binary()
        )
    )


def _hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(words.ends - words.starts)
    return window_hashes(words.hashes(), width), _shingle_weights(
        offsets[width:] - offsets[:-width]
    )


def _segment_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each shingle segment defined by ``starts`` and ``sizes``."""
    fingerprints = np.empty(len(starts), np.uint64)
    for size in np.unique(sizes).tolist():
        size_mask = sizes == size
        indices = concat_ranges(starts[size_mask], sizes[size_mask])
        fingerprints[size_mask] = simhashes(hashes[indices], weights[indices], [size])[
            0
        ][::size]
    return fingerprints


def _slice_words(words: Words, start: int, stop: int) -> list[bytes]:
    return words.data[words.starts[start] : words.ends[stop - 1]].tobytes().split()


class _BenchmarkIndex:
    """Hamming indexes, one per window size, over a batch's items with the same shingle width."""

    def __init__(
        self, words: Words, items: np.ndarray, width: int, settings: MatchSettings
    ):
        self.words = words
        self.lengths = words.counts
        self.width = width
        # Window size -> (item index, word offset within the item) for each indexed window.
        self.windows: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item_idx in items.tolist():
            num_shingles, size = self.lengths[item_idx] - width + 1, 1
            while (next_size := int(size * settings.size_step) + 1) <= num_shingles:
                size = next_size
            self.windows[size] += [
                (item_idx, offset) for offset in {0, num_shingles - size}
            ]
        hashes, weights = _hash_shingles(words, width)
        # Window size -> minimum total weight of an indexed window.
        self.lightest: dict[int, int] = {}
        self.indexes = []
        self.min_similarity = settings.min_similarity
        cum_weights = lengths_to_offsets(weights)
        for size, windows in self.windows.items():
            starts = np.array(
                [words.bounds[item_idx] + offset for item_idx, offset in windows]
            )
            fingerprints = _segment_fingerprints(
                hashes, weights, starts, np.full(len(starts), size)
            )
            self.indexes.append(HammingIndex(fingerprints, settings.search_radius()))
            self.lightest[size] = (
                cum_weights[starts + size] - cum_weights[starts]
            ).min()

    def similarities(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, first word, exact similarity) for each candidate.

        Candidates for the same text and item are ordered by word position.
        """
        for (text_idx, item_idx), starts in self._candidates(words).items():
            item_words = _slice_words(
                self.words, *self.words.bounds[item_idx : item_idx + 2]
            )
            item_shingles = weighted_shingles(item_words, self.width)
            low, high = words.bounds[text_idx : text_idx + 2]
            for start in sorted(starts):
                window = _slice_words(
                    words, max(start, low), min(start + self.lengths[item_idx], high)
                )
                similarity = weighted_jaccard(
                    item_shingles, weighted_shingles(window, self.width)
                )
                yield text_idx, item_idx, max(start - low, 0), similarity

    def _candidates(self, words: Words) -> dict[tuple[int, int], set[int]]:
        """Map (text index, item index) to the item start positions implied by fingerprint hits."""
        candidates = defaultdict(set)
        shingles = _hash_shingles(words, self.width)
        fingerprints = simhashes(*shingles, list(self.windows))
        for (size, windows), index, queries in zip(
            self.windows.items(), self.indexes, fingerprints
        ):
            for position, entry_id in index.search(queries):
                (item_idx, offset), text_idx = windows[entry_id], int(
                    segment_ids_at(words.bounds, position)
                )
                if position + size + self.width - 1 <= words.bounds[text_idx + 1]:
                    candidates[text_idx, item_idx].add(position - offset)
        for text_idx, item_idx in self._short_candidates(words, *shingles):
            candidates[text_idx, item_idx].add(words.bounds[text_idx])
        return candidates

    def _short_candidates(
        self, words: Words, hashes: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (text index, item index) candidates for texts shorter than the item's window.

        These texts are fingerprinted whole. A text with less than ``min_similarity`` times an
        item's weight cannot reach the threshold, so it is safe to prune.
        """
        sizes = words.counts - self.width + 1
        short_texts = np.flatnonzero((sizes > 0) & (sizes < max(self.windows)))
        starts = words.bounds[short_texts]
        sizes = sizes[short_texts]
        cum_weights = lengths_to_offsets(weights)
        fingerprints = _segment_fingerprints(hashes, weights, starts, sizes)
        text_weights = cum_weights[starts + sizes] - cum_weights[starts]
        for (size, windows), index in zip(self.windows.items(), self.indexes):
            meets_min_weight = text_weights / self.lightest[size] >= self.min_similarity
            eligible = np.flatnonzero((sizes < size) & meets_min_weight)
            for query_idx, entry_id in index.search(fingerprints[eligible]):
                yield int(short_texts[eligible[query_idx]]), windows[entry_id][0]


def _batch_benchmark_items(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield non-empty items in batches of about ``block_bytes``, regardless of partitioning."""
    items_df = benchmark_df.select(
        col("item_id").cast("long"), encode_utf8(col("text")).alias("text")
    )
    batch, num_bytes = [], 0
    for item in items_df.where(length("text") > 0).toLocalIterator():
        batch.append(item)
        if (num_bytes := num_bytes + len(item.text)) >= block_bytes:
            yield batch
            batch, num_bytes = [], 0
    if batch:
        yield batch


def _find_matches(
    texts_df: DataFrame, items: list[Row], settings: MatchSettings
) -> DataFrame:
    item_ids = [item.item_id for item in items]
    item_texts = pa.array([item.text for item in items])

    def match_batch(
        batch: pa.RecordBatch, indexes: list[_BenchmarkIndex]
    ) -> pa.RecordBatch:
        words = _normalize_and_tokenize(batch["text"])
        best = {}
        for index in indexes:
            for text_idx, item_idx, first_word, similarity in index.similarities(words):
                if (text_idx, item_idx) not in best or similarity > best[
                    text_idx, item_idx
                ]["similarity"]:
                    best[text_idx, item_idx] = {
                        "similarity": similarity,
                        "first_word": first_word,
                    }
        rows = [
            {
                "digest": batch["digest"][text_idx].as_py(),
                "item_id": item_ids[item_idx],
                **match,
            }
            for (text_idx, item_idx), match in best.items()
            if match["similarity"] >= settings.min_similarity
        ]
        return pa.RecordBatch.from_pylist(rows, _MATCH_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _normalize_and_tokenize(item_texts)
        widths = np.minimum(words.counts, settings.shingle_words)
        indexes = [
            _BenchmarkIndex(words, np.flatnonzero(widths == width), width, settings)
            for width in np.unique(widths[widths > 0]).tolist()
        ]
        for batch in batches:
            for chunk in slices_by_weight(
                np.diff(to_bytes_and_offsets(batch["text"])[1]), _SCAN_BATCH_BYTES
            ):
                yield match_batch(batch[chunk], indexes)

    return texts_df.mapInArrow(scan_partition, from_arrow_schema(_MATCH_SCHEMA))
