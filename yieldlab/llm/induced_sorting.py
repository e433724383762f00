"""Build a shard's suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009), with priority queues instead of arrays and with LCP
induction as in Bingmann, Fischer and Osipov (2013).

A suffix is *L-type* if it is larger than the next suffix and *S-type* if it is smaller. An S-type
suffix that follows an L-type suffix is *LMS* (leftmost S-type). Given sorted LMS suffixes, an
ascending pass induces the order of all L-type suffixes, and a descending pass that of all S-type
suffixes. Running the same two passes on unsorted LMS suffixes sorts the LMS substrings. Their ranks
form a reduced text of at most half the length, whose suffix array orders the LMS suffixes.

Each pass processes batches of (key, position, payload) tuples. In the first pair of passes, the
payload is the index of the LMS suffix from which a suffix was induced. In the second, it is the LCP
with the preceding suffix, where 0 means "not yet computed" if their keys are equal. Tuples, texts
and LMS positions are all stored in a ``Spill`` to bound memory usage; a text that does not fit in
memory is re-read page by page.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from yieldlab.llm.arrays import stable_argsort
from yieldlab.llm.spill import BucketQueue, PagedArray, Spill

# Sort order within a key: suffixes induced from earlier buckets first, the pass's seeds last.
_QUEUED, _CHAINED, _SEED = range(3)


def sorted_suffixes(
    chunks: Iterable[np.ndarray], spill: Spill, max_lcp: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array of the concatenated byte chunks as (positions, LCP) batches.

    Each LCP is measured against the preceding suffix in sorted order and capped at ``max_lcp``.
    """
    counts = np.zeros(257, np.int64)

    def encode_symbols() -> Iterator[np.ndarray]:
        for chunk in chunks:
            counts[1:] += np.bincount(chunk, minlength=256)
            yield chunk.astype(np.uint16) + 1
        yield np.zeros(1)

    symbols = PagedArray(spill, np.uint16, encode_symbols())
    if symbols.length > 1:
        ranks = np.arange(0, symbols.length - 1, _bucket_length(symbols))
        splitters = np.searchsorted(np.cumsum(counts), ranks, side="right")
        for keys, positions, lcp in _sort_suffixes(
            _Text.of(symbols, splitters, len(counts)), max_lcp
        ):
            yield positions[keys > 0], lcp[keys > 0]
    symbols.free()


@dataclass(frozen=True)
class _Text:
    """Symbols ending in a unique 0 sentinel, with ``edges`` partitioning the alphabet into buckets.

    Each bucket holds either a single symbol or few enough suffixes to sort in memory.
    """

    symbols: PagedArray
    edges: np.ndarray

    @classmethod
    def of(
        cls, symbols: PagedArray, splitters: np.ndarray, alphabet_size: int
    ) -> "_Text":
        """Build a text bucketed by ``splitters``.

        Splitters are the first symbols of evenly spaced suffixes in sorted order.
        """
        return cls(
            symbols,
            np.unique(np.concatenate([[0, alphabet_size], splitters, splitters + 1])),
        )

    @property
    def spill(self) -> Spill:
        return self.symbols.spill

    @property
    def dtype(self) -> type:
        return np.int32 if self.symbols.length < 2**30 else np.int64

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.symbols.take(positions).astype(self.dtype, copy=False)

    def flipped(self, keys: np.ndarray) -> np.ndarray:
        """Complement keys within the alphabet to reverse their sort order."""
        return int(self.edges[-1]) - 1 - keys

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute LCPs of pairs of distinct suffixes by direct comparison, capped at ``limits``."""
        lcp = np.zeros_like(left)
        sentinel_pos = self.symbols.length - 1
        active, depth = np.flatnonzero(limits > 0), 0
        while len(active):
            width = min(4096 // len(active) + 1, 4 * depth + 4)
            offsets = np.arange(depth, depth := depth + width, dtype=self.dtype)[
                :, None
            ]
            left_pos, right_pos = (
                np.minimum(side[active] + offsets, sentinel_pos)
                for side in (left, right)
            )
            is_equal = self.symbols.take(left_pos) == self.symbols.take(right_pos)
            lcp[active] = active_lcp = np.where(is_equal, depth, offsets).min(axis=0)
            active = active.compress((active_lcp == depth) & (depth < limits[active]))
        return np.minimum(lcp, limits)


def _bucket_length(array: PagedArray) -> int:
    """Return the target bucket size, splitting short texts too to limit same-bucket induction."""
    return min(array.spill.batch_length, max(array.length // 16, 4096))


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift values right by one position, inserting ``fill_value`` at the start."""
    return np.concatenate([np.full(1, fill_value, values.dtype), values[:-1]])


def _sort_suffixes(text: _Text, max_lcp: int) -> Iterator[np.ndarray]:
    """Return all suffixes in sorted order as batches of (symbol, position, LCP) tuples."""
    induced = _induce_sort(text, _sort_lms_suffixes(text, max_lcp), max_lcp)
    return _reverse_tuples(text, (batch for batch, _, _ in induced), max_lcp)


def _sort_lms_suffixes(text: _Text, max_lcp: int) -> Iterator[np.ndarray]:
    lms_positions = PagedArray(text.spill, text.dtype, _find_lms_positions(text))
    reduced_text = _rank_lms_substrings(text, lms_positions)
    if reduced_text.edges[-1] == lms_positions.length:
        sorted_batches = _sort_distinct(reduced_text)
    else:
        # Each LMS substring spans at least two symbols, so the LCP cap can be halved.
        sorted_batches = _sort_suffixes(reduced_text, (max_lcp + 1) // 2)
    prev_position = 0
    for _, lms_indices, reduced_lcp in sorted_batches:
        positions = lms_positions.take(lms_indices)
        lcp = np.minimum(
            lms_positions.take(lms_indices + reduced_lcp) - positions, max_lcp
        )
        remaining = np.where(lcp > 0, max_lcp - lcp, 0)
        lcp += text.common_prefix(
            positions + lcp, _shift_right(positions, prev_position) + lcp, remaining
        )
        prev_position = positions[-1]
        yield np.stack([text.at(positions), positions, lcp])
    reduced_text.symbols.free()
    lms_positions.free()


def _find_lms_positions(text: _Text) -> Iterator[np.ndarray]:
    """Yield LMS positions: the starts of equal-symbol runs smaller than both adjacent runs."""
    symbols = np.empty(0, text.symbols.dtype)
    starts = np.empty(0, text.dtype)
    for offset, batch in text.symbols.batches():
        symbols = np.concatenate([symbols[-2:], batch])
        starts = np.concatenate(
            [starts[-2:], offset + np.arange(len(batch), dtype=text.dtype)]
        )
        is_run_start = np.append(True, symbols[1:] != symbols[:-1])
        symbols = symbols[is_run_start]
        starts = starts[is_run_start]
        yield starts[1:-1].compress(
            (symbols[1:-1] < symbols[:-2]) & (symbols[1:-1] < symbols[2:])
        )
    yield np.array([text.symbols.length - 1])


def _rank_lms_substrings(text: _Text, lms_positions: PagedArray) -> _Text:
    """Build the reduced text by replacing each LMS substring with its rank."""
    seeds = (
        np.stack(
            [text.at(batch), batch, offset + np.arange(len(batch), dtype=text.dtype)]
        )
        for offset, batch in lms_positions.batches()
    )
    descending_lms = (
        batch.compress(~(is_seed | induces), axis=1)
        for batch, is_seed, induces in _induce_sort(text, seeds, None)
    )
    splitters, stride, rank = [], _bucket_length(lms_positions), -1

    def assign_ranks() -> Iterator[np.ndarray]:
        nonlocal rank
        num_ranked = prev_position = prev_length = 0
        for _, positions, next_lms in _reverse_tuples(text, descending_lms, None):
            lengths = np.maximum(lms_positions.take(next_lms) - positions, 0) + 1
            limits = np.where(lengths == _shift_right(lengths, prev_length), lengths, 0)
            lcp = text.common_prefix(
                positions, _shift_right(positions, prev_position), limits
            )
            ranks = rank + np.cumsum(lcp < lengths, dtype=text.dtype)
            splitters.extend(ranks[-num_ranked % stride :: stride])
            num_ranked, rank = num_ranked + len(ranks), int(ranks[-1])
            prev_position, prev_length = positions[-1], lengths[-1]
            yield np.stack(
                [np.where(next_lms, next_lms, lms_positions.length) - 1, ranks]
            )

    in_text_order = _permute_by_key(text.spill, assign_ranks(), lms_positions.length)
    symbols = PagedArray(text.spill, text.dtype, (ranks for _, ranks in in_text_order))
    return _Text.of(symbols, np.array(splitters), rank + 1)


def _sort_distinct(text: _Text) -> Iterator[np.ndarray]:
    """Sort suffixes in the base case: all symbols are unique, so each is its suffix's rank."""
    tuples = (
        np.stack(
            [
                batch,
                offset + np.arange(len(batch), dtype=batch.dtype),
                np.zeros_like(batch),
            ]
        )
        for offset, batch in text.symbols.batches()
    )
    return _permute_by_key(text.spill, tuples, text.symbols.length)


def _permute_by_key(
    spill: Spill, batches: Iterable[np.ndarray], count: int
) -> Iterator[np.ndarray]:
    """Yield tuples in key order. The keys must be a permutation of ``range(count)``."""
    edges = np.append(np.arange(0, count, spill.batch_length), count)
    queue = BucketQueue(spill, edges)
    for batch in batches:
        queue.push(batch)
    for bucket, min_key in enumerate(edges[:-1]):
        (tuples,) = queue.drain(bucket)
        order = np.empty(tuples.shape[1], np.intp)
        order[tuples[0] - min_key] = np.arange(len(order))
        yield tuples.take(order, axis=1)


def _reverse_tuples(
    text: _Text, batches: Iterable[np.ndarray], max_lcp: int | None
) -> Iterator[np.ndarray]:
    """Reverse the tuples, complementing keys to keep them ascending and realigning any LCPs."""
    handles = [text.spill.put(batch[:, ::-1]) for batch in batches if batch.size]
    carry = 0
    for handle in reversed(handles):
        keys, positions, payload = text.spill.pop(handle)
        if max_lcp is not None:
            payload, carry = _shift_right(payload, carry), payload[-1]
        yield np.stack([text.flipped(keys), positions, payload])


def _induce_sort(
    text: _Text, lms_seeds: Iterable[np.ndarray], max_lcp: int | None
) -> Iterator[tuple]:
    ascending = _InductionPass(text, False, max_lcp).run(lms_seeds)
    l_suffixes = (batch.compress(~is_seed, axis=1) for batch, is_seed, _ in ascending)
    return _InductionPass(text, True, max_lcp).run(
        _reverse_tuples(text, l_suffixes, max_lcp)
    )


@dataclass(frozen=True)
class _InductionPass:
    """One induction pass over the buckets. Descending passes complement keys so they still ascend.

    If ``limit`` is set, payloads are LCPs capped at it; otherwise they are propagated unchanged.
    """

    text: _Text
    is_downwards: bool
    limit: int | None

    def run(self, seeds: Iterable[np.ndarray]) -> Iterator[tuple]:
        """Yield seeds and induced suffixes in order, as (tuples, is_seed, induces) batches."""
        text = self.text
        edges = text.edges[-1] - text.edges[::-1] if self.is_downwards else text.edges
        induced_queue = BucketQueue(text.spill, edges)
        seed_queue = BucketQueue(text.spill, edges)
        for seed_batch in seeds:
            seed_queue.push(seed_batch)
        prev_suffix = -1, 0
        for batch, is_seed in self._waves(induced_queue, seed_queue, edges.tolist()):
            if self.limit is not None:
                self._complete_prefixes(batch, *prev_suffix)
                prev_suffix = batch[:2, -1]
            keys, positions = self._predecessors(batch[1])
            induces = keys >= batch[0] + is_seed
            if len(sources := np.flatnonzero(induces)):
                sources = sources[stable_argsort(keys[sources])]
                keys = keys[sources]
                positions = positions[sources]
                induced_queue.push(
                    np.stack([keys, positions, self._inherit(batch, sources, keys)])
                )
            yield batch, is_seed, induces

    def _waves(
        self, induced_queue: BucketQueue, seed_queue: BucketQueue, edges: list[int]
    ) -> Iterator[tuple]:
        """Yield batches in final order: no suffix induced later can sort between their tuples."""
        for bucket, (low, high) in enumerate(zip(edges, edges[1:])):
            batches = (
                (batch, np.full(batch.shape[1], queue is seed_queue))
                for queue in (induced_queue, seed_queue)
                for batch in queue.drain(bucket)
            )
            if high == low + 1:
                yield from batches
            elif parts := list(batches):
                yield self._sort_bucket(
                    *(np.concatenate(part, -1) for part in zip(*parts)), high
                )

    def _predecessors(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and positions one symbol to the left, wrapping around to the sentinel."""
        positions = positions - 1
        positions[positions < 0] = self.text.symbols.length - 1
        symbols = self.text.at(positions)
        return (self.text.flipped(symbols) if self.is_downwards else symbols), positions

    def _complete_prefixes(
        self, batch: np.ndarray, prev_key: int, prev_position: int
    ) -> None:
        """Fill in LCPs by directly comparing the few neighbours not induced by the same batch."""
        keys, positions, lcp = batch
        missing = np.flatnonzero((keys == _shift_right(keys, prev_key)) & (lcp == 0))
        neighbours = _shift_right(positions, prev_position)[missing]
        limits = np.full(len(missing), self.limit)
        lcp[missing] = self.text.common_prefix(positions[missing], neighbours, limits)

    def _inherit(
        self, batch: np.ndarray, sources: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Derive the payloads of induced suffixes from their source suffixes.

        Adjacent induced suffixes with the same key have an LCP one greater than their sources.
        """
        if self.limit is None:
            return batch[2][sources]
        lcp = np.zeros_like(keys)
        if len(pair_starts := np.flatnonzero(keys[1:] == keys[:-1])):
            batch_lcp = batch[2].astype(np.min_scalar_type(self.limit))
            source_lcp = _range_minima(
                batch_lcp, sources[pair_starts] + 1, sources[pair_starts + 1] + 1
            )
            lcp[pair_starts + 1] = np.minimum(source_lcp, self.limit - 1) + 1
        return lcp

    def _sort_bucket(self, tuples: np.ndarray, is_seed: np.ndarray, high: int) -> tuple:
        """Sort a multi-key bucket, including the suffix chains induced within it."""
        num_input = tuples.shape[1]
        levels = [tuples]
        successors = [np.arange(num_input)]
        offset, min_keys = 0, tuples[0] + is_seed
        while levels[-1].size:
            _, positions, payload = levels[-1]
            keys, positions = self._predecessors(positions)
            in_bucket = np.flatnonzero((keys >= min_keys) & (keys < high))
            levels.append(
                np.stack([keys[in_bucket], positions[in_bucket], payload[in_bucket]])
            )
            successors.append(offset + in_bucket)
            offset = offset + len(keys)
            min_keys = keys[in_bucket]
        tuples = np.concatenate(levels, axis=1)
        successor = np.concatenate(successors)
        if self.limit is not None:
            tuples[2, num_input:] = 0

        kinds = np.full(len(successor), _CHAINED)
        kinds[:num_input] = np.where(is_seed, _SEED, _QUEUED)
        sort_keys = 3 * tuples[0].astype(np.int64) + kinds
        order = stable_argsort(sort_keys)
        ranks = np.empty_like(successor)
        ranks[order] = np.arange(len(order))
        # Chained suffixes with equal keys start tied. Break ties by prefix doubling along chains.
        ranks[num_input:] = np.searchsorted(sort_keys[order], sort_keys[num_input:])
        for _ in range((len(levels) - 2).bit_length()):
            base_keys = ranks[num_input:] * len(ranks)
            pair_keys = base_keys + ranks[successor[num_input:]]
            ordered = np.sort(pair_keys)
            ranks[num_input:] += np.searchsorted(ordered, pair_keys) - np.searchsorted(
                ordered, base_keys
            )
            successor[num_input:] = successor[successor[num_input:]]
        order[ranks] = np.arange(len(order))
        return tuples.take(order, axis=1), kinds[order] == _SEED


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries with a sparse table. All ranges must be non-empty."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty((levels.max() + 1, len(values)), values.dtype)
    table[0] = values
    for level, half in enumerate(2 ** np.arange(levels.max())):
        np.minimum(
            table[level, :-half], table[level, half:], out=table[level + 1, :-half]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + ends - (1 << levels))
    )
