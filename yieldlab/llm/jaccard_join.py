"""An exact Jaccard self-join on word shingles with adaptive prefixes (Wang, Li and Feng, 2012).

Shingles are sorted by ascending document frequency. Two sets with a required overlap of ``o`` have
their first ``m`` common shingles within the first ``size - o + m`` of each. Each document uses the
``m`` with the lowest estimated cost: a longer prefix reads more postings, but only documents that
share ``m`` of its shingles need verification. A pair uses the smaller ``m`` of the two, and
verification compares the actual words rather than their hashes.

Identical texts are deduplicated into one node. Large near-duplicate clusters are first linked to one
representative per posting list, in linear time. The exhaustive join then runs in bounded tiles and
pairs only nodes that are not yet connected and that pass the size and prefix filters.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from yieldlab.functions.hashing import row_hash
from yieldlab.llm.arrays import (
    lengths_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    slices_by_weight,
    window_hashes,
)
from yieldlab.llm.blocks import (
    ROW_BITS,
    Columns,
    GroupReader,
    SizingSettings,
    chunk_documents,
    map_to_dataframe,
    select,
)
from yieldlab.llm.census import ApproxKeyCounter, count_duplicate_keys
from yieldlab.llm.stores import materialize, workspace
from yieldlab.llm.words import Words, text_digest, encode_utf8
from yieldlab.operators.components import connected_components
from yieldlab.operators.lookups import Lookup, join_lookup

_BYTES_PER_WORD = 7
# Shingles above this document frequency are equally poor prefix filters and are ordered by hash.
_MAX_FREQUENCY = 2**16
# Verifying this many shingles costs about as much as reading one posting.
_SHINGLE_COST_RATIO = 16
# Link to representatives while the exhaustive join would exceed this many pairs per posting.
_PAIR_COST_RATIO = 8
_TILE_BITS = 8

# One row per distinct text. ``prefix`` excludes the leading ``unique`` shingles, and ``text`` is
# null for nodes with an empty prefix.
_NODE_SCHEMA = {
    "node": pa.int64(),
    "doc_id": pa.int64(),
    "digest": pa.binary(),
    "size": pa.int64(),
    "unique": pa.int64(),
    "matches": pa.int64(),
    "prefix": pa.list_(pa.int64()),
    "text": pa.binary(),
}
_OUTPUT_COLUMNS = ("n_shingles", "component_id")


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. Documents match if their shingle Jaccard similarity is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80
    # Upper bound on the prefix matches a document can require. Does not affect the result.
    max_matches: int = 8
    sizing: SizingSettings = SizingSettings()


def assign_near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Only A-Z is lowercased. A text shorter than the shingle width is a single shingle, and long texts
    are not truncated. A null or wordless text has no shingles and forms its own component. The
    threshold is inclusive. Rows with null ids are matched normally but never supply a component id,
    and duplicate rows get the same result. Existing columns with the two output names are replaced
    and all others are preserved. Empty input produces empty output.
    """
    doc_id = col("row.doc_id").cast("long")
    return _with_groups(docs.drop(*_OUTPUT_COLUMNS), settings).select(
        "row.*",
        col("size").alias("n_shingles"),
        when(col("size") > 0, col("first_id")).otherwise(doc_id).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per ``assign_near_duplicate_groups`` group."""
    is_canonical = col("is_first_text") & col("row.doc_id").eqNullSafe(col("first_id"))
    canonical_rows = _with_groups(docs, settings).where(
        is_canonical | (col("size") == 0)
    )
    deduplicated = canonical_rows.groupBy("digest", "row.doc_id").agg(
        min_by("row", "tie").alias("row")
    )
    return deduplicated.select("row.*")


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``similarity`` for every matching pair of distinct texts.

    Each text is identified by its smallest id. A group of n near duplicates yields O(n^2) pairs.
    """
    with workspace(docs.sparkSession) as output_dir:
        nodes = _build_nodes(docs, settings)
        postings = _build_postings(nodes, None)
        paired = _cross_component_pairs(
            _join_posting_lists(postings, _build_posting_lists(postings)),
            settings.percent,
        )
        edges = _links(paired, _build_text_lookup(nodes), settings)
        id_lookup = Lookup.stored(nodes.select("node", "doc_id"))
        for side in "ab":
            edges = id_lookup.part(lambda df: df.toDF(side, f"id_{side}")).join_to(
                edges, [side]
            )
        first_id, second_id = (
            sort_array(array("id_a", "id_b"))[index] for index in range(2)
        )
        pairs = edges.select(
            first_id.alias("doc_id"), second_id.alias("other_id"), "similarity"
        )
        return materialize(pairs, output_dir)


def choose_match_counts(
    sizes: np.ndarray,
    shared_counts: np.ndarray,
    frequencies: np.ndarray,
    settings: JoinSettings,
) -> np.ndarray:
    """Return the lowest-cost prefix match count per set, given its shared shingles' frequencies.

    The cost model assumes candidates of the same size. Each candidate consumes one posting per
    required match, which bounds the number of candidates to verify.
    """
    min_overlap = _ceil_div(2 * settings.percent * sizes, 100 + settings.percent)
    match_limits = np.maximum(_ceil_div(settings.percent * sizes, 100), 1)
    choices = np.minimum(np.arange(1, settings.max_matches + 1)[:, None], match_limits)
    posting_offsets = lengths_to_offsets(frequencies - 1)
    starts = lengths_to_offsets(shared_counts)[:-1]
    postings = (
        posting_offsets[
            starts + np.clip(shared_counts - min_overlap + choices, 0, shared_counts)
        ]
        - posting_offsets[starts]
    )
    costs = postings + postings // choices * sizes / _SHINGLE_COST_RATIO
    return choices[costs.argmin(axis=0), np.arange(len(sizes))]


def _with_groups(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    with workspace(docs.sparkSession) as output_dir:
        nodes = _build_nodes(docs, settings)
        members = _with_component(nodes, _find_components(nodes, settings))
        min_member = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
        canonical_docs = (
            members.where(size("prefix") > 0).groupBy("component").agg(min_member)
        )
        groups = join_lookup(members, canonical_docs, ["component"], "left").select(
            "digest",
            "size",
            coalesce("first.doc_id", "doc_id").alias("first_id"),
            (coalesce("first.digest", "digest") == col("digest")).alias(
                "is_first_text"
            ),
        )
        groups = materialize(groups, output_dir)
    digest = text_digest(col("text")).alias("digest")
    keyed_docs = docs.select(
        struct("*").alias("row"), digest, row_hash(docs).alias("tie")
    )
    return join_lookup(keyed_docs, groups, ["digest"], "left")


def _build_nodes(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long"), encode_utf8(col("text")).alias("text")
    )
    texts = texts.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    chunks = chunk_documents(texts, settings.sizing)
    counter = ApproxKeyCounter(chunks.size() // _BYTES_PER_WORD, _MAX_FREQUENCY)
    percent = settings.percent
    width = settings.shingle_words

    def build_chunk_nodes(
        chunk_id: int, reader: GroupReader, count_reader: GroupReader
    ) -> Iterator[Columns]:
        ids, is_null_id, texts = reader.all()
        set_ids, shingles = _hash_shingle_sets(texts, width)
        frequencies = counter.counts(shingles, count_reader)
        sizes = np.bincount(set_ids, minlength=len(ids))
        shared_counts = np.bincount(set_ids[frequencies > 1], minlength=len(ids))
        unique_counts = sizes - shared_counts
        min_overlap = _ceil_div(percent * sizes, 100)
        shared_counts[shared_counts < min_overlap] = 0
        columns = select(
            (shingles, frequencies, set_ids),
            (frequencies > 1) & (shared_counts > 0)[set_ids],
        )
        shingles, frequencies, _ = select(columns, np.lexsort(columns))

        matches = choose_match_counts(sizes, shared_counts, frequencies, settings)
        prefix_lengths = np.clip(
            shared_counts - min_overlap + matches, 0, shared_counts
        )
        prefix_shingles = shingles[
            concat_ranges(lengths_to_offsets(shared_counts)[:-1], prefix_lengths)
        ].view(np.int64)
        yield (
            (chunk_id << ROW_BITS) + np.arange(len(ids)),
            pa.array(ids, mask=is_null_id),
            [hashlib.sha256(text).digest() for text in texts.to_pylist()],
            *(sizes, unique_counts, matches),
            pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths), prefix_shingles
            ),
            pc.if_else(prefix_lengths > 0, texts, None),
        )

    shingle_counts = count_duplicate_keys(
        counter, chunks, lambda columns: _hash_shingle_sets(columns[-1], width)[1]
    )
    return materialize(
        map_to_dataframe(build_chunk_nodes, chunks, shingle_counts, schema=_NODE_SCHEMA)
    )


def _find_components(nodes: DataFrame, settings: JoinSettings) -> Lookup | None:
    """Link nodes to representatives while cost-effective, then exhaustively join the remainder."""
    components = None
    edges = None
    pair_counts = []
    texts = _build_text_lookup(nodes)
    for iteration in count():
        postings = _build_postings(nodes, components)
        posting_lists = _build_posting_lists(postings)
        pair_estimate = F.sum(col("outsiders").cast("double") * col("length"))
        num_pairs, num_postings = posting_lists.rows.agg(
            pair_estimate, F.sum("length")
        ).first()
        if not num_pairs:
            return components
        pair_counts.append(num_pairs)
        has_stalled = len(pair_counts) > 2 and num_pairs > pair_counts[-2] / 2
        is_last = has_stalled or num_pairs <= _PAIR_COST_RATIO * num_postings
        postings = _join_posting_lists(postings, posting_lists)
        if is_last:
            paired = _cross_component_pairs(postings, settings.percent)
        else:
            paired = _representative_pairs(postings, iteration)
        new_edges = _links(paired, texts, settings).select("a", "b")
        if not new_edges.isEmpty():
            edges = new_edges if edges is None else edges.union(new_edges)
            components = connected_components(edges)
        if is_last:
            return components


def _build_text_lookup(nodes: DataFrame) -> Lookup:
    return Lookup(nodes.select("node", "text").dropna(), is_small=False)


def _with_component(nodes: DataFrame, components: Lookup | None) -> DataFrame:
    if components is None:
        return nodes.withColumn("component", col("node"))
    joined = components.join_to(nodes, ["node"], "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _build_postings(nodes: DataFrame, components: Lookup | None) -> DataFrame:
    position = (col("unique") + col("pos")).alias("position")
    entry = struct("node", "component", "size", "unique", "matches", position).alias(
        "entry"
    )
    exploded = _with_component(nodes, components).select("*", posexplode("prefix"))
    return exploded.select(col("col").alias("shingle"), entry)


def _build_posting_lists(postings: DataFrame) -> Lookup:
    """Summarize multi-component posting lists: length, largest component and postings outside it."""
    component_counts = postings.groupBy("shingle", "entry.component").count()
    posting_lists = component_counts.groupBy("shingle").agg(
        F.sum("count").alias("length"),
        F.max(struct("count", "component"))["component"].alias("main"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return Lookup.stored(posting_lists.where("outsiders > 0"))


def _join_posting_lists(postings: DataFrame, posting_lists: Lookup) -> DataFrame:
    is_outside_main = col("entry.component") != col("main")
    return posting_lists.join_to(postings, ["shingle"]).withColumn(
        "is_outsider", is_outside_main
    )


def _representative_pairs(postings: DataFrame, iteration: int) -> DataFrame:
    """Pair each posting list's representative with its postings from other components.

    The first iteration picks the text with the lowest fraction of unique shingles. Later iterations
    pick a pseudorandom node outside the list's largest component.
    """
    rank = ~col("is_outsider") if iteration else col("entry.unique") / col("entry.size")
    tiebreaker = xxhash64("entry.node", lit(iteration))
    representative = F.min(struct(rank, tiebreaker, "entry"))["entry"].alias("a")
    members = postings.select("shingle", col("entry").alias("b"))
    paired = join_lookup(
        members, postings.groupBy("shingle").agg(representative), ["shingle"]
    )
    return paired.where("a.component != b.component")


def _cross_component_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pair postings outside a list's largest component with its postings of compatible set sizes."""
    join_keys = ["shingle", "size"]
    entry = col("entry").withField("is_outsider", col("is_outsider"))
    postings = postings.select("shingle", "entry.size", entry.alias("entry"))
    sizes = collect_list(struct("size", col("count").alias("postings"))).alias("sizes")
    size_histograms = postings.groupBy(*join_keys).count().groupBy("shingle").agg(sizes)

    def is_compatible_size(bucket: Column) -> Column:
        return _is_in_prefix(
            col("entry"), bucket["size"], col("entry.matches"), percent
        )

    minority_postings = join_lookup(
        postings.where("entry.is_outsider"), size_histograms, ["shingle"]
    )
    probes = minority_postings.select(
        "shingle", "entry", inline(F.filter("sizes", is_compatible_size))
    )
    key_counts = Lookup.stored(
        probes.groupBy(*join_keys, "postings").agg(F.count("*").alias("probes"))
    )

    def assign_tiles(
        df: DataFrame, side: str, own_col: str, other_col: str
    ) -> DataFrame:
        max_own_tile, max_other_tile = (
            shiftright(col(name) - 1, _TILE_BITS) for name in (own_col, other_col)
        )
        return key_counts.join_to(df.select(*join_keys, "entry"), join_keys).select(
            *join_keys,
            pmod(xxhash64("entry.node"), max_own_tile + 1).alias(f"{own_col}_tile"),
            explode(sequence(lit(0), max_other_tile)).alias(f"{other_col}_tile"),
            col("entry").alias(side),
        )

    left = assign_tiles(probes, "a", "probes", "postings")
    right = assign_tiles(postings, "b", "postings", "probes")
    paired = left.join(right, [*join_keys, "probes_tile", "postings_tile"])
    return paired.where(
        "a.component != b.component AND (NOT b.is_outsider OR a.node < b.node)"
    )


def _is_in_prefix(
    entry: Column, other_size: Column, matches: Column, percent: int
) -> Column:
    """Check the size and prefix filters for ``matches`` matches against a set of ``other_size``."""
    numerator = percent * (entry["size"] + other_size) + 99 + percent
    min_overlap = call_function("div", numerator, lit(100 + percent))
    passes_size_filter = least(entry["size"], other_size) >= min_overlap
    return passes_size_filter & (
        entry["position"] < entry["size"] - min_overlap + matches
    )


def _links(paired: DataFrame, texts: Lookup, settings: JoinSettings) -> DataFrame:
    """Verify candidate pairs with enough prefix matches and return those that meet the threshold."""
    a = col("a")
    b = col("b")
    required_matches = least("a.matches", "b.matches")
    for entry, other in ((a, b), (b, a)):
        paired = paired.where(
            _is_in_prefix(entry, other["size"], required_matches, settings.percent)
        )
    # Pair order varies between posting lists, so normalize it to count all matches together.
    min_node = least("a.node", "b.node")
    max_node = greatest("a.node", "b.node")
    keys = {
        "a": min_node,
        "b": max_node,
        "asked": required_matches,
        "shingles": a["size"] + b["size"],
    }
    prefix_matches = paired.select(*(key.alias(name) for name, key in keys.items()))
    candidates = materialize(
        prefix_matches.groupBy(*keys).count().where("count >= asked")
    )

    # Batch pairs by their two node tiles, so each text is shuffled only once per batch.
    num_batches = settings.sizing.groups_for(
        32 * (candidates.agg(F.sum("shingles")).first()[0] or 0)
    )
    batch_id = pmod(
        xxhash64(*(shiftright(side, _TILE_BITS) for side in "ab")), lit(num_batches)
    )
    pairs = candidates.select(batch_id.alias("batch"), "a", "b").groupBy("batch")
    batch_nodes = candidates.select(
        batch_id.alias("batch"), explode(array("a", "b")).alias("node")
    )
    cogrouped = pairs.cogroup(
        texts.join_to(batch_nodes.distinct(), ["node"]).groupBy("batch")
    )
    schema = "a long, b long, similarity double"
    return materialize(
        cogrouped.applyInArrow(
            lambda left, right: _verify_pairs(left, right, settings), schema
        )
    )


def _verify_pairs(pairs: pa.Table, texts: pa.Table, settings: JoinSettings) -> pa.Table:
    words = Words.split(texts["text"].combine_chunks(), lower=True)
    padded, starts, set_ids = _pad_words(
        words.numbered()[0] + 1, words.counts, settings.shingle_words
    )
    shingles = np.zeros(len(starts), np.int64)
    for step in range(settings.shingle_words):
        shingles = pd.factorize(shingles * (len(padded) + 1) + padded[starts + step])[0]
    members = pd.Index(pd.unique(set_ids * len(starts) + shingles))
    set_ids, shingles = np.divmod(members.to_numpy(), len(starts))
    sizes = np.bincount(set_ids)

    node_index = pd.Index(texts["node"].to_numpy())
    a, b = (node_index.get_indexer(pairs[side].to_numpy()) for side in "ab")
    intersection = np.empty(len(a), np.int64)
    offsets = lengths_to_offsets(sizes)
    for batch in slices_by_weight(sizes[a], len(starts)):
        lengths = sizes[a[batch]]
        probe_keys = (
            b[batch].repeat(lengths) * len(starts)
            + shingles[concat_ranges(offsets[a[batch]], lengths)]
        )
        intersection[batch] = np.diff(
            lengths_to_offsets(members.get_indexer(probe_keys) >= 0)[
                lengths_to_offsets(lengths)
            ]
        )
    union = sizes[a] + sizes[b] - intersection
    scored_pairs = pa.table(
        {"a": pairs["a"], "b": pairs["b"], "similarity": intersection / union}
    )
    return scored_pairs.filter(100 * intersection >= settings.percent * union)


def _hash_shingle_sets(texts: pa.Array, width: int) -> Columns:
    """Return the text index and hash of each distinct shingle in each text."""
    words = Words.split(texts, lower=True)
    padded, starts, set_ids = _pad_words(words.hashes(), words.counts, width)
    shingles = window_hashes(padded, width)[starts]
    return select(
        (set_ids, shingles), ~pd.Index(shingles + mix64(set_ids)).duplicated()
    )


def _pad_words(words: np.ndarray, counts: np.ndarray, width: int) -> Columns:
    """Zero-pad each text so short texts fill a shingle.

    Return the padded words and each shingle's start offset and text index.
    """
    offsets = lengths_to_offsets(counts + width - 1)
    padded = np.zeros(offsets[-1], words.dtype)
    padded[concat_ranges(offsets[:-1], counts)] = words
    shingle_counts = np.maximum(counts - width + 1, counts > 0)
    return (
        padded,
        concat_ranges(offsets[:-1], shingle_counts),
        segment_ids(shingle_counts),
    )


def _ceil_div(numerator: np.ndarray, denominator: int) -> np.ndarray:
    return -(-numerator // denominator)
