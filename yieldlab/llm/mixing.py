"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

All documents in a source have the same expected, usually fractional, number of copies. Each gets
the integer part, and the fractional parts are rounded pairwise: probability mass, measured in
words, is transferred at random until one of the two is rounded up or down. This preserves each
document's expectation and the pair's sum, so a source misses its target by less than one document.

Pairings follow a binary tree over the document hashes. Each task rounds a lower subtree and passes
at most one unresolved document to the next level. The result depends on the rows and the seed, but
not on the subtree size, partitioning or task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    inline,
    isnull,
    least,
    lit,
    log2,
    row_number,
    struct,
    try_divide,
    when,
)

from yieldlab.functions.hashing import row_hash
from yieldlab.functions.quoting import quoted
from yieldlab.llm.arrays import mix64, uniform
from yieldlab.llm.crowds import split_skewed_groups
from yieldlab.llm.words import split_words
from yieldlab.operators.lookups import join_lookup
from yieldlab.operators.ordered import running_totals
from yieldlab.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Mass is stored as a fixed-point word count, which keeps all transfers exact.
_UNITS_PER_WORD = 2**20
_OUTPUT_COLUMNS = ("size", "source_size", "target", "copies")


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that applies ``weights`` and gives unlisted sources zero weight."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    weight = coalesce(*cases, lit(0.0))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        sort_key = struct(isnull("source"), "source")
        keyed_df = sources.withColumns({"name": sort_key, "n": lit(1)})
        weight_index = ((col("n_so_far") - 1) % len(weights)).cast("int")
        weight = get(lit(list(weights)), weight_index).alias("weight")
        return running_totals(keyed_df, [], "name", ["n"]).select(
            *sources.columns, weight
        )

    return add_weights


def assign_copies(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    subtree_bits: int = 10,
) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target`` and ``copies`` columns.

    A budget of ``share`` times the total word count is split among sources by weight. Each source
    is capped at ``max_copies`` times its size, and the excess is redistributed to the others. Each
    task rounds about ``2**subtree_bits`` rows.

    Null is treated as a regular source. Texts that are null or have no words get size 0 and no
    copies, and long texts are never split. IDs are not interpreted. Duplicate rows are counted
    individually, and their copy counts differ by at most one. Existing columns with the four output
    names are replaced and all others are preserved. Empty input produces empty output.
    """
    docs = docs.drop(*_OUTPUT_COLUMNS)
    keyed_df = docs.select(
        struct("*").alias("row"),
        row_hash(docs, 2 * seed).alias("key"),
        row_hash(docs, 2 * seed + 1).alias("check"),
    )
    # Wrap the source in a struct to make the join null-safe.
    source = struct(col("row.source").cast("string").alias("source")).alias("group")
    size = F.size(split_words(col("row.text"))).cast("long").alias("size")
    units = materialize(
        keyed_df.groupBy("key", "check", source, size).agg(count("*").alias("rows"))
    )
    keyed_df = split_skewed_groups(
        keyed_df, ["key", "check"], units.withColumnRenamed("rows", "count")
    )

    sources = units.groupBy("group").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        ceil(log2(count("*"))).alias("height"),
    )
    sources = materialize(weight_fn(sources.withColumn("source", col("group.source"))))
    units = join_lookup(units, _with_targets(sources, share, max_copies), ["group"])

    sampling_rate = least(col("target") / col("source_size"), lit(max_copies))
    expected = when(col("size") > 0, sampling_rate * col("rows")).otherwise(0.0)
    capacity = col("size") * _UNITS_PER_WORD
    units = units.withColumns(
        {
            "whole": floor(expected),
            "capacity": capacity,
            "mass": floor(expected % 1 * capacity + 0.5),
        }
    )
    (height,) = sources.agg(F.max("height")).first()
    rounded_df = _round_hierarchically(units, height or 0, subtree_bits).select(
        "key",
        "check",
        "rows",
        *_OUTPUT_COLUMNS[:-1],
        (col("whole") + (col("mass") > 0).cast("int")).alias("total"),
    )
    window_spec = Window.partitionBy("key", "check", "before").orderBy("key")
    duplicate_index = col("before") + row_number().over(window_spec) - 1
    copies = (
        floor((col("total") + duplicate_index) / col("rows"))
        .cast("int")
        .alias("copies")
    )
    return join_lookup(keyed_df, rounded_df, ["key", "check"]).select(
        "row.*", *_OUTPUT_COLUMNS[:-1], copies
    )


def explode_copies(assigned_df: DataFrame) -> DataFrame:
    """Build the mix by emitting each row of the ``assign_copies`` output ``copies`` times."""
    row = struct(*map(quoted, assigned_df.drop(*_OUTPUT_COLUMNS).columns))
    return assigned_df.select(inline(array_repeat(row, col("copies"))))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Compute source targets by water-filling: uncapped sources absorb the remaining budget."""
    max_words = col("source_size") * float(max_copies)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        remaining = F.sum("source_size") * share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        (candidate,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if candidate is None or candidate <= words_per_weight:
            target = least(max_words, weight * words_per_weight).alias("target")
            return sources.select("group", "source_size", "height", target)
        words_per_weight = candidate


def _round_hierarchically(
    units: DataFrame, height: int, subtree_bits: int
) -> DataFrame:
    """Round each unit's ``mass`` to either 0 or its ``capacity``, processing the tree bottom-up."""
    is_fractional = (col("mass") > 0) & (col("mass") < col("capacity"))
    rounded_dfs = []
    for level in range(subtree_bits, max(height, 1) + subtree_bits, subtree_bits):
        prefix_bits = col("height") - level
        subtree = when(
            prefix_bits > 0, call_function("shiftright", col("key"), 64 - prefix_bits)
        )
        round_fn = partial(_round_subtree, is_root=level >= height)
        subtree_df = units.withColumn("subtree", subtree)
        units = materialize(
            subtree_df.groupBy("group", "subtree").applyInArrow(
                lambda t: round_fn(t), subtree_df.schema
            )
        )
        rounded_dfs.append(units.filter(~is_fractional))
        units = units.filter(is_fractional)
    return reduce(DataFrame.union, rounded_dfs)


def _round_subtree(units: pa.Table, is_root: bool) -> pa.Table:
    units = units.sort_by([("key", "ascending"), ("check", "ascending")])
    keys = units["key"].to_numpy().view(np.uint64)
    capacities = units["capacity"].to_numpy()
    masses = pivotal_sample(keys, units["mass"].to_numpy(), capacities)
    if is_root:
        masses = np.where(uniform(mix64(keys)) * capacities < masses, capacities, 0)
    return units.set_column(
        units.schema.get_field_index("mass"), "mass", pa.array(masses)
    )


def pivotal_sample(
    keys: np.ndarray, masses: np.ndarray, capacities: np.ndarray
) -> np.ndarray:
    """Round masses pairwise up the tree of sorted ``keys``, leaving at most one fractional."""
    masses = masses.copy()
    pending = np.flatnonzero((masses > 0) & (masses < capacities))
    level = 0
    while len(pending) > 1:
        nodes = keys[pending] >> np.uint64(level)
        same_node = nodes[1:] == nodes[:-1]
        if not same_node.any():
            level += 1
            continue
        # A node has more than two pending units only when keys are equal; round one pair at a time.
        pair_starts = np.flatnonzero(same_node & ~np.append(False, same_node[:-1]))
        left = pending[pair_starts]
        right = pending[pair_starts + 1]
        gain = np.minimum(capacities[left] - masses[left], masses[right])
        loss = np.minimum(masses[left], capacities[right] - masses[right])
        left_gains = (
            uniform(mix64(mix64(keys[left]) + keys[right])) * (gain + loss) < loss
        )
        delta = np.where(left_gains, gain, -loss)
        masses[left] += delta
        masses[right] -= delta
        pending = pending[
            (masses[pending] > 0) & (masses[pending] < capacities[pending])
        ]
    return masses
