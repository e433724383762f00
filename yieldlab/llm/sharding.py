"""Assign documents to shards using a weighted placement tree of regions, racks and bays.

At each level, every child gets a pseudorandom draw from the hash of the key and the child's name,
scaled by its weight, and the lowest draw is selected (CRUSH straw buckets; Weil et al., 2006). Draws
are independent, so changing a weight only moves documents into or out of the affected subtrees.

A bay (leaf) may be empty. Keys that map to one are rehashed and retried from the root, so adding a
shard to an empty bay changes no weights: it takes a proportional share of keys from every shard,
and no other keys move.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    pandas_udf,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from yieldlab.functions.hashing import row_hash
from yieldlab.llm.arrays import hash_bytes, mix64, uniform
from yieldlab.llm.crowds import split_skewed_groups
from yieldlab.operators.lookups import join_lookup

_NO_SHARD = -1


@dataclass(frozen=True)
class PlacementLeaf:
    """A placement tree leaf with its (region, rack, bay) path and optional shard."""

    path: tuple[str, str, str]
    shard: int | None
    weight: float = 1.0


def build_balanced_tree(
    num_shards: int, regions: int = 3, racks: int = 3, bays: int = 4
) -> list[PlacementLeaf]:
    """Build a tree of equally weighted bays, placing shards round-robin across regions and racks."""
    if not 0 < num_shards <= regions * racks * bays:
        raise ValueError(
            f"The tree holds 1 to {regions * racks * bays} shards, not {num_shards}"
        )
    positions = product(range(bays), range(racks), range(regions))
    return [
        PlacementLeaf(
            (f"region-{region}", f"rack-{rack}", f"bay-{bay}"),
            shard if shard < num_shards else None,
        )
        for shard, (bay, rack, region) in enumerate(positions)
    ]


def shard_for_key(key: Column, tree: Sequence[PlacementLeaf]) -> Column:
    """Return a key's shard, based only on its string value and the tree. Null is a valid key."""
    if any(leaf.weight <= 0 for leaf in tree) or all(
        leaf.shard is None for leaf in tree
    ):
        raise ValueError("A tree needs positive weights and at least one shard")
    if len({leaf.path for leaf in tree}) < len(tree):
        raise ValueError("Two bays have the same path")

    @pandas_udf("int")
    def descend_tree(hashes: pd.Series) -> pd.Series:
        return pd.Series(map_keys_to_shards(hashes.to_numpy(), tree))

    return descend_tree(xxhash64(key.cast("string")))


def assign_shards(docs: DataFrame, tree: Sequence[PlacementLeaf]) -> DataFrame:
    """Add a ``shard`` based on ``doc_id`` and a contiguous, zero-based ``slot`` within the shard.

    Slots are ordered by a hash of the whole row, so each shard is shuffled deterministically. Rows
    are numbered within hash ranges, each offset by the row count of the preceding ranges. Very large
    groups of identical rows are split into separate slices and placed last in their shard.

    Rows with equal or null IDs share a shard, and duplicate rows get adjacent slots. Other columns
    are not interpreted and may be null, empty or long. Existing ``shard`` and ``slot`` columns are
    replaced and all others are preserved. Empty input produces empty output.
    """
    docs = docs.drop("shard", "slot")
    slice_bits = int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    sharded_df = docs.select(
        struct("*").alias("row"),
        shard_for_key(col("doc_id"), tree).alias("shard"),
        row_hash(docs).alias("order"),
    )
    sharded_df = split_skewed_groups(
        sharded_df, ["order"], sharded_df.groupBy("order").count()
    )
    skewed_slice = when(col("is_crowded"), col("order"))
    sharded_df = sharded_df.withColumn(
        "slice", skewed_slice.otherwise(shiftright("order", 64 - slice_bits))
    )

    slice_keys = ["shard", "is_crowded", "slice", "before"]
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(*slice_keys[1:])
    )
    counts_df = sharded_df.groupBy(*slice_keys).count()
    offsets_df = counts_df.select(
        *slice_keys, (running_count - col("count")).alias("first_slot")
    )
    index_in_slice = (
        row_number().over(Window.partitionBy(*slice_keys).orderBy("order")) - 1
    )
    return join_lookup(sharded_df, offsets_df, slice_keys, "left").select(
        "row.*", "shard", (col("first_slot") + index_in_slice).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard.

    Each file contains consecutive slots in order, and large shards are written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def map_keys_to_shards(keys: np.ndarray, tree: Sequence[PlacementLeaf]) -> np.ndarray:
    """Return the shard for each 64-bit key."""
    shards = np.full(len(keys), _NO_SHARD, np.int32)
    pending = np.arange(len(keys))
    hashes = mix64(keys)
    while len(pending):
        shards[pending] = _place_in_subtree(hashes, tree, level=1)
        is_unassigned = shards[pending] == _NO_SHARD
        pending = pending[is_unassigned]
        hashes = mix64(hashes[is_unassigned])
    return shards


def _place_in_subtree(
    keys: np.ndarray, leaves: Sequence[PlacementLeaf], level: int
) -> np.ndarray:
    if len(leaves) == 1:
        return np.full(
            len(keys), _NO_SHARD if leaves[0].shard is None else leaves[0].shard
        )
    subtrees = defaultdict(list)
    for leaf in leaves:
        subtrees["/".join(leaf.path[:level])].append(leaf)
    # The minimum exponential draw selects each subtree with probability proportional to its weight.
    draws = [
        -np.log(uniform(mix64(keys ^ hash_bytes(name.encode()))))
        / sum(leaf.weight for leaf in subtree)
        for name, subtree in subtrees.items()
    ]
    subtree_indices = np.argmin(draws, axis=0)
    shards = np.empty(len(keys), np.int32)
    for index, subtree in enumerate(subtrees.values()):
        if (in_subtree := subtree_indices == index).any():
            shards[in_subtree] = _place_in_subtree(keys[in_subtree], subtree, level + 1)
    return shards
