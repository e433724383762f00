"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from yieldlab.operators.lookups import Lookup
from yieldlab.sources.scratch import materialize


def connected_components(edges: DataFrame) -> Lookup:
    """Map each ``node`` to its ``component``, given undirected edges between integer node ids.

    Each iteration ranks the nodes pseudo-randomly and merges each into the lowest-ranked node
    reachable within a single partition of the edges. This removes a constant fraction of the nodes,
    so the iteration count is logarithmic in the graph size, and lower if related edges share a
    partition. No step collects a whole component or a node's adjacency list.
    """
    edges = materialize(edges.toDF("a", "b"))
    mappings = [_merge_neighbours(edges, seed=0)]
    while not (edges := materialize(_contract_edges(edges, mappings[-1]))).isEmpty():
        mappings.append(_merge_neighbours(edges, seed=len(mappings)))

    # Later iterations produce smaller mappings, so compose those first.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = Lookup.stored(
            _relabel_nodes(mapping.rows, "component", components)
        )
    return components


def _merge_neighbours(edges: DataFrame, seed: int) -> Lookup:
    def find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (frames := list(batches)):
            return
        edges_pdf = pd.concat(frames)
        ranks, first_indices, endpoints = np.unique(
            edges_pdf[["rank_a", "rank_b"]].to_numpy().ravel(),
            return_index=True,
            return_inverse=True,
        )
        nodes = edges_pdf[["a", "b"]].to_numpy().ravel()[first_indices]
        parent = np.arange(len(ranks))
        while ((a := parent[endpoints[0::2]]) != (b := parent[endpoints[1::2]])).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        yield pd.DataFrame(
            {"node": nodes, "choice": nodes[parent], "rank": ranks[parent]}
        )

    ranked = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    local_roots = ranked.mapInPandas(
        find_local_roots, "node long, choice long, rank long"
    )
    return Lookup.stored(
        local_roots.groupBy("node").agg(min_by("choice", "rank").alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    merged = _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping).where(
        "a != b"
    )
    return merged.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    joined = mapping.part(lambda pairs: pairs.toDF(column, "_into")).join_to(
        df, [column], "left"
    )
    return joined.withColumn(column, coalesce("_into", column)).select(*df.columns)
