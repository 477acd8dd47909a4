"""Distributed connected components using randomised graph contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.scratch import ScratchTable, materialize_to_scratch
from shelfcast.operators.lookups import Lookup, apply_lookups


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to a ``root`` node of its component.

    Each iteration maps every node to the lowest-hashing node among itself and its neighbours, then
    relabels the edges and drops self-loops. Reseeding the hash shrinks the graph by a constant
    factor on average, so even a long chain converges in a logarithmic number of iterations.
    Adjacency lists are never collected, so high-degree nodes are not a bottleneck.
    """
    mappings: list[DataFrame] = []
    remaining_edges = ScratchTable(_normalize_edges(edges_df))
    while not mappings or not remaining_edges.rows.isEmpty():
        with remaining_edges as current_df:
            mappings.append(
                materialize_to_scratch(
                    _find_min_neighbours(current_df, seed=len(mappings))
                )
            )
            lookups = [
                Lookup([endpoint], mappings[-1].toDF(endpoint, f"new_{endpoint}"))
                for endpoint in "ab"
            ]
            contracted_df = (
                apply_lookups(current_df, lookups)
                .select("new_a", "new_b")
                .toDF("a", "b")
            )
            remaining_edges = ScratchTable(_normalize_edges(contracted_df))

    roots_df = mappings.pop()
    while mappings:
        joined_df = Lookup(["root"], roots_df.toDF("root", "final")).apply(
            mappings.pop()
        )
        roots_df = materialize_to_scratch(
            joined_df.select("node", F.coalesce("final", "root").alias("root"))
        )
    return roots_df


def union_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets containing ``a[i]`` and ``b[i]`` in place (task-local union-find).

    On entry and on return, ``parent`` maps each element to the smallest member of its set.
    """
    while len(unmerged_idx := np.flatnonzero(parent[a] != parent[b])):
        a = parent[a[unmerged_idx]]
        b = parent[b[unmerged_idx]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent[:] = grandparent


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges_df.filter("a != b").select(*endpoints).distinct()


def _find_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab")
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("root"),
        F.least(hash_a, hash_b).alias("draw"),
    )
    return candidates_df.groupBy("node").agg(F.min_by("root", "draw").alias("root"))
