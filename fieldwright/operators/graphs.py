"""Graph algorithms on DataFrames: connected components and root finding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from fieldwright.operators.keyed import lookup
from fieldwright.scratch import materialize
from fieldwright.session import register_pickle_by_value

# Number of Arrow batches of edges that a task merges at a time. This bounds its memory usage.
_BATCHES_PER_MERGE = 200
# Pointer jumps per iteration. Each iteration multiplies the distance covered by this plus one.
_JUMPS_PER_PASS = 3


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given edges as two bigint columns.

    The component ID is an arbitrary node in the component. Isolated nodes are omitted.

    In each iteration, every task runs union-find on its local edges, and each node is contracted
    into the lowest-ranked root that any task found for it. Ranks are rehashed every iteration, so
    even a long chain shrinks by a constant factor each time, and no task needs all of a node's
    edges.
    """
    register_pickle_by_value()
    edges = materialize(edge_list.toDF("a", "b").filter("a != b"))
    root_mappings = []
    while not edges.isEmpty():
        rank_exprs = [
            f"xxhash64({len(root_mappings)}, {endpoint}) AS rank_{endpoint}"
            for endpoint in "ab"
        ]
        roots = materialize(
            edges.hint("rebalance", "a")
            .selectExpr("a", "b", *rank_exprs)
            .mapInArrow(_find_local_roots, "node bigint, leader bigint, rank bigint")
            .groupBy("node")
            .agg(min_by("leader", "rank").alias("leader"))
        )
        root_mappings.append(roots)
        contracted = _relabel(_relabel(edges, "a", roots), "b", roots).filter("a != b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    labels = edges
    for roots in reversed(root_mappings):
        labels = _relabel(roots, "leader", labels)
    return labels.toDF("node", "component")


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `root` and `depth`, given (node, next node or null) rows.

    Every next node must also appear as a node. Nodes in or leading into a cycle are omitted.

    Uses pointer jumping, so a chain of length n takes about log n iterations. If an iteration
    resolves no nodes, only cycles remain.
    """
    pointers = materialize(
        edges.toDF("node", "next").selectExpr(
            "node",
            "coalesce(next, node) AS root",
            "CAST(next IS NOT NULL AS BIGINT) AS depth",
            "next IS NULL AS finished",
        )
    )
    resolved_dfs = [pointers.filter("finished")]
    while all(pointers.selectExpr("any(finished)", "any(NOT finished)").first()):
        unresolved = pointers.filter("NOT finished")
        jump_table = reduce(DataFrame.union, resolved_dfs, unresolved).toDF(
            "root", "to", "hops", "ends"
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved = lookup(unresolved, jump_table, ["root"], "inner").selectExpr(
                "node", "`to` AS root", "depth + hops AS depth", "ends AS finished"
            )
        pointers = materialize(unresolved)
        resolved_dfs.append(pointers.filter("finished"))
    return reduce(DataFrame.union, resolved_dfs).drop("finished")


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union `left` with `right` and return the updated root (lowest node) for every node."""
    while ((left := roots[left]) != (right := roots[right])).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    relabeled = lookup(df, labels.toDF(column, "_label"), [column])
    return relabeled.withColumn(column, coalesce("_label", column)).drop("_label")


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a chunk of edges to its lowest-ranked connected node within that chunk."""
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        a, b, rank_a, rank_b = (
            c.to_numpy() for c in pa.Table.from_batches(chunk).columns
        )
        ranks, first_indices, endpoint_indices = np.unique(
            np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        roots = union_components(np.arange(len(nodes)), *np.split(endpoint_indices, 2))
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[roots], "rank": ranks[roots]}
        )
