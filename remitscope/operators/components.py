"""Connected components by iterative graph contraction.

In each iteration every node merges into its lowest-priority neighbour, which shrinks
any graph by a constant factor on average (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020) when priorities are random. An iteration is one aggregation and two
joins. Adjacency lists are never collected, so high-degree nodes and long chains cost no extra.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitscope.session import add_package_to_worker_path
from remitscope.sources.scratch import LoopState, materialize


def connected_components(edges: DataFrame, max_local_edges: int = 500_000) -> DataFrame:
    """Return ``node, component`` for the endpoints of undirected edges ``a, b`` (bigint).

    Each component is labelled with one of its node ids. The graph is contracted at least once, and
    until at most ``max_local_edges`` edges remain. A single task then resolves the remaining
    edges, which avoids many small final iterations.
    """
    loop_state, merge_maps = LoopState(), []
    edges = loop_state.replace(_normalize_edges(edges))
    while True:
        # Callers usually link a group to its minimum id, so id order collapses most in one pass.
        priority = (
            F.xxhash64("neighbour", F.lit(len(merge_maps)))
            if merge_maps
            else F.col("neighbour")
        )
        merge_maps.append(materialize(_choose_merge_targets(edges, priority)))
        edges = loop_state.replace(_contract_edges(edges, merge_maps[-1]))
        if edges.count() <= max_local_edges:
            break

    labels = spanning_forest(edges.coalesce(1), max_local_edges + 1).toDF(
        "node", "component"
    )
    for merge_map in reversed(merge_maps):
        target_labels = labels.withColumnRenamed("node", "target")
        labels = merge_map.join(target_labels, "target", "left").select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return labels


def spanning_forest(edges: DataFrame, max_buffered_edges: int = 1_000_000) -> DataFrame:
    """Reduce the edges ``a, b`` within each partition, preserving connectivity without a shuffle.

    Each task links every node to the smallest node reachable through that task's edges, so a dense
    cluster shrinks to one edge per node. A task flushes and resets its state at about
    ``max_buffered_edges`` edges. A retried task may therefore emit different edges, so materialize
    the result before shuffling it.
    """

    def reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = np.zeros((2, 0), np.int64)
        pending: list[np.ndarray] = []
        for batch in batches:
            pending.append(np.array([batch["a"], batch["b"]]))
            if sum(chunk.shape[1] for chunk in pending) >= forest.shape[1]:
                forest, pending = _links_to_roots(np.hstack([forest, *pending])), []
            if forest.shape[1] >= max_buffered_edges:
                yield pa.record_batch(list(forest), ["a", "b"])
                forest = forest[:, :0]
        yield pa.record_batch(
            list(_links_to_roots(np.hstack([forest, *pending]))), ["a", "b"]
        )

    add_package_to_worker_path(edges.sparkSession)
    return edges.select("a", "b").mapInArrow(reduce_edges, "a bigint, b bigint")


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place, so that ``roots`` maps each index to its component's minimum."""
    while np.any(roots_differ := roots[left] != roots[right]):
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while np.any(roots != roots[roots]):
            roots[:] = roots[roots]


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, priority: Column) -> DataFrame:
    candidates = edges.selectExpr(
        "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
    )
    return candidates.groupBy("node").agg(
        F.min_by("neighbour", priority).alias("target")
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    return _normalize_edges(
        edges.join(merge_map.toDF("a", "merged_a"), "a")
        .join(merge_map.toDF("b", "merged_b"), "b")
        .selectExpr("merged_a AS a", "merged_b AS b")
    )


def _links_to_roots(edges: np.ndarray) -> np.ndarray:
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    merge_roots(roots, *endpoint_indices.reshape(2, -1))
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]
