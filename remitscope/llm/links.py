"""Aggregate the links from a similarity join into one row per item, without materializing pairs.

Exact duplicates are first collapsed into a single *node*. Tasks then compare bounded *tiles* of
nodes, with each pair in at most one tile. A tile emits one row per linked node, holding its link
count and the root of its connected component within the tile. A dense cluster of ``n`` nodes
therefore produces only ``n`` rows from a tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.operators.components import connected_components, merge_roots
from remitscope.operators.grouping import sum_by
from remitscope.operators.joins import join_to_aggregate
from remitscope.sources.scratch import materialize

LINK_STATS_SCHEMA = "node bigint, links bigint, root bigint"


def deduplicate_by_digest(items: DataFrame, *payload_columns: str) -> DataFrame:
    """Deduplicate ``id, digest`` rows to ``digest, copies, node`` (the min id) and its payload."""
    min_id_row = F.min(F.struct(F.col("id").alias("node"), *payload_columns))
    return (
        items.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), min_id_row.alias("least"))
        .select("digest", "copies", "least.*")
    )


class LinkStats:
    """Accumulate link counts and connected components for one tile of ``node, copies`` rows."""

    def __init__(self, tile: pa.Table):
        self._nodes = np.asarray(tile["node"])
        self._copies = np.asarray(tile["copies"])
        self._links = np.zeros(len(tile), np.int64)
        self._root = np.arange(len(tile))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between rows of the tile. Each link must be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        merge_roots(self._root, left, right)

    def to_table(self) -> pa.Table:
        columns = {
            "node": self._nodes,
            "links": self._links,
            "root": self._nodes[self._root],
        }
        return pa.table(
            {name: values[self._links > 0] for name, values in columns.items()}
        )


def summarize_links(
    items: DataFrame, nodes: DataFrame, link_stats: DataFrame, id_column: str
) -> DataFrame:
    """Return each item's id, ``n_links``, ``component_id`` (minimum reachable id) and ``kept``.

    ``nodes`` is the result of :func:`deduplicate_by_digest` on ``items``. An item is linked to its
    exact duplicates and to all copies of its node's neighbours. Items with a null digest have no
    links.
    """
    link_stats = materialize(link_stats, free_shuffles=True)
    components = connected_components(link_stats.selectExpr("node AS a", "root AS b"))
    linked_nodes = materialize(
        sum_by(link_stats, ["node"], ["links"]).join(components, "node")
    )
    min_node_ids = linked_nodes.groupBy("component").agg(F.min("node").alias("least"))
    stats_by_digest = (
        nodes.select("digest", "node", "copies")
        .join(
            join_to_aggregate(linked_nodes, min_node_ids, ["component"]), "node", "left"
        )
        .select(
            "digest",
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
            F.coalesce("least", "node").alias("least"),
        )
        .filter("n_links > 0")
    )
    component_id = F.coalesce("least", "id")
    return items.join(stats_by_digest, "digest", "left").select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (F.col("id") == component_id).alias("kept"),
    )
