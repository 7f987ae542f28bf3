"""Find near-duplicate embeddings with an exact range join on unit-normalized vectors.

A cosine similarity of at least ``t`` is a distance of at most ``sqrt(2 - 2t)`` between unit
vectors. Each vector is assigned to the *cell* of its nearest pivot (its home cell), and replicated
to other cells where the triangle inequality cannot rule out a match (Das Sarma, He and Chaudhuri,
"ClusterJoin", 2014). Replication between any two cells goes in one direction only, so each pair is
compared once and cells are joined independently. Oversized cells are split into tiles.

Pruning effectiveness depends on the data. Vectors that are spread evenly over many dimensions lie
near every boundary, in which case no exact method avoids comparing nearly all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.llm.arrays import concat_ranges, mix64
from remitscope.llm.links import (
    LINK_STATS_SCHEMA,
    LinkStats,
    deduplicate_by_digest,
    summarize_links,
)
from remitscope.llm.tasks import map_groups, map_partitions
from remitscope.llm.vectors import deduplicate_vectors_by_id, to_matrix, normalize_rows
from remitscope.sources.scratch import materialize

_MAX_PIVOT_VALUES = (
    1 << 22
)  # 32 MB. Beyond that, cells grow and are split into more tiles.
_MAX_CHUNK_VALUES = 1 << 20  # Limits the size of the matrices that a task works on.
_ROUNDING_MARGIN = 1e-6


def find_embedding_duplicates(
    embeddings: DataFrame, min_cosine: float = 0.9, cell_rows: int = 8192
) -> DataFrame:
    """Link all vectors whose cosine similarity, in double precision, is at least ``min_cosine``.

    Returns ``vec_id, n_links, component_id, kept``: the number of other vectors linked directly,
    the smallest id in the connected component, and whether that is the vector's own id. A task
    holds about twice ``cell_rows`` vectors at a time.

    Vectors that are null or zero, or have a null or non-finite component, are never linked, and
    short vectors are zero-padded. Rows are deduplicated by ``vec_id``, keeping the minimum vector,
    and rows with a null id are dropped. Other columns are ignored.
    """
    vector = F.col("vector")
    digest = F.when(
        vector.isNotNull(), F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    )
    digest = digest.cast("struct<high bigint, low bigint>")
    items = materialize(
        deduplicate_vectors_by_id(embeddings).withColumn("digest", digest), True
    )
    nodes = materialize(deduplicate_by_digest(items, "vector"), free_shuffles=True)

    cells = _VoronoiCells(
        _sample_pivots(nodes, cell_rows), math.sqrt(max(2 - 2 * min_cosine, 0))
    )
    dimension = cells.pivots.shape[1]
    link_stats = map_groups(
        _replicate_to_tiles(nodes.select("node", "copies", "vector"), cells, cell_rows),
        ["cell", "hosts", "guests"],
        lambda tile: _join_tile(tile, dimension, min_cosine),
        LINK_STATS_SCHEMA,
    )
    return summarize_links(items, nodes, link_stats, "vec_id")


@dataclass(frozen=True)
class _VoronoiCells:
    pivots: np.ndarray
    radius: float

    def locate(
        self, batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batch slices with each row's home cell and a mask of cells to replicate it to."""
        chunk_size = max(_MAX_CHUNK_VALUES // max(self.pivots.shape), 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                rows = batch[start : start + chunk_size]
                unit_vectors = normalize_rows(
                    to_matrix(rows["vector"], self.pivots.shape[1])
                )
                yield rows, *self._homes_and_visits(unit_vectors)

    def _homes_and_visits(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = np.sqrt(np.maximum(2 - 2 * unit_vectors @ self.pivots.T, 0))
        home_cells = distances.argmin(axis=1)[:, None]
        home_distances = np.take_along_axis(distances, home_cells, axis=1)
        radius = self.radius + _ROUNDING_MARGIN
        # A match y in cell j implies d(x, j) <= r + d(y, j) <= r + d(y, home) <= 2r + d(x, home).
        replica_mask = distances - home_distances <= 2 * radius
        # The segment from x to y must also cross the hyperplane bisecting the two pivots.
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * self.pivots[home_cells[:, 0]] @ self.pivots.T, 0)
        )
        replica_mask &= (
            distances**2 - home_distances**2
            <= 2 * radius * pivot_distances + _ROUNDING_MARGIN
        )
        # Alternate the direction so that each cell receives replicas from half of the others.
        cells = np.arange(len(self.pivots))
        replica_mask &= (cells != home_cells) & (
            (cells < home_cells) == ((cells + home_cells) % 2 == 0)
        )
        return home_cells[:, 0], replica_mask


def _sample_pivots(nodes: DataFrame, cell_rows: int) -> np.ndarray:
    """Sample one pivot per ``cell_rows`` vectors, so that dense regions get more cells."""
    n_nodes, dimension = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_nodes:
        return np.ones((1, 1))
    n_pivots = min(
        math.ceil(n_nodes / cell_rows), max(_MAX_PIVOT_VALUES // dimension, 1)
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("node"), 1) / 2.0**63
    # Pre-filter so that each task does not emit a full set of candidate pivots.
    candidates = nodes.filter(sample_key < (2 * n_pivots + 64) / n_nodes)
    pivots = candidates.orderBy(sample_key).limit(n_pivots).select("vector").toArrow()
    return normalize_rows(to_matrix(pivots["vector"], dimension))


def _replicate_to_tiles(
    nodes: DataFrame, cells: _VoronoiCells, cell_rows: int
) -> DataFrame:
    """Replicate each node to its tiles, keyed by ``cell, hosts, guests``.

    A cell's home vectors are hashed into groups, and its replicas into additional groups. Each tile
    pairs a home group (``hosts``) with itself or a later group (``guests``). ``is_guest`` marks the
    rows from the later group.
    """
    broadcast_cells = nodes.sparkSession.sparkContext.broadcast(cells)
    n_cells, dimension = cells.pivots.shape

    def count_per_cell(batches):
        home_counts, replica_counts = np.zeros((2, n_cells), np.int64)
        for _, home_cells, replica_mask in broadcast_cells.value.locate(batches):
            home_counts += np.bincount(home_cells, minlength=n_cells)
            replica_counts += replica_mask.sum(axis=0)
        yield pa.record_batch(
            [np.arange(n_cells), home_counts, replica_counts], ["cell", "own", "other"]
        )

    counts = map_partitions(
        nodes.select("vector"), count_per_cell, "cell bigint, own bigint, other bigint"
    )
    n_home_groups, n_replica_groups = np.zeros((2, n_cells), np.int64)
    for cell, n_home, n_replicas in (
        counts.groupBy("cell").sum("own", "other").collect()
    ):
        n_home_groups[cell], n_replica_groups[cell] = -(-n_home // cell_rows), -(
            -n_replicas // cell_rows
        )

    def route_to_tiles(batches):
        for rows, home_cells, replica_mask in broadcast_cells.value.locate(batches):
            hashes = (mix64(np.asarray(rows["node"])) >> np.uint64(1)).view(np.int64)
            tiles = _build_tile_assignments(
                hashes, home_cells, replica_mask, n_home_groups, n_replica_groups
            )
            for chunk in tiles.to_batches(max(_MAX_CHUNK_VALUES // dimension, 1)):
                replicated = rows.take(chunk["row"])
                names = replicated.schema.names + chunk.schema.names[1:]
                yield pa.record_batch(replicated.columns + chunk.columns[1:], names)

    tile_columns = "cell bigint, hosts bigint, guests bigint, is_guest boolean"
    return map_partitions(
        nodes, route_to_tiles, f"{nodes.schema.toDDL()}, {tile_columns}"
    )


def _build_tile_assignments(
    hashes: np.ndarray,
    home_cells: np.ndarray,
    replica_mask: np.ndarray,
    n_home_groups: np.ndarray,
    n_replica_groups: np.ndarray,
) -> pa.Table:
    replica_rows, replica_cells = np.nonzero(replica_mask)
    rows = np.append(np.arange(len(home_cells)), replica_rows)
    cells = np.append(home_cells, replica_cells)
    groups = np.append(
        hashes % n_home_groups[home_cells],
        n_home_groups[replica_cells]
        + hashes[replica_rows] % n_replica_groups[replica_cells],
    )
    n_tiles = np.append(
        n_home_groups[home_cells] + n_replica_groups[home_cells],
        n_home_groups[replica_cells],
    )
    groups = np.repeat(groups, n_tiles)
    paired_groups = concat_ranges(0, n_tiles)
    return pa.table(
        {
            "row": np.repeat(rows, n_tiles),
            "cell": np.repeat(cells, n_tiles),
            "hosts": np.minimum(groups, paired_groups),
            "guests": np.maximum(groups, paired_groups),
            "is_guest": groups > paired_groups,
        }
    )


def _join_tile(tile: pa.Table, dimension: int, min_cosine: float) -> pa.Table:
    tile = tile.sort_by([("is_guest", "ascending"), ("node", "ascending")])
    unit_vectors = normalize_rows(to_matrix(tile["vector"], dimension))
    n_left = len(tile) - int(np.sum(tile["is_guest"]))
    is_self_join = tile["hosts"][0] == tile["guests"][0]

    link_stats = LinkStats(tile)
    chunk_size = max(_MAX_CHUNK_VALUES // len(tile), 1)
    for start in range(0, n_left, chunk_size):
        right_start = start if is_self_join else n_left
        cosines = (
            unit_vectors[start : min(start + chunk_size, n_left)]
            @ unit_vectors[right_start:].T
        )
        left, right = np.divmod(
            np.flatnonzero(cosines >= min_cosine), max(cosines.shape[1], 1)
        )
        left, right = left + start, right + right_start
        link_stats.add(left[left < right], right[left < right])
    return link_stats.to_table()
