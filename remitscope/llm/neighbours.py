"""Nearest neighbour search by inner product, using stable random projections and a kd-tree.

Vectors are projected onto a few Gaussian directions, which multiplies every squared distance by a
chi-square variable. Each query scans the leaves of a kd-tree over the projections, nearest first,
and verifies the candidates against the original vectors. It stops once any point as close as its
``k``-th best would already have been seen with the configured confidence (Sun et al., "SRS: solving
c-approximate nearest neighbor queries in high dimensional Euclidean space with a tiny index",
2014).

Candidates are hash-partitioned into shards, each with its own tree, and every query block searches
every shard. Early termination only helps when neighbours are clearly closer than other points.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitscope.llm.arrays import concat_ranges, run_offsets
from remitscope.llm.tasks import map_groups
from remitscope.llm.vectors import deduplicate_vectors_by_id, to_matrix
from remitscope.sources.scratch import materialize_with_metrics

_MAX_PAIRS_PER_BATCH = 1 << 23  # Bounds the memory of a search even if all scores tie.
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Each true neighbour is found with probability at least ``confidence``.

    This guarantee holds regardless of the other settings.
    """

    k: int = 20
    confidence: float = 0.99
    projections: int = 12
    leaf_rows: int = 128
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    config: SearchConfig = SearchConfig(),
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id, embedding``. Scores are exact, in double precision. Ties are broken
    by the smaller id, and a query never matches its own id. A task holds about ``block_values``
    vector components from each input at a time.

    Rows with a null id, a null or zero vector, or a null or non-finite component are excluded.
    Short vectors are zero-padded, and rows are deduplicated by id, keeping the minimum vector.
    Other columns are ignored. If either input is empty, so is the result.
    """
    (queries, query_stats), (candidates, candidate_stats) = (
        materialize_with_metrics(
            deduplicate_vectors_by_id(df).filter(F.isnotnull("vector")),
            n_rows=F.count("*"),
            dimension=F.greatest(F.max(F.size("vector")), F.lit(1)),
        )
        for df in (queries, candidates)
    )
    dimension = max(query_stats.dimension, candidate_stats.dimension)
    n_blocks, n_shards = (
        stats.n_rows * dimension // block_values + 1
        for stats in (query_stats, candidate_stats)
    )

    def replicate_to_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.select(
            "*",
            F.lit(df is queries).alias("is_query"),
            F.pmod(F.hash("id"), F.lit(n_buckets)).alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
        )

    tiles = replicate_to_tiles(
        queries, "block", n_blocks, "shard", n_shards
    ).unionByName(replicate_to_tiles(candidates, "shard", n_shards, "block", n_blocks))
    matches = map_groups(
        tiles,
        ["shard", "block"],
        lambda tile: _search_tile(tile, dimension, config),
        "query_id bigint, vec_id bigint, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= config.k)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at ``probability`` for ``dof`` degrees of freedom."""

    def cdf(value: float) -> float:
        half = value / 2
        orders = dof / 2 + np.arange(4 * dof + 400)
        return sum(
            math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in orders
        )

    low, high = 0.0, 4.0 * dof + 100
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A kd-tree that splits the widest dimension at its median. Only the leaves are stored."""

    def __init__(self, points: np.ndarray, leaf_rows: int):
        self.leaves = []
        pending = [np.arange(len(points))]
        while pending:
            rows = pending.pop()
            if len(rows) <= leaf_rows:
                self.leaves.append(rows)
                continue
            split_dim = np.ptp(points[rows], axis=0).argmax()
            middle = len(rows) // 2
            pending += np.split(
                rows[np.argpartition(points[rows, split_dim], middle)], [middle]
            )
        self._lows = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self._highs = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def leaf_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        return sum(
            (values[:, None] - np.clip(values[:, None], lows, highs)) ** 2
            for values, lows, highs in zip(points.T, self._lows.T, self._highs.T)
        )


class ProjectedIndex:
    """Search index for one shard. ``n_verified`` counts the candidates verified by all searches.

    An extra coordinate lifts all vectors onto the unit sphere, where maximizing the inner product
    with a query is equivalent to minimizing the distance to it (Neyshabur and Srebro, 2015).
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: SearchConfig):
        self._ids = ids
        self._vectors = vectors
        self._k = config.k
        self._stop_ratio = chi_square_quantile(config.confidence, config.projections)
        self.n_verified = 0

        norms = np.linalg.norm(vectors, axis=1)
        self._longest = norms.max()
        extra_coords = np.sqrt(1 - (norms / self._longest) ** 2)
        lifted = np.column_stack([vectors / self._longest, extra_coords])
        shape = lifted.shape[1], config.projections
        self._directions = np.random.default_rng(config.seed).standard_normal(shape)
        self._points = lifted @ self._directions
        self._tree = KdTree(self._points, config.leaf_rows)

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> pa.Table:
        """Return ``query_id, vec_id, score`` for each query's top ``k`` matches.

        All queries advance in lockstep, scanning whole leaves at each step.
        """
        norms = np.linalg.norm(queries, axis=1)
        points = queries / norms[:, None] @ self._directions[:-1]
        distances = self._tree.leaf_distances(points)
        leaf_order = np.argsort(distances, axis=1)
        distances = np.take_along_axis(distances, leaf_order, axis=1)

        top_k = _TopK(len(queries), self._k)
        for step in range(len(self._tree.leaves).bit_length()):
            # Points projected outside the search radius are unlikely to beat the k-th best score.
            min_scores = top_k.scores[:, -1] - _ROUNDING_MARGIN * norms * self._longest
            radius_sq = self._stop_ratio * (
                2 - 2 * min_scores / (norms * self._longest)
            )
            leaf_slice = slice(2**step - 1, 2 ** (step + 1) - 1)
            query_idx, leaf_pos = np.nonzero(
                distances[:, leaf_slice] <= radius_sq[:, None]
            )
            if not len(query_idx):
                break
            batch = _QueryBatch(queries, points, radius_sq, min_scores)
            query_idx, rows = self._verify(
                batch, query_idx, leaf_order[:, leaf_slice][query_idx, leaf_pos]
            )
            not_self = query_ids[query_idx] != self._ids[rows]
            query_idx = query_idx[not_self]
            rows = rows[not_self]
            scores = _inner_products(queries, query_idx, self._vectors, rows)
            top_k.offer(query_idx, self._ids[rows], scores)

        query_idx, rank = np.nonzero(top_k.scores > -np.inf)
        columns = [
            query_ids[query_idx],
            top_k.ids[query_idx, rank],
            top_k.scores[query_idx, rank],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def _verify(
        self, batch: _QueryBatch, query_idx: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Return (query, row) pairs from ``leaves`` that pass the radius and score thresholds."""
        order = np.argsort(leaves)
        matches = []
        for start, end in pairwise(run_offsets(leaves[order])):
            active = query_idx[order[start:end]]
            rows = self._tree.leaves[leaves[order[start]]]
            near = _squared_distances(batch.points[active], self._points[rows])
            near = near <= batch.reach[active, None]
            self.n_verified += np.count_nonzero(near)
            active = active[near.any(axis=1)]
            near = near[near.any(axis=1)]
            near &= (
                batch.vectors[active] @ self._vectors[rows].T
                >= batch.bars[active, None]
            )
            query_pos, row_pos = np.divmod(np.flatnonzero(near), len(rows))
            matches.append((active[query_pos], rows[row_pos]))
        return np.concatenate(matches, axis=1)


class _QueryBatch(NamedTuple):
    """Query vectors with their projections, squared search radii and score thresholds."""

    vectors: np.ndarray
    points: np.ndarray
    reach: np.ndarray
    bars: np.ndarray


class _TopK:
    """Running top ``k`` matches for each query, sorted by descending score."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        n_queries, k = self.scores.shape
        query_idx = np.append(np.repeat(np.arange(n_queries), k), query_idx)
        ids = np.append(self.ids, ids)
        scores = np.append(self.scores, scores)
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[run_offsets(query_idx[order])[:-1, None] + np.arange(k)]
        self.ids, self.scores = ids[top_idx], scores[top_idx]


def _search_tile(tile: pa.Table, dimension: int, config: SearchConfig) -> pa.Table:
    tile = tile.sort_by("id")
    queries = tile.filter(tile["is_query"])
    shard = tile.filter(pc.invert(tile["is_query"]))
    empty_ids = np.zeros(0, np.int64)
    results = [
        pa.table({"query_id": empty_ids, "vec_id": empty_ids, "score": np.zeros(0)})
    ]
    if len(shard) and len(queries):
        vectors = to_matrix(shard["vector"], dimension)
        # Among duplicate vectors, only the k + 1 smallest ids can appear in any query's top k.
        eligible = _duplicate_ranks(vectors) <= config.k
        index = ProjectedIndex(
            np.asarray(shard["id"])[eligible], vectors[eligible], config
        )
        for batch in queries.combine_chunks().to_batches(
            _MAX_PAIRS_PER_BATCH // len(shard) + 1
        ):
            query_vectors = to_matrix(batch["vector"], dimension)
            results.append(index.search(np.asarray(batch["id"]), query_vectors))
    return pa.concat_tables(results)


def _duplicate_ranks(vectors: np.ndarray) -> np.ndarray:
    """Return, for each row, the number of identical rows that precede it."""
    row_bytes = vectors.view(f"S{vectors[0].nbytes}")[:, 0]
    order = np.argsort(row_bytes, kind="stable")
    ranks = np.empty(len(order), np.int64)
    ranks[order] = concat_ranges(0, np.diff(run_offsets(row_bytes[order])))
    return ranks


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = -2 * left @ right.T
    distances += (left**2).sum(axis=1)[:, None]
    distances += (right**2).sum(axis=1)
    return distances


def _inner_products(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute ``left[i] . right[j]``. Unlike a matrix product, equal pairs round identically."""
    chunk_size = max((1 << 17) // left.shape[1], 1)
    chunks = [
        slice(start, start + chunk_size) for start in range(0, len(i) + 1, chunk_size)
    ]
    return np.concatenate(
        [(left[i[chunk]] * right[j[chunk]]).sum(axis=1) for chunk in chunks]
    )
