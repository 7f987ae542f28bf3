"""Near-duplicate text detection: a Jaccard similarity join on word n-grams using MinHash LSH.

Each MinHash signature is split into enough bands that a pair at the threshold collides in at least
one band with the target recall. Only band hashes are shuffled to generate candidates.

Near-duplicates collide in most bands and can number in the thousands, so candidates are neither
enumerated pairwise nor replicated per band. Instead, each is assigned to one *block*, keyed by the
minimum document ID within two hops over shared bands. Oversized blocks are split. A *tile* is
either a single block or the members of two blocks that share a band, and its pairs are verified on
their full n-gram sets. As a result, a candidate's text usually goes to one task, and every pair is
verified once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from remitscope.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    to_list_array,
)
from remitscope.llm.links import (
    LINK_STATS_SCHEMA,
    LinkStats,
    deduplicate_by_digest,
    summarize_links,
)
from remitscope.llm.tasks import (
    map_groups,
    make_arrow_udf,
    slices_by_bytes,
    make_struct_array,
)
from remitscope.llm.words import Words, rolling_hashes
from remitscope.operators.joins import join_to_aggregate, possibly_in
from remitscope.sources.scratch import materialize

_SKETCH_SCHEMA = "struct<digest binary, size bigint, bands array<bigint>>"
_MAX_BLOCK_TEXTS = 1024
_MAX_CHUNK_VALUES = 1 << 22  # Maximum number of elements per matrix chunk in a task.


class Banding(NamedTuple):
    """LSH parameters: ``bands`` bands of ``rows`` MinHash values each."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 192
    ) -> Banding:
        """Return the most selective banding that reaches ``recall`` within ``max_hashes``."""

        def with_rows(rows: int) -> Banding:
            miss_prob = max(1 - threshold**rows, 1e-12)
            return cls(math.ceil(math.log(1 - recall) / math.log(miss_prob)), rows)

        best = with_rows(1)
        while math.prod(candidate := with_rows(best.rows + 1)) <= max_hashes:
            best = candidate
        return best

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity collides in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    ngram: int = 5,
    recall: float = 0.9999,
    block_ngrams: int = 1 << 19,
) -> DataFrame:
    """Link texts whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_links`` (the number of other documents linked directly),
    ``component_id`` (the minimum ID in the connected component) and ``kept`` (whether the document
    has that ID). Pairs below the threshold are never linked, and a pair at the threshold is found
    with probability ``recall``. A task holds about ``2 * block_ngrams`` n-grams at a time.

    A text with fewer than ``ngram`` words counts as one n-gram, and null or empty texts are never
    linked. Texts are not truncated. Rows are deduplicated by ``doc_id``, keeping the text with the
    smallest hash, and rows with a null ``doc_id`` are dropped. Other columns are ignored.
    """
    return _link_similar_documents(
        _compute_sketches(docs, threshold, ngram, recall),
        docs,
        threshold,
        ngram,
        block_ngrams,
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    ngram: int = 5,
    recall: float = 0.9999,
    block_ngrams: int = 1 << 19,
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` component and all null-``doc_id`` rows."""
    sketches = _compute_sketches(docs, threshold, ngram, recall)
    canonical = _link_similar_documents(
        sketches, docs, threshold, ngram, block_ngrams
    ).filter("kept")
    canonical = materialize(
        sketches.select("id", "text_hash").join(
            canonical.selectExpr("doc_id AS id"), "id", "left_semi"
        )
    )
    rows = _select_with_key(docs, F.struct("*").alias("row")).join(
        canonical, ["id", "text_hash"], "left_semi"
    )
    rows = rows.dropDuplicates(["id", "text_hash"]).select("row.*")
    return rows.union(docs.filter(F.isnull("doc_id")))


def _select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    key_cols = F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias(
        "text_hash"
    )
    return docs.filter(F.isnotnull("doc_id")).select(*key_cols, *columns)


def _compute_sketches(
    docs: DataFrame, threshold: float, ngram: int, recall: float
) -> DataFrame:
    """Return ``id, text_hash, digest, size, bands`` for each document."""
    banding = Banding.for_recall(threshold, recall)
    sketch = make_arrow_udf(
        lambda texts: _sketch_batch(texts, ngram, banding), _SKETCH_SCHEMA
    )("text")
    return materialize(
        _select_with_key(docs, sketch.alias("sketch"))
        .groupBy("id")
        .agg(F.min(F.struct("text_hash", "sketch")).alias("least"))
        .select("id", "least.text_hash", "least.sketch.*"),
        free_shuffles=True,
    )


def _link_similar_documents(
    sketches: DataFrame,
    docs: DataFrame,
    threshold: float,
    ngram: int,
    block_ngrams: int,
) -> DataFrame:
    nodes = deduplicate_by_digest(sketches, "text_hash", "size", "bands")
    nodes = materialize(nodes, free_shuffles=True)
    assignments = materialize(_assign_blocks(nodes, block_ngrams), free_shuffles=True)
    texts = possibly_in(
        _select_with_key(docs, "text").withColumnRenamed("id", "node"),
        assignments,
        ["node"],
    )
    # Force a sort-merge join: assignments compress so well that file size understates broadcast cost.
    tiles = texts.join(assignments.hint("merge"), ["node", "text_hash"])
    tiles = tiles.dropDuplicates(["node", "text_hash", "other"]).select(
        F.least("block", "other").alias("hosts"),
        F.greatest("block", "other").alias("guests"),
        (F.col("block") > F.col("other")).alias("is_guest"),
        "node",
        "copies",
        "text",
    )
    link_stats = map_groups(
        tiles,
        ["hosts", "guests"],
        lambda tile: _verify(tile, threshold, ngram),
        LINK_STATS_SCHEMA,
    )
    return summarize_links(sketches, nodes, link_stats, "doc_id")


def _assign_blocks(nodes: DataFrame, block_ngrams: int) -> DataFrame:
    """Assign each candidate to a ``block``.

    Returns one row per candidate and ``other`` block it shares a band with, including its own.
    """
    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    shared_bands = node_bands.groupBy("band").agg(
        F.min("node").alias("least"), F.count("*").alias("n")
    )
    shared_bands = materialize(
        shared_bands.filter("n > 1").drop("n"), free_shuffles=True
    )
    node_bands = possibly_in(node_bands, shared_bands, ["band"]).join(
        shared_bands.hint("merge"), "band"
    )
    node_bands = materialize(node_bands, free_shuffles=True)

    # Each window partition holds one row per band of a node.
    propagated = node_bands.withColumn(
        "least", F.min("least").over(Window.partitionBy("node"))
    )
    band_leaders = propagated.groupBy("band").agg(F.min("least").alias("leader"))
    candidates = materialize(
        join_to_aggregate(node_bands, band_leaders, ["band"])
        .groupBy("node")
        .agg(F.min("leader").alias("leader"), F.collect_list("band").alias("bands"))
        .join(nodes.drop("digest", "bands"), "node")
    )

    load = F.greatest(F.col("size") / block_ngrams, F.lit(1 / _MAX_BLOCK_TEXTS))
    split_counts = candidates.groupBy("leader").agg(F.ceil(F.sum(load)).alias("parts"))
    block = F.xxhash64("leader", F.pmod(F.xxhash64("node"), F.col("parts"))).alias(
        "block"
    )
    members = join_to_aggregate(candidates, split_counts, ["leader"])
    node_bands = materialize(
        members.select(
            "node", "text_hash", "copies", block, F.explode("bands").alias("band")
        )
    )

    # A skewed band has about one block per thousand texts.
    blocks_by_band = node_bands.groupBy("band").agg(
        F.collect_set("block").alias("blocks")
    )
    return (
        join_to_aggregate(node_bands, blocks_by_band, ["band"])
        .groupBy("node", "text_hash", "copies", "block")
        .agg(
            F.explode(F.array_distinct(F.flatten(F.collect_list("blocks")))).alias(
                "other"
            )
        )
    )


def _ngram_hashes(
    words: Words, hashes: np.ndarray, ngram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes, including duplicates, and their per-text offsets."""
    counts = np.diff(words.bounds)
    padding = np.where(counts > 0, np.maximum(ngram - counts, 0), 0)
    padded = np.insert(hashes, np.repeat(words.bounds[1:], padding), 0)
    n_ngrams = np.maximum(counts + padding - ngram + 1, 0)
    starts = concat_ranges(lengths_to_offsets(counts + padding)[:-1], n_ngrams)
    return rolling_hashes(padded, ngram)[starts], lengths_to_offsets(n_ngrams)


def _sketch_batch(texts: pa.Array, ngram: int, banding: Banding) -> pa.StructArray:
    words = Words.of(texts)
    ngrams, offsets = _ngram_hashes(words, words.hashes(), ngram)
    sizes = np.diff(offsets)
    starts = offsets[:-1][sizes > 0]

    # The n-gram hashes are already random, so an odd multiplier is a sufficient permutation.
    values = ngrams.astype(np.uint32) | 1
    factors = mix64(np.arange(1, math.prod(banding) + 1)).astype(np.uint32) | 1
    minhashes = np.array(
        [np.minimum.reduceat(values * factor, starts) for factor in factors]
    )
    bands = np.arange(banding.bands, dtype=np.uint64)[:, None] << np.uint64(32)
    for row in minhashes.reshape(banding.rows, banding.bands, len(starts)):
        bands = mix64(bands + row)

    digests = [
        xxh3_128_digest(hashes) if len(hashes) else None
        for hashes in np.split(ngrams, offsets[1:-1])
    ]
    return make_struct_array(
        digest=pa.array(digests, pa.binary()),
        size=sizes,
        bands=to_list_array(
            bands.T.ravel().view(np.int64),
            lengths_to_offsets((sizes > 0) * banding.bands),
        ),
    )


def _verify(tile: pa.Table, threshold: float, ngram: int) -> pa.Table:
    """Return link statistics for similar pairs across a tile's two blocks, or within its only one."""
    is_right = np.asarray(tile["is_guest"])
    left_rows = np.flatnonzero(~is_right)
    right_rows = np.flatnonzero(is_right) if is_right.any() else left_rows

    postings, offsets = _build_inverted_index(tile["text"], ngram)
    sizes = np.bincount(postings, minlength=len(tile))
    intersection = np.zeros((len(left_rows), len(right_rows)))
    for incidence in _incidence_matrices(postings, offsets, len(tile)):
        intersection += incidence[left_rows] @ incidence[right_rows].T
    is_similar = (
        intersection / (sizes[left_rows, None] + sizes[right_rows] - intersection)
        >= threshold
    )

    left, right = np.nonzero(
        np.triu(is_similar, 1) if right_rows is left_rows else is_similar
    )
    link_stats = LinkStats(tile)
    link_stats.add(left_rows[left], right_rows[right])
    return link_stats.to_table()


def _build_inverted_index(
    texts: pa.ChunkedArray, ngram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posting list of each distinct n-gram, as flat text indices and offsets."""
    row_bits = np.uint64(len(texts).bit_length())
    keys = []
    for rows in slices_by_bytes(texts):
        words = Words.of(texts[rows])
        ngrams, offsets = _ngram_hashes(words, words.hashes(), ngram)
        keys.append(
            ngrams << row_bits | (parent_indices(offsets) + rows.start).view(np.uint64)
        )
    keys = np.concatenate(keys)
    keys.sort()
    keys = keys[run_offsets(keys)[:-1]]
    ngrams = keys >> row_bits
    return (keys - (ngrams << row_bits)).view(np.int64), run_offsets(ngrams)


def _incidence_matrices(
    postings: np.ndarray, offsets: np.ndarray, n_texts: int
) -> Iterator[np.ndarray]:
    """Yield column chunks of the text-by-n-gram incidence matrix, for shared n-grams only."""
    doc_freqs = np.diff(offsets)
    shared_ngrams = np.flatnonzero(doc_freqs > 1)
    chunk_size = max(_MAX_CHUNK_VALUES // n_texts, 1)
    for start in range(0, len(shared_ngrams), chunk_size):
        chunk = shared_ngrams[start : start + chunk_size]
        incidence = np.zeros((n_texts, len(chunk)), np.float32)
        columns = np.repeat(np.arange(len(chunk)), doc_freqs[chunk])
        incidence[
            postings[concat_ranges(offsets[chunk], doc_freqs[chunk])], columns
        ] = 1
        yield incidence
