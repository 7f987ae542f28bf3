"""Exact substring deduplication using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, the *anchors*, so that every window
contains a complete anchor. The anchors are probed with the rolling hash at every word position. A
duplicated window therefore has a hit at its first occurrence and at every later one.

A block may have millions of hits, so hits are not extended pairwise. Instead, each hit is expanded
to its surrounding windows, equal windows are grouped, and all but the first are marked as
duplicates. Overlapping duplicates are then merged into maximal spans.

Hashes are shuffled as packed arrays, one per text batch and hash bucket. Each batch resolves its
own duplicates locally and emits each hash only once, so a frequent passage cannot skew a bucket.
Two windows in a bucket are treated as equal if another 64 hash bits match, which gives a false
positive rate of one in 10 ** 13.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.llm.arrays import (
    from_binary_array,
    from_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    to_binary_array,
    to_list_array,
)
from remitscope.llm.carried import PassthroughColumns
from remitscope.llm.tasks import (
    map_groups,
    map_partitions,
    make_arrow_udf,
    slice_batches,
    make_struct_array,
)
from remitscope.llm.words import Words, rolling_hashes
from remitscope.operators.joins import possibly_in
from remitscope.sources.scratch import materialize

# ``place`` is a word index. For windows, its upper 32 bits hold the text's hash, to distinguish
# different texts that share an id.
_PROBE_DTYPE = np.dtype([("tag", "u4"), ("place", "i4"), ("doc_id", "i8")])
_WINDOW_DTYPE = np.dtype([("tag", "u8"), ("place", "i8"), ("doc_id", "i8")])
_RESOLVED_TAG = (
    0  # Sentinel for records already known to match. Never assigned to a hash.
)
_SHUFFLE_BATCH_BYTES = 2 << 20
_PACKED_SCHEMA = "bucket bigint, records binary"
_RESULT_SCHEMA = (
    "struct<text string, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start bigint, end bigint>>>"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 6 << 20
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Duplicates are detected on the original input, and the remaining text keeps its whitespace.
    Adds or replaces ``n_words``, ``n_removed`` and ``removed_spans``, the maximal duplicate spans
    as ``start, end`` word indexes. Each task compares the hashes of about ``bucket_bytes`` of text
    at a time.

    All rows and other columns are preserved. A null text stays null and has no words. Rows with a
    null id are excluded from matching. Identical rows count as one document, and different texts
    that share an id are ordered by hash. Texts are never truncated, and empty input gives empty
    output.
    """
    block = (window + 1) // 2
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_bytes // bucket_bytes + 1, n_partitions)
    passthrough = PassthroughColumns(
        docs, "text", "n_words", "n_removed", "removed_spans"
    )
    text = F.col("text")
    df = docs.select(F.col("doc_id").cast("bigint"), text, *passthrough.hidden)

    def emit_probes(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _build_probes(batch, block, n_buckets)

    def expand_hits(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _windows_around_hits(batch, block, window, n_buckets)

    def remove_spans(
        texts: pa.Array, text_hashes: pa.Array, positions: pa.Array
    ) -> pa.Array:
        return _remove_duplicate_spans(texts, text_hashes, positions, window)

    texts = df.select("doc_id", text).filter(F.isnotnull("doc_id"))
    hits = _find_positions_by_document(
        texts, emit_probes, _PROBE_DTYPE, partial(_is_hit, block=block), n_buckets
    )
    # The probes account for most of the shuffle data and are not needed again.
    hits = materialize(hits, free_shuffles=True)

    hit_texts = possibly_in(texts, hits, ["doc_id"]).join(hits, "doc_id")
    hit_texts = hit_texts.withColumn("text_hash", F.hash(text))
    duplicates = _find_positions_by_document(
        hit_texts, expand_hits, _WINDOW_DTYPE, _is_duplicate_window, n_buckets
    )
    duplicates = materialize(duplicates, free_shuffles=True)

    result = make_arrow_udf(remove_spans, _RESULT_SCHEMA)(text, F.hash(text), "places")
    df = df.join(duplicates, "doc_id", "left").withColumn("result", result)
    return df.select(*passthrough.restored, "result.*")


def _find_positions_by_document(
    texts: DataFrame,
    emit_records: Callable[[pa.RecordBatch], pa.RecordBatch],
    dtype: np.dtype,
    is_match: Callable[[np.ndarray], np.ndarray],
    n_buckets: int,
) -> DataFrame:
    """Group records by tag and return ``doc_id, places`` for the matching records."""

    def find_matches(bucket: pa.Table) -> pa.Table:
        records, _ = from_binary_array(bucket["records"], dtype)
        records = records.take(np.argsort(records["tag"]))
        matches = records[(records["tag"] == _RESOLVED_TAG) | is_match(records)]
        matches = matches.take(np.argsort(matches["doc_id"]))
        matches["tag"] = _RESOLVED_TAG
        return pa.table(_bucket_records(matches, mix64(matches["doc_id"]), n_buckets))

    def collect_positions(bucket: pa.Table) -> pa.Table:
        records, _ = from_binary_array(bucket["records"], dtype)
        records = records.take(np.lexsort((records["place"], records["doc_id"])))
        offsets = run_offsets(records["doc_id"])
        positions = to_list_array(records["place"].astype(np.int64), offsets)
        return pa.table(
            {"doc_id": records["doc_id"][offsets[:-1]], "places": positions}
        )

    # Local deduplication depends on batch contents, so sort to get the same batches on task retry.
    texts = texts.sortWithinPartitions("doc_id", "text")
    packed_df = map_partitions(
        texts,
        lambda batches: map(
            emit_records, slice_batches(batches, "text", _SHUFFLE_BATCH_BYTES)
        ),
        _PACKED_SCHEMA,
    )
    matches_df = map_groups(packed_df, ["bucket"], find_matches, _PACKED_SCHEMA)
    return map_groups(
        matches_df, ["bucket"], collect_positions, "doc_id bigint, places array<bigint>"
    )


def _build_probes(batch: pa.RecordBatch, block: int, n_buckets: int) -> pa.RecordBatch:
    """Build a probe for the block starting at each word. Every ``block``-th probe is an anchor."""
    words = Words.of(batch["text"])
    starts, counts = words.windows(block)
    positions = concat_ranges(0, counts)
    hashes = rolling_hashes(words.hashes(), block)[starts] & ~np.uint64(1)
    # Sort anchors first among equal blocks, so that an anchor represents the group.
    order = np.argsort(hashes | (positions % block > 0))
    hashes = hashes[order]

    records = np.empty(len(order), _PROBE_DTYPE)
    records["tag"] = hashes.astype(np.uint32) | 1
    records["place"] = positions[order]
    records["doc_id"] = np.repeat(np.asarray(batch["doc_id"]), counts)[order]
    offsets = run_offsets(hashes)
    group_sizes = np.diff(offsets)
    local_duplicates = records[np.repeat(group_sizes > 1, group_sizes)]
    return _pack_records(
        records.take(offsets[:-1]), hashes[offsets[:-1]], local_duplicates, n_buckets
    )


def _is_hit(probes: np.ndarray, block: int) -> np.ndarray:
    """Flag blocks that occur repeatedly, at least once as an anchor. Input must be sorted by tag."""
    offsets = run_offsets(probes["tag"])
    group_sizes = np.diff(offsets)
    has_anchor = np.logical_or.reduceat(probes["place"] % block == 0, offsets[:-1])
    return np.repeat(has_anchor & (group_sizes > 1), group_sizes)


def _windows_around_hits(
    batch: pa.RecordBatch, block: int, window: int, n_buckets: int
) -> pa.RecordBatch:
    """Build a record for every window that has a hit within its first ``block`` words."""
    words = Words.of(batch["text"])
    positions, offsets = from_list_array(batch["places"])
    hit_indices = positions + words.bounds[parent_indices(offsets)]
    cumulative_hits = np.cumsum(
        np.bincount(hit_indices + 1, minlength=len(words.starts) + 1)
    )
    starts, counts = words.windows(window)
    has_hit = cumulative_hits[starts + block] > cumulative_hits[starts]
    starts = starts[has_hit]
    rows = np.repeat(np.arange(len(counts)), counts)[has_hit]

    word_hashes = words.hashes()
    records = np.empty(len(starts), _WINDOW_DTYPE)
    records["tag"] = np.maximum(rolling_hashes(word_hashes, window)[starts], 1)
    records["place"] = np.asarray(batch["text_hash"], np.int64)[rows] << 32
    records["place"] += starts - words.bounds[rows]
    records["doc_id"] = np.asarray(batch["doc_id"])[rows]

    order = np.argsort(records["tag"])
    records = records.take(order)
    starts = starts[order]
    is_duplicate = _is_duplicate_window(records)
    unique_indices = np.flatnonzero(~is_duplicate)
    unique_indices = unique_indices[run_offsets(records["tag"][unique_indices])[:-1]]
    hashes = rolling_hashes(word_hashes, window, seed=1)[starts[unique_indices]]
    return _pack_records(
        records.take(unique_indices), hashes, records[is_duplicate], n_buckets
    )


def _is_duplicate_window(windows: np.ndarray) -> np.ndarray:
    """Flag windows that duplicate an earlier window. Input must be sorted by tag."""
    offsets = run_offsets(windows["tag"])
    is_duplicate = np.zeros(len(windows), bool)
    for field in ("doc_id", "place"):
        values = np.where(is_duplicate, np.iinfo(np.int64).max, windows[field])
        is_duplicate |= values > np.repeat(
            np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets)
        )
    return is_duplicate


def _pack_records(
    records: np.ndarray, hashes: np.ndarray, resolved: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Bucket ``records`` by their ``hashes`` and distribute the ``resolved`` records evenly."""
    resolved["tag"] = _RESOLVED_TAG
    salted_hashes = mix64(
        mix64(resolved["doc_id"]) + (resolved["place"] >> 8).astype(np.uint64)
    )
    return _bucket_records(
        np.concatenate([records, resolved]), np.append(hashes, salted_hashes), n_buckets
    )


def _bucket_records(
    records: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    buckets = (hashes >> np.uint64(32)).view(np.int64) * n_buckets >> 32
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    buckets = buckets[order]
    offsets = run_offsets(buckets)
    blobs = to_binary_array(records.take(order), offsets)
    return pa.record_batch({"bucket": buckets[offsets[:-1]], "records": blobs})


def _remove_duplicate_spans(
    texts: pa.Array, text_hashes: pa.Array, duplicate_positions: pa.Array, window: int
) -> pa.StructArray:
    words = Words.of(texts)
    positions, list_offsets = from_list_array(duplicate_positions)
    rows = parent_indices(list_offsets)
    is_same_text = positions >> 32 == np.asarray(text_hashes)[rows]
    starts = positions[is_same_text] & 0xFFFFFFFF
    rows = rows[is_same_text]

    # Merge overlapping or adjacent duplicate windows into one span.
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > window) | (np.diff(rows) > 0)
    starts, ends, rows = (
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + window,
        rows[is_boundary[:-1]],
    )

    # Spans include their trailing whitespace. ``words.data`` has one extra byte per text.
    content, offsets = from_binary_array(texts, np.uint8)
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.bounds[rows] + starts] - rows - 1
    byte_ends = np.minimum(
        word_starts[words.bounds[rows] + ends] - rows - 1, offsets[rows + 1]
    )
    removed_indices = concat_ranges(byte_starts, byte_ends - byte_starts)
    deduplicated = to_binary_array(
        np.delete(content, removed_indices),
        offsets - np.searchsorted(removed_indices, offsets),
    )
    return make_struct_array(
        text=pc.if_else(texts.is_valid(), deduplicated.view(pa.string()), None),
        n_words=np.diff(words.bounds),
        n_removed=np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
        removed_spans=to_list_array(
            make_struct_array(start=starts, end=ends),
            np.searchsorted(rows, np.arange(len(texts) + 1)),
        ),
    )
