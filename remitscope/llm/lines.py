"""Line-level deduplication: remove blocks of lines that a document shares with an earlier one.

Documents that share a *rare* line form a candidate pair. Each pair is aligned by patience diff, and
matching blocks that meet the minimum length are removed from the later document.

A frequent line is a weak signal of overlap and would generate too many pairs. Instead, it is hashed
together with the lines after it, and with those before it, until they reach the minimum length.
Each such *run* is removed, without alignment, from every document but the first that contains it.
Runs cover every block of frequent lines, so they remove everything that all-pairs alignment would,
regardless of the number or order of copies, and the cost scales only with the line count. A
frequent line of several words is treated as boilerplate and forms its own run, however short it is.

Pairs are aligned on 64-bit line hashes. The full texts are shuffled once, to apply the removals.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from remitscope.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    parent_indices,
    mix64,
    to_list_array,
)
from remitscope.llm.carried import PassthroughColumns
from remitscope.llm.patience import find_common_blocks
from remitscope.llm.tasks import map_partitions, make_arrow_udf, make_struct_array
from remitscope.operators.joins import join_to_aggregate
from remitscope.sources.scratch import materialize

_LINE_INDEX_SCHEMA = (
    "struct<numbers array<int>, lengths array<int>, hashes array<bigint>, "
    "keys array<struct<line bigint, is_new boolean, run bigint, start int, end int>>>"
)


def remove_common_blocks(
    docs: DataFrame,
    min_block_bytes: int = 50,
    max_rare_holders: int = 8,
    min_boilerplate_words: int = 3,
) -> DataFrame:
    """Remove blocks from ``text`` that align with a document that has a smaller ``doc_id``.

    A block is a sequence of consecutive lines totalling at least ``min_block_bytes``, so short
    coincidental matches are kept. Lines are split on ``\\n`` and stripped before comparison. Blank
    lines are ignored during alignment and removed along with any block that contains them.
    Comparisons use the original texts. A block of lines that occur in more than
    ``max_rare_holders`` documents is removed even if it has moved; a block of rarer lines is kept
    unless a diff aligns it. A line above that frequency with at least ``min_boilerplate_words``
    words is removed from all but the first document, regardless of its length. Adds or replaces
    ``n_lines`` (before removal), ``n_removed`` and ``removed_lines`` (zero-based).

    All rows and other columns are preserved. A null text stays null and has no lines. Rows with a
    null id are excluded from matching, and rows with the same id are not compared with each other.
    Texts are never truncated, and empty input produces empty output.
    """
    text = F.col("whole")
    passthrough = PassthroughColumns(
        docs, "text", "n_lines", "n_removed", "removed_lines"
    )
    # The hash distinguishes different texts that share an id.
    doc_key = F.struct(
        F.col("doc_id").cast("bigint").alias("id"), F.hash("text").alias("text_hash")
    )
    keyed_docs = docs.select(
        doc_key.alias("document"), F.col("text").alias("whole"), *passthrough.hidden
    )

    line_index_col = make_arrow_udf(
        lambda texts: _index_lines(texts, min_block_bytes, min_boilerplate_words),
        _LINE_INDEX_SCHEMA,
    )(text)
    line_index = materialize(
        keyed_docs.filter(F.isnotnull("document.id"))
        .select("document", line_index_col.alias("outline"))
        .select("document", "outline.*")
        .dropDuplicates(["document"])
    )
    shared_keys = _find_shared_keys(line_index)
    is_rare = F.col("holders") <= max_rare_holders
    aligned_lines = _find_aligned_lines(
        _find_candidate_pairs(shared_keys.filter(is_rare)), line_index, min_block_bytes
    )
    removals = materialize(
        aligned_lines.union(_find_repeated_runs(shared_keys.filter(~is_rare)))
        .select("document", F.explode("removed").alias("number"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("number")).alias("removed")),
        free_shuffles=True,
    )

    removed = F.col("removed")
    output_columns = {
        "text": F.when(removed.isNull(), text).otherwise(_remove_lines(text, removed)),
        "n_lines": F.zeroifnull(F.array_size(F.split(text, "\n"))).cast("bigint"),
        "n_removed": F.zeroifnull(F.array_size(removed)).cast("bigint"),
        "removed_lines": F.coalesce(removed, F.array()),
    }
    # Force a sort-merge join: the removals compress too well for file size to justify a broadcast.
    joined = keyed_docs.join(removals.hint("merge"), "document", "left")
    return joined.withColumns(output_columns).select(
        *passthrough.restored, *output_columns
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    # If the lines were a column, a filter on the result would re-split the text for every line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def _index_lines(
    texts: pa.Array, min_block_bytes: int, min_words: int
) -> pa.StructArray:
    """Compute the line number, length and hash of each non-blank line, plus a key per run.

    A key holds the line hash, the run hash (null if the run extends beyond the text), and the run's
    first and last line numbers. ``is_new`` is set on one key per distinct line of a text.
    """
    lines_by_doc = [
        text.split(b"\n") for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ]
    lines = [line.strip() for doc_lines in lines_by_doc for line in doc_lines]
    raw_offsets = lengths_to_offsets(
        np.array([len(doc_lines) for doc_lines in lines_by_doc])
    )
    lengths = np.fromiter(map(len, lines), np.int32, len(lines))
    nonblank_idx = np.flatnonzero(lengths)
    lengths = lengths[nonblank_idx]
    offsets = np.searchsorted(nonblank_idx, raw_offsets)
    doc_idx = parent_indices(offsets)
    hashes = np.array([xxh3_64_intdigest(line) for line in lines if line], np.uint64)
    line_numbers = (nonblank_idx - raw_offsets[doc_idx]).astype(np.int32)

    short_idx = np.flatnonzero(lengths < min_block_bytes)
    is_phrase = np.zeros(len(lengths), bool)
    is_phrase[short_idx] = [
        len(lines[i].split()) >= min_words for i in nonblank_idx[short_idx].tolist()
    ]
    line_idx, starts, ends = _find_line_runs(lengths, is_phrase, min_block_bytes)
    run_doc_idx = doc_idx[line_idx]
    in_bounds = (starts >= offsets[run_doc_idx]) & (ends <= offsets[run_doc_idx + 1])
    starts = np.where(in_bounds, starts, line_idx)
    ends = np.where(in_bounds, ends, line_idx + 1)
    hash_bytes = hashes.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    run_hashes = [
        xxh3_64_intdigest(hash_bytes[8 * start : 8 * end]) for start, end in spans
    ]
    is_new = np.zeros(len(line_idx), bool)
    is_new[np.unique(mix64(run_doc_idx) + hashes[line_idx], return_index=True)[1]] = (
        True
    )
    keys = make_struct_array(
        line=hashes[line_idx].view(np.int64),
        is_new=is_new,
        run=pa.array(np.array(run_hashes, np.uint64).view(np.int64), mask=~in_bounds),
        start=line_numbers[starts],
        end=line_numbers[ends - 1],
    )
    return make_struct_array(
        numbers=to_list_array(line_numbers, offsets),
        lengths=to_list_array(lengths, offsets),
        hashes=to_list_array(hashes.view(np.int64), offsets),
        keys=to_list_array(keys, np.searchsorted(line_idx, offsets)),
    )


def _find_line_runs(
    lengths: np.ndarray, is_phrase: np.ndarray, min_block_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line, start and end of every run as indices into ``lengths``, ordered by line.

    Each line gets the shortest run of at least ``min_block_bytes`` that starts at it. These runs
    miss a block's short trailing lines and the blank lines between long ones, so each line also
    gets the shortest such run of two or more lines that ends at it. A short line flagged by
    ``is_phrase`` gets a third run containing only itself.
    """
    indices = np.arange(len(lengths))
    byte_offsets = lengths_to_offsets(lengths)
    min_bytes = max(min_block_bytes, 1)
    forward_ends = np.searchsorted(byte_offsets, byte_offsets[:-1] + min_bytes)
    backward_starts = (
        np.minimum(
            np.searchsorted(byte_offsets, byte_offsets[1:] - min_bytes, side="right"),
            indices,
        )
        - 1
    )
    starts = np.column_stack([indices, backward_starts, indices])
    ends = np.column_stack([forward_ends, indices + 1, indices + 1])
    run_mask = np.column_stack([np.ones((len(indices), 2), bool), is_phrase])
    return np.nonzero(run_mask)[0], starts[run_mask], ends[run_mask]


def _find_shared_keys(line_index: DataFrame) -> DataFrame:
    """Return the keys of lines in multiple documents, with the document frequency ``holders``."""
    line_keys = line_index.select("document", F.inline("keys"))
    doc_freqs = (
        line_keys.filter("is_new").groupBy("line").agg(F.count("*").alias("holders"))
    )
    return materialize(
        line_keys.join(
            materialize(doc_freqs.filter("holders > 1")).hint("merge"), "line"
        )
    )


def _find_candidate_pairs(rare_keys: DataFrame) -> DataFrame:
    """Return the distinct ``document, earlier`` pairs to align."""
    postings = rare_keys.filter("is_new").select("line", "document")
    pairs = postings.join(postings.toDF("line", "earlier"), "line").select(
        "document", "earlier"
    )
    return pairs.filter("earlier.id < document.id").distinct()


def _find_repeated_runs(frequent_keys: DataFrame) -> DataFrame:
    """Return ``document, removed``: the line numbers of each run seen in an earlier document."""
    runs = frequent_keys.filter(F.isnotnull("run"))
    first_doc_ids = runs.groupBy("run").agg(F.min("document.id").alias("first_id"))
    duplicates = join_to_aggregate(runs, first_doc_ids, ["run"]).filter(
        "first_id < document.id"
    )
    return duplicates.select("document", F.sequence("start", "end").alias("removed"))


def _find_aligned_lines(
    pairs: DataFrame, line_index: DataFrame, min_block_bytes: int
) -> DataFrame:
    """Align each pair and return ``document, removed``: the line numbers to remove."""

    def align_batches(batches):
        for batch in batches:
            columns = [
                _iter_lists(batch[name])
                for name in ("old", "hashes", "lengths", "numbers")
            ]
            removed = [
                [
                    line_number
                    for _, start, size in find_common_blocks(old_hashes, new_hashes)
                    if sum(lengths[start : start + size]) >= min_block_bytes
                    for line_number in range(
                        line_numbers[start], line_numbers[start + size - 1] + 1
                    )
                ]
                for old_hashes, new_hashes, lengths, line_numbers in zip(*columns)
            ]
            removed = pa.array(removed, pa.list_(pa.int32()))
            yield pa.record_batch({"document": batch["document"], "removed": removed})

    earlier_docs = line_index.select(
        F.col("document").alias("earlier"), F.col("hashes").alias("old")
    )
    paired_docs = (
        pairs.join(earlier_docs, "earlier")
        .join(line_index, "document")
        .drop("earlier", "keys")
    )
    schema = "document struct<id bigint, text_hash int>, removed array<int>"
    return map_partitions(paired_docs, align_batches, schema)


def _iter_lists(column: pa.Array) -> Iterator[list[int]]:
    """Lazily convert each row of an Arrow list column to a Python list."""
    values, offsets = from_list_array(column)
    return (values[start:end].tolist() for start, end in pairwise(offsets.tolist()))
