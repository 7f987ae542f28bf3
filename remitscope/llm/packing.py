"""Pack tokenized documents into fixed-length sequences using best-fit decreasing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). The pieces are randomly partitioned into shards, each of which has the same length
distribution as the corpus and is packed by one task. Compared with packing all pieces globally,
this costs at most about one extra sequence per shard. Only lengths are shuffled to the packing
tasks, never tokens.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitscope.llm.arrays import lengths_to_offsets, concat_ranges, to_binary_array
from remitscope.llm.subwords import encoder_for, broadcast_tokenizer
from remitscope.llm.tasks import map_groups, map_partitions, slice_batches
from remitscope.sources.scratch import materialize

_PIECE_COLUMNS = "piece int, start bigint, length bigint, ids binary"
_PLACED_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint"
)
_PIECE_KEY = ("doc_id", "piece", "length", "ids_crc32")


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = 4096,
    eos_id: int = 1,
    tokenizer_path: str | None = None,
    phase: Column | None = None,
) -> DataFrame:
    """Tokenize ``doc_id, text`` and return ``doc_id, piece, start, length, ids`` for each piece.

    A document is encoded as its subword ids followed by ``eos_id``, so a null or empty text yields
    only that id. Every piece but the last has ``capacity`` ids. Ids are stored as little-endian
    unsigned 32-bit integers. Each row is a separate document, even if its id is null or duplicated.
    Other columns are ignored, and an empty input yields no pieces.

    ``phase`` identifies the segment of the training order that a row belongs to, such as its file.
    It is added to the pieces for :func:`assign_pieces_to_sequences`, and should have far fewer
    distinct values than there are rows.
    """
    phase_cols = [] if phase is None else [phase.alias("phase")]
    input_df = docs.select(*phase_cols, F.col("doc_id").cast("bigint"), "text")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_partition(batches):
        for batch in slice_batches(batches, "text"):
            ids, offsets = encoder_for(tokenizer.value).encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_idx, piece = np.repeat(
                np.arange(len(doc_lengths)), n_pieces
            ), concat_ranges(0, n_pieces)
            lengths = np.minimum(doc_lengths[doc_idx] - piece * capacity, capacity)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(doc_idx)
                        for name in batch.schema.names[:-1]
                    },
                    "piece": piece.astype(np.int32),
                    "start": piece * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(lengths)
                    ),
                }
            )

    return map_partitions(
        input_df, chunk_partition, f"{input_df.schema[:-1].toDDL()}, {_PIECE_COLUMNS}"
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = 4096, pieces_per_shard: int = 100_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    The result has ``ids_crc32`` in place of ``ids``. Duplicate pieces each get their own position,
    and pieces of equal length are packed in ascending ``doc_id, piece`` order. If the pieces have a
    ``phase``, each shard covers consecutive phases, and sequence ids increase with the shard id.
    """
    piece_metadata = materialize(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )

    def pack_shard(shard_pieces: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        ordered = shard_pieces.sort_by(sort_keys)
        bins, offsets = best_fit(ordered["length"].to_pylist(), capacity)
        sequence_ids = np.array(bins) + (ordered["shard"][0].as_py() << 32)
        assigned = ordered.drop_columns("shard").append_column(
            "sequence_id", [sequence_ids]
        )
        return assigned.append_column("offset", [offsets])

    return map_groups(
        _assign_shards(piece_metadata, pieces_per_shard),
        ["shard"],
        pack_shard,
        _PLACED_SCHEMA,
    )


def pack_sequences(
    docs: DataFrame,
    capacity: int = 4096,
    eos_id: int = 1,
    tokenizer_path: str | None = None,
    phase: Column | None = None,
) -> DataFrame:
    """Build the packed training sequences: ``sequence_id, ids, pieces``.

    ``ids`` are little-endian unsigned 32-bit integers without padding, and ``pieces`` lists
    ``offset, length, doc_id, piece``, from which a trainer builds its attention mask.
    """
    pieces = materialize(
        tokenize_and_chunk(docs, capacity, eos_id, tokenizer_path, phase)
    )
    # A struct key makes the join null-safe, because null fields compare as equal.
    join_key = F.struct(*_PIECE_KEY).alias("key")
    piece_tokens = pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        join_key, "ids"
    )
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        assign_pieces_to_sequences(pieces, capacity)
        .select("*", join_key)
        .join(piece_tokens.dropDuplicates(["key"]), "key")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.reduce(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the fullest bin it fits. Return the bin ids and offsets."""
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"A piece of {max(lengths)} ids does not fit a sequence of {capacity}"
        )
    open_bins = _OpenBins(capacity)
    bins, offsets, n_bins = [], [], 0
    for length in lengths:
        if free_space := open_bins.least_room_for(length):
            bin_id = open_bins.pop(free_space)
        else:
            bin_id = n_bins
            free_space = capacity
            n_bins = n_bins + 1
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            open_bins.push(free_space - length, bin_id)
    return bins, offsets


def _assign_shards(pieces: DataFrame, pieces_per_shard: int) -> DataFrame:
    """Give each piece a random position within its phase, then split them into equal shards."""
    n_pieces = max(pieces.count(), 1)
    # The row index in the materialized file distinguishes any number of duplicate rows.
    hashed = pieces.withColumn("lot", F.xxhash64(*_PIECE_KEY, "_metadata.row_index"))
    position = F.pmod("lot", F.lit(n_pieces))
    if "phase" in pieces.columns:
        phase_counts = pieces.groupBy(F.col("phase").alias("counted")).count()
        phase_counts = phase_counts.withColumn(
            "through", F.sum("count").over(Window.orderBy("counted"))
        )
        hashed = hashed.join(materialize(phase_counts), F.expr("phase <=> counted"))
        position = F.expr("through - 1 - pmod(lot, count)")
    shard = F.floor(position / n_pieces * math.ceil(n_pieces / pieces_per_shard))
    return hashed.select(*pieces.drop("phase").columns, shard.alias("shard"))


class _OpenBins:
    """Open bins indexed by free space, backed by a max segment tree.

    Leaf ``r`` holds ``r`` if some bin has exactly that much free space, and 0 otherwise. Every
    operation traverses one path, so it takes O(log capacity) time however many bins are open.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def least_room_for(self, length: int) -> int:
        """Return the smallest free space of any bin that fits ``length``, or 0 if none does."""
        if self._most_room[1] < length:
            return 0
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return self._most_room[node]

    def push(self, free_space: int, bin_id: int) -> None:
        if not self._bins[free_space]:
            self._set_leaf(free_space, free_space)
        self._bins[free_space].append(bin_id)

    def pop(self, free_space: int) -> int:
        if len(self._bins[free_space]) == 1:
            self._set_leaf(free_space, 0)
        return self._bins[free_space].pop()

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node >>= 1
