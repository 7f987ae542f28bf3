"""Tests for best-fit packing, using a brute-force bin scan and a sequence round trip."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from remitscope.llm import queries
from remitscope.llm.packing import (
    best_fit,
    tokenize_and_chunk,
    pack_sequences,
    assign_pieces_to_sequences,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, random_text, with_conflicting_columns


@pytest.fixture(scope="module")
def pieces_of():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")

    def chunk_documents(rows, capacity):
        for doc_id, text in rows:
            ids = np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
            )
            for piece, start in enumerate(range(0, len(ids), capacity)):
                yield doc_id, piece, start, ids[start : start + capacity]

    return chunk_documents


def count_gapless_sequences(assignments_df, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(assignments_df, "sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets), sum(end_offsets.values()) / capacity


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_best_fit_selects_tightest_bin(case):
    (capacity, lengths), loads = case, []
    for length, bin_index, offset in zip(lengths, *best_fit(lengths, capacity)):
        candidate_loads = [load for load in loads if load + length <= capacity]
        loads += [] if candidate_loads else [0]
        assert offset == loads[bin_index] == max(candidate_loads, default=0)
        loads[bin_index] += length


def test_best_fit_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        best_fit([5], 4)


def test_query_packs_all_pieces_near_optimally(
    spark, sample_folder, sample_documents, pieces_of
):
    assignments_df = queries.sequence_packing(spark, sample_folder)
    pieces = pieces_of([(doc["doc_id"], doc["text"]) for doc in sample_documents], 4096)
    expected = [(*location, len(ids), zlib.crc32(ids)) for *location, ids in pieces]
    assert_same_rows(
        collect_rows(assignments_df.drop("sequence_id", "offset")), expected
    )
    n_sequences, lower_bound = count_gapless_sequences(assignments_df, 4096)
    assert n_sequences < lower_bound + 2


def test_each_shard_adds_at_most_one_extra_sequence(spark, rng):
    rows = [(i, random_text(rng, rng.randint(0, 25))) for i in range(2_000)] + [
        (7, "again")
    ] * 1_000
    assignments_df = assign_pieces_to_sequences(
        tokenize_and_chunk(make_documents_df(spark, rows), 256),
        256,
        pieces_per_shard=600,
    )
    n_sequences, lower_bound = count_gapless_sequences(assignments_df, 256)
    assert assignments_df.count() == 3_000 and n_sequences < lower_bound + 6


def test_sequences_are_ordered_by_curriculum_phase(spark, rng):
    docs_df = make_documents_df(spark, [(i, random_text(rng, 5)) for i in range(1_000)])
    pieces_df = tokenize_and_chunk(
        docs_df, 256, phase=F.expr("nullif(doc_id div 100, 0)")
    )
    assignments = collect_rows(
        assign_pieces_to_sequences(pieces_df, 256, pieces_per_shard=200),
        "sequence_id",
        "doc_id",
    )
    assert [doc_id // 200 for _, doc_id in sorted(assignments)] == [
        i // 200 for i in range(1_000)
    ]


def test_packed_sequences_round_trip_all_documents(spark, rng, pieces_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (3, "other"),
    ]
    rows += [(4, "a " * 63), (5, "a " * 64), (6, random_text(rng, 80_000))]
    actual = Counter()
    for _, ids, pieces in collect_rows(
        pack_sequences(with_conflicting_columns(make_documents_df(spark, rows)), 64)
    ):
        assert len(ids) == 4 * sum(piece["length"] for piece in pieces) <= 4 * 64
        for offset, length, doc_id, piece in map(dict.values, pieces):
            actual[doc_id, piece, ids[4 * offset : 4 * (offset + length)]] += 1
    assert actual == Counter(
        (d, piece, ids.tobytes()) for d, piece, _, ids in pieces_of(rows, 64)
    )


def test_empty_input(spark):
    assert pack_sequences(make_documents_df(spark, [])).collect() == []
