"""Tests that batched splitting, hashing and tokenization match per-text results."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from remitscope.llm.subwords import SubwordEncoder
from remitscope.llm.tasks import slices_by_bytes
from remitscope.llm.words import Words, normalize_whitespace, word_count
from tests.comparing import collect_rows
from tests.llm.corpora import make_documents_df, split_words

# Synthetic fragments that cover splitting and tokenization edge cases.
FRAGMENTS = [*" \t\n\r\x0b\x0c\x00\x1f\x85\xa0\N{EM SPACE}\N{COMBINING ACUTE ACCENT}"]
FRAGMENTS += [*".,!?'aBΣİé中7𝄞", "'s", "<|endoftext|>", "word"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    """Return a reference tokenizer and an encoder whose small cache forces frequent evictions."""
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), SubwordEncoder(
        tokenizer_json, slot_bits=6
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_only_for_identical_words(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings(np.arange(len(words.starts))) == expected
    assert np.diff(words.bounds).tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(expected, hashes)))


def test_long_word_hash_depends_on_chunk_order():
    a, b = "a" * 8, "b" * 8
    assert (
        len(set(Words.of(pa.array([f"{a}{a}{b} {a}{b}{a} {b}{a}{a}"])).hashes())) == 3
    )


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_cached_encoding_matches_tokenizer_ids(encoders, texts):
    tokenizer, encoder = encoders
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ] == expected


def test_slices_cover_all_rows_and_respect_row_boundaries():
    column = pa.array(["x" * 900, None, "", "x" * 5_000, "x"])
    assert slices_by_bytes(column, 1_000) == [slice(0, 1), slice(1, 4), slice(4, 5)]
    assert slices_by_bytes(column[:0]) == []


def test_column_functions_use_same_word_boundaries(spark):
    texts = [None, "", " \t", " a\x0b\x0cb\r\nc\xa0d \x1f "]
    docs_df = make_documents_df(spark, enumerate(texts)).orderBy("doc_id")
    actual = collect_rows(
        docs_df.select(word_count("text"), normalize_whitespace("text"))
    )
    assert actual == [(0, ""), (0, ""), (0, ""), (4, "a b c\xa0d \x1f")]
