"""Batch subword tokenization with a per-worker cache of token ids for recently seen words.

The ``tokenizers`` library encodes about a megabyte per second. A tokenizer with an end-of-word
suffix encodes each word independently, so a worker can cache the ids and look up whole batches of
text with a few array operations. Other tokenizers fall back to encoding the full texts.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from remitscope.llm.arrays import lengths_to_offsets, concat_ranges
from remitscope.llm.words import Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_SLOT_BITS = 22  # 64 MB of cache slots per worker.
_MAX_CACHED_IDS = 1 << 23
_TRAILING_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_LETTERS = np.array([bytes([code]).isalpha() for code in range(256)])
_PROBE_TEXT = " Two  words,\tit's naïve; no!\r\nNo? 1984: a.b (c).  End.\n"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a tokenizer file's contents, by default the one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> SubwordEncoder:
    """Return the per-process encoder, whose cache is reused across tasks."""
    return SubwordEncoder(definition)


class SubwordEncoder:
    """Caching encoder that matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str, slot_bits: int = _SLOT_BITS):
        self._tokenizer = Tokenizer.from_str(definition)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._ends_word[token_id] = bool(suffix) and token.endswith(suffix)

        # A slot holds a word's hash and its id range in the pool. Collisions evict the older word.
        self._slot_shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros(
            1 << slot_bits, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._pool = np.empty(_MAX_CACHED_IDS, np.uint32)
        self._used = 0

        self._by_word = bool(suffix) and np.array_equal(
            self._encode_by_word(pa.array([_PROBE_TEXT]))[0],
            self._tokenize([_PROBE_TEXT])[0],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened uint32 token ids and per-text offsets. Null texts have no tokens."""
        if self._by_word:
            return self._encode_by_word(texts)
        ids, counts = self._tokenize(texts.fill_null("").to_pylist())
        return ids, lengths_to_offsets(counts)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > _MAX_CACHED_IDS:
            self._slots[:], self._used = 0, 0
        words = _split_trailing_punctuation(Words.of(texts))
        hashes = words.hashes()
        slots = (hashes >> self._slot_shift).view(np.int64)
        entries = self._slots.take(slots)

        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_entries = self._learn(words.strings(unique_misses))
        new_entries["hash"] = hashes[unique_misses]
        self._slots[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )

        counts = entries["count"].astype(np.int64)
        return (
            self._pool[concat_ranges(entries["start"], counts)],
            lengths_to_offsets(counts)[words.bounds],
        )

    def _learn(self, words: Sequence[str]) -> np.ndarray:
        entries = np.zeros(len(words), self._slots.dtype)
        is_alpha = np.fromiter(map(str.isalpha, words), bool, len(words))
        for mask, tokenize in (
            (is_alpha, self._tokenize_plain),
            (~is_alpha, self._tokenize),
        ):
            ids, counts = tokenize(list(compress(words, mask.tolist())))
            start, self._used = self._used, self._used + len(ids)
            if self._used > len(self._pool):
                self._pool = np.resize(self._pool, self._used)
            self._pool[start : self._used] = ids
            entries["start"][mask] = start + lengths_to_offsets(counts)[:-1]
            entries["count"][mask] = counts
        return entries

    def _tokenize_plain(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words as joined text for speed, provided each yields one end-of-word token."""
        ids, _ = self._tokenize(
            [" ".join(words[i : i + 256]) for i in range(0, len(words), 256)]
        )
        ends = np.flatnonzero(self._ends_word[ids])
        if len(ends) != len(words):
            return self._tokenize(words)
        return ids, np.diff(ends, prepend=-1)

    def _tokenize(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, np.fromiter(map(len, encodings), np.int64, len(encodings))


def _split_trailing_punctuation(words: Words) -> Words:
    """Split off trailing punctuation, so that ``end.`` and ``end,`` both reuse the cached ``end``."""
    has_punctuation = (
        _TRAILING_PUNCTUATION[words.data[words.ends - 1]]
        & _LETTERS[words.data[words.ends - 2]]
    )
    split_indices = np.flatnonzero(has_punctuation)
    punctuation_offsets = words.ends[split_indices] - 1
    return words._replace(
        starts=np.insert(words.starts, split_indices + 1, punctuation_offsets),
        ends=np.insert(words.ends, split_indices, punctuation_offsets),
        bounds=words.bounds + np.searchsorted(split_indices, words.bounds),
    )
