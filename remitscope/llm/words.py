"""Vectorized word splitting and hashing that avoids creating a Python object per word.

A word is a maximal sequence of characters other than ASCII whitespace.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from remitscope.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    list_sums,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = 0x20
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.greatest(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    collapsed = F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return F.coalesce(F.trim(collapsed), F.lit(""))


class Words(NamedTuple):
    """A batch of words: word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` are per-text offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        content, offsets = from_binary_array(texts, np.uint8)
        # Pad with a space before each text and eight after the last, so 64-bit reads stay in bounds.
        data = np.insert(content, np.append(offsets, [len(content)] * 7), _SPACE)
        is_whitespace = (data == _SPACE) | (data - np.uint8(0x09) <= 0x0D - 0x09)
        transitions = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        starts = transitions[::2] + 1
        ends = transitions[1::2] + 1
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, offsets + np.arange(len(offsets))),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_at(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            content = uint64_view[offsets] & _LOW_BYTE_MASKS.take(
                bytes_left, mode="clip"
            )
            return mix64(content + bytes_left.view(np.uint64) * _GOLDEN_RATIO_64)

        lengths = self.ends - self.starts
        hashes = hash_at(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) >> 3
        offsets = np.repeat(
            self.starts[long_words], n_extra_chunks
        ) + 8 * concat_ranges(1, n_extra_chunks)
        chunk_hashes = hash_at(
            offsets, np.repeat(self.ends[long_words], n_extra_chunks) - offsets
        )
        hashes[long_words] += list_sums(
            chunk_hashes, lengths_to_offsets(n_extra_chunks), np.uint64
        )
        return hashes

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the words at ``indices`` to Python strings."""
        data = self.data.tobytes()
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [data[start:end].decode(errors="replace") for start, end in spans]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word window within a text, and counts per text."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts


def rolling_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash ``hashes[i:i + width]`` for every ``i``. Different seeds give independent hashes."""
    multiplier = mix64(np.array([seed + 1]))[0] << np.uint64(3) | np.uint64(5)
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        window_hashes += hashes[offset : offset + n_windows]
        window_hashes *= multiplier
    return mix64(window_hashes)
