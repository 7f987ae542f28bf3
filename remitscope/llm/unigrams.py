"""A word unigram model with add-one smoothing, used as the baseline for other scores.

Words are ASCII-lowercased and identified by a 64-bit hash, and every text has an extra end-of-text
token. All words are counted. The most frequent are looked up in a fixed-size broadcast table and
the rest through a join, which therefore shuffles few tokens and none of the corpus's hot keys.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitscope.llm.arrays import list_sums, run_offsets, to_list_array
from remitscope.llm.tasks import (
    map_partitions,
    make_arrow_udf,
    slice_batches,
    make_struct_array,
)
from remitscope.llm.words import Words
from remitscope.sources.scratch import materialize

_WORD_COUNT_BATCH_SIZE = 1 << 22
_LOOKUP_SCHEMA = "struct<n_words bigint, log_counts double, rest array<bigint>>"


class UnigramModel:
    """Word counts over ``training_df``, of which at most ``2 ** slot_bits`` are broadcast."""

    def __init__(self, training_df: DataFrame, slot_bits: int = 20):
        partial_counts = map_partitions(
            training_df.select("text"), _count_words, "word bigint, count bigint"
        )
        counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        self._counts = materialize(counts, free_shuffles=True)
        self._n_texts = training_df.count()
        n_words, n_distinct = self._counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        self.n_tokens = n_words + self._n_texts
        self.n_distinct = n_distinct + bool(self._n_texts)

        # Slots are indexed by the low bits of the hash. On collision, keep the most frequent word.
        slot = F.col("word").bitwiseAND((1 << slot_bits) - 1).alias("slot")
        frequent_words = (
            self._counts.filter("count > 1")
            .groupBy(slot)
            .agg(F.max_by("word", "count").alias("word"), F.max("count").alias("count"))
            .toArrow()
        )
        slots = np.zeros(1 << slot_bits, [("word", "i8"), ("log_count", "f8")])
        slots["word"][frequent_words["slot"]] = frequent_words["word"]
        slots["log_count"][frequent_words["slot"]] = np.log10(
            np.asarray(frequent_words["count"]) + 1
        )
        self._slots = training_df.sparkSession.sparkContext.broadcast(slots)

    def look_up(self, text: Column | str) -> Column:
        """Look up a text's words in the broadcast table, returning a struct for :meth:`with_scores`."""
        slots = self._slots
        return make_arrow_udf(
            lambda texts: _look_up_word_counts(texts, slots.value), _LOOKUP_SCHEMA
        )(text)

    def with_scores(
        self, df: DataFrame, lookup_col: str, key: str | None = None
    ) -> DataFrame:
        """Replace a :meth:`look_up` column with ``n_tokens, n_known, train_tokens, base_score``.

        The score sums ``log10((count + 1) / (n_tokens + n_distinct + 1))`` over a text's tokens.
        If given, ``key`` must name a unique, non-null column, and ``df`` is read twice. Otherwise
        the rows are assigned ids and materialized first.
        """
        if key is None:
            keyed_df = materialize(
                df.withColumn("_row", F.monotonically_increasing_id())
            )
            return self.with_scores(keyed_df, lookup_col, "_row").drop("_row")
        misses = F.col(f"{lookup_col}.rest")
        n_words = F.col(f"{lookup_col}.n_words")
        joined_counts = (
            df.select(key, F.explode(misses).alias("word"))
            .join(self._counts.hint("merge"), "word")
            .groupBy(key)
            .agg(
                F.count("*").alias("n_found"),
                F.sum(F.log10(F.col("count") + 1)).alias("logs"),
            )
        )
        end_token_log_count = math.log10(self._n_texts + 1)
        denominator = self.n_tokens + self.n_distinct + 1
        partial_scores = {
            "n_tokens": n_words + 1,
            "n_known": n_words - F.size(misses) + int(self._n_texts > 0),
            "train_tokens": F.lit(self.n_tokens).cast("bigint"),
            "base_score": df[lookup_col].log_counts
            + end_token_log_count
            - (n_words + 1) * math.log10(denominator),
        }
        return (
            df.withColumns(partial_scores)
            .join(joined_counts, key, "left")
            .withColumn("n_known", F.col("n_known") + F.zeroifnull("n_found"))
            .withColumn("base_score", F.col("base_score") + F.zeroifnull("logs"))
            .drop(lookup_col, "n_found", "logs")
        )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return words.hashes().view(np.int64), words.bounds


def _count_words(batches):
    def flush_counts(chunks: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(chunks)
        chunks.clear()
        hashes.sort()
        offsets = run_offsets(hashes)
        return pa.record_batch(
            {"word": hashes[offsets[:-1]], "count": np.diff(offsets)}
        )

    pending = []
    for batch in slice_batches(batches, "text"):
        pending.append(_word_hashes(batch["text"])[0])
        if sum(map(len, pending)) >= _WORD_COUNT_BATCH_SIZE:
            yield flush_counts(pending)
    if pending:
        yield flush_counts(pending)


def _look_up_word_counts(texts: pa.Array, slots: np.ndarray) -> pa.StructArray:
    hashes, offsets = _word_hashes(texts)
    entries = slots.take(hashes & (len(slots) - 1))
    misses = np.flatnonzero(entries["word"] != hashes)
    entries["log_count"][misses] = 0
    return make_struct_array(
        n_words=np.diff(offsets),
        log_counts=list_sums(entries["log_count"], offsets),
        rest=to_list_array(hashes[misses], np.searchsorted(misses, offsets)),
    )
