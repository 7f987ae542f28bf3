"""Score texts with a causal self-attention model trained on the corpus itself.

Texts are tokenized once into subword ids, with an EOS id appended to each. Every id that occurs in
the training texts maps to its own symbol in the :mod:`remitscope.llm.attention` network. Unseen
ids cannot be learned and share one out-of-vocabulary symbol, so the model is a distribution over
all ids.

Training is data-parallel: in each *cycle*, tasks start from the same parameters and train on
different texts, and Spark averages the resulting parameters (McMahan et al.,
"Communication-efficient learning of deep networks from decentralized data", 2017). A failed task
is simply retried.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from remitscope.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    list_sums,
    to_binary_array,
)
from remitscope.llm.attention import CONTEXT_LENGTH, AttentionNetwork, TokenStream
from remitscope.llm.carried import PassthroughColumns
from remitscope.llm.subwords import encoder_for, broadcast_tokenizer
from remitscope.llm.tasks import (
    map_groups,
    map_partitions,
    make_arrow_udf,
    slice_batches,
)
from remitscope.llm.unigrams import UnigramModel
from remitscope.operators.joins import possibly_in, surely_not_in
from remitscope.sources.scratch import materialize

SCORE_COLUMNS = (
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
    "n_subwords",
)

_SEGMENT_LENGTH = (
    4 * CONTEXT_LENGTH
)  # Batches sample segments of this length across a task's texts.
_PARAMETER_CHUNK_SIZE = 1024  # Parameters are shuffled in chunks of this size.


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the network.

    An epoch takes gradient steps on every token of every training text. At least one epoch always
    runs, and a small corpus gets as many as needed to reach ``min_tokens``, up to ``max_epochs``.
    """

    min_tokens: int = 1_500_000
    max_epochs: int = 4
    cycles: int = 4
    tokens_per_task: int = 500_000
    batch_tokens: int = 2048
    rate: float = 0.02
    width: int = 16


@dataclass(frozen=True)
class SubwordModel:
    """A network, plus each subword id's symbol and its log probability given that symbol."""

    network: AttentionNetwork
    symbols: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, width: int) -> SubwordModel:
        """Initialize a model that approximates the smoothed ``counts`` regardless of context."""
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        symbols = np.minimum(ranks, np.count_nonzero(counts)).astype(np.int32)
        smoothed = counts + 0.01
        totals = np.bincount(symbols, smoothed)
        return cls(
            AttentionNetwork.untrained(width, totals),
            symbols,
            np.log(smoothed / totals[symbols]),
        )

    def log10_probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the log10 probability of each text, given as packed subword ids."""
        ids, offsets = from_binary_array(texts, _id_dtype(len(self.symbols)))
        log_probs = self.log_shares.take(ids)
        log_probs += self.network.log_probabilities(self.symbols.take(ids), offsets)
        return pa.array(list_sums(log_probs, offsets) / math.log(10))


def score_documents(
    docs: DataFrame,
    is_training: Column,
    config: TrainingConfig = TrainingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and replace every ``text`` with its scores.

    ``score`` is the log10 probability of the text's ``n_subwords`` ids, including EOS.
    ``base_score`` is the log10 probability of its ``n_tokens`` words and EOS under a
    :class:`UnigramModel`, which saw ``n_known`` of them among its ``train_tokens`` training tokens.

    Every row is returned, and other columns pass through unless they share a name with a score
    column. Null texts are treated as empty, texts are never truncated, and duplicate rows count
    each time. Without training rows all ids are about equally likely. An empty input yields an
    empty result.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    vocab_size = Tokenizer.from_str(tokenizer.value).get_vocab_size() + 1

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder_for(tokenizer.value).encode(texts)
        ids_with_eos = np.insert(
            ids.astype(_id_dtype(vocab_size)), offsets[1:], vocab_size - 1
        )
        return to_binary_array(ids_with_eos, lengths_to_offsets(np.diff(offsets) + 1))

    unigrams = UnigramModel(docs.filter(is_training))
    passthrough = PassthroughColumns(docs, "text", *SCORE_COLUMNS)
    tokenized = materialize(
        docs.select(
            *passthrough.hidden,
            F.monotonically_increasing_id().alias("row"),
            is_training.alias("is_training"),
            make_arrow_udf(tokenize, "binary")("text").alias("ids"),
            unigrams.look_up("text").alias("words"),
        )
    )
    model = spark.sparkContext.broadcast(
        train(tokenized.filter("is_training"), vocab_size, config)
    )
    score = make_arrow_udf(lambda ids: model.value.log10_probabilities(ids), "double")(
        "ids"
    )
    n_subwords = (F.octet_length("ids") / _id_dtype(vocab_size).itemsize).cast("bigint")
    scored = tokenized.withColumns({"score": score, "n_subwords": n_subwords})
    return unigrams.with_scores(scored, "words", "row").select(
        *passthrough.restored, *SCORE_COLUMNS
    )


def train(texts: DataFrame, vocab_size: int, config: TrainingConfig) -> SubwordModel:
    """Train a model on a column of packed ``ids`` below ``vocab_size``. Training is deterministic.

    ``texts`` is read again for every cycle; materialize it if it is expensive to compute.
    """
    counts = _id_counts(texts, vocab_size)
    model = SubwordModel.untrained(counts, config.width)
    total_tokens = int(counts.sum())
    epochs = max(
        min(math.ceil(config.min_tokens / max(total_tokens, 1)), config.max_epochs), 1
    )
    n_tasks = (
        math.ceil(
            min(epochs / config.cycles, 1) * total_tokens / config.tokens_per_task
        )
        or 1
    )

    schedule = _build_training_schedule(texts, epochs, config.cycles, n_tasks)
    for cycle in range(config.cycles):
        decayed_config = replace(config, rate=config.rate * (1 - cycle / config.cycles))
        model = _train_cycle(
            model, schedule.filter(F.col("cycle") == cycle), decayed_config
        )
    return model


def _build_training_schedule(
    texts: DataFrame, epochs: int, n_cycles: int, n_tasks: int
) -> DataFrame:
    """Compute the number of passes (``readings``) over each text per ``cycle`` and ``task``.

    Each copy of a text gets ``epochs`` passes, assigned round-robin across cycles and tasks from an
    offset set by the text's hash. Duplicates therefore cannot skew one task, and are shuffled to
    each task as a single row.
    """
    n_slots = n_cycles * n_tasks
    slot_offset = F.col("turn")
    text_counts = _count_duplicates(texts).withColumn("total", F.col("count") * epochs)
    slot_offsets = F.explode(F.sequence(F.lit(0), F.least("total", F.lit(n_slots)) - 1))
    slot = (F.pmod("hash", F.lit(n_slots)) + slot_offset) % n_slots
    return text_counts.select("*", slot_offsets.alias("turn")).select(
        "ids",
        F.shiftrightunsigned(F.xxhash64("hash", slot_offset), 1).alias("lot"),
        (slot % n_cycles).alias("cycle"),
        F.floor(slot / n_cycles).alias("task"),
        F.ceil((F.col("total") - slot_offset) / n_slots).alias("readings"),
    )


def _count_duplicates(texts: DataFrame) -> DataFrame:
    """Return the distinct ``ids``, each with its ``hash`` and row ``count``.

    A text with a unique hash has no duplicates, so only the others are shuffled to be counted.
    """
    hashed = texts.select("ids", F.xxhash64("ids").alias("hash"))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter("count > 1"), free_shuffles=True
    )
    duplicate_counts = (
        possibly_in(hashed, duplicate_hashes, ["hash"]).groupBy("ids", "hash").count()
    )
    unique_texts = surely_not_in(hashed, duplicate_hashes, ["hash"]).withColumn(
        "count", F.lit(1)
    )
    return materialize(duplicate_counts, free_shuffles=True).unionByName(unique_texts)


def _id_dtype(vocab_size: int) -> np.dtype:
    return np.min_scalar_type(vocab_size - 1)


def _id_counts(texts: DataFrame, vocab_size: int) -> np.ndarray:
    def count_ids(batches):
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                from_binary_array(batch["ids"], _id_dtype(vocab_size))[0],
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_partitions(
        texts.select("ids"), count_ids, "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["id"], totals["count"], vocab_size)


def _train_cycle(
    model: SubwordModel, schedule: DataFrame, config: TrainingConfig
) -> SubwordModel:
    def train_local_model(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("lot")
        repeated_texts = texts["ids"].take(
            np.arange(len(texts)).repeat(texts["readings"])
        )
        ids, offsets = from_binary_array(repeated_texts, _id_dtype(len(model.symbols)))
        stream = TokenStream.of(model.symbols.take(ids), offsets)
        rng = np.random.default_rng(texts["lot"][0].as_py())
        network = model.network.with_parameters(model.network.parameters.copy())
        weight = network.train(
            _shuffled_batches(stream, config.batch_tokens, rng), config.rate
        )
        size = len(network.parameters)
        chunks = to_binary_array(
            network.parameters,
            np.append(np.arange(0, size, _PARAMETER_CHUNK_SIZE), size),
        )
        weights = np.full(len(chunks), float(weight))
        return pa.table(
            {"part": np.arange(len(chunks)), "values": chunks, "weight": weights}
        )

    local_params = map_groups(
        schedule,
        ["task"],
        train_local_model,
        "part bigint, values binary, weight double",
    )
    means = map_partitions(
        local_params.repartition("part"), _weighted_means, "part bigint, values binary"
    )
    averaged = materialize(means, free_shuffles=True).toArrow().sort_by("part")
    if not len(averaged):
        return model
    parameters = from_binary_array(averaged["values"], np.float32)[0].copy()
    return replace(model, network=model.network.with_parameters(parameters))


def _weighted_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the mean of the packed ``values`` for each ``part``, weighted by ``weight``."""
    sums, weights = Counter(), Counter()
    for batch in slice_batches(batches, "values"):
        for part, values, weight in zip(*batch.to_pydict().values()):
            sums[part] += weight * np.frombuffer(values, np.float32).astype(np.float64)
            weights[part] += weight
    for part, total in sums.items():
        mean = (total / weights[part]).astype(np.float32)
        yield pa.record_batch({"part": [part], "values": [mean.tobytes()]})


def _shuffled_batches(
    stream: TokenStream, size: int, rng: np.random.Generator
) -> Iterator[TokenStream]:
    """Yield batches of shuffled stream segments. Attention does not cross segment boundaries."""
    starts = np.arange(CONTEXT_LENGTH, len(stream.targets), _SEGMENT_LENGTH)
    n_batches = math.ceil(len(starts) * _SEGMENT_LENGTH / size)
    pos_in_segment = np.tile(
        (np.arange(_SEGMENT_LENGTH) - CONTEXT_LENGTH) % _SEGMENT_LENGTH, len(starts) + 1
    )
    stream = stream._replace(
        ages=np.minimum(stream.ages, pos_in_segment[: len(stream.ages)])
    )
    for batch_starts in np.array_split(rng.permutation(starts), n_batches):
        positions = (batch_starts[:, None] + np.arange(_SEGMENT_LENGTH)).ravel()
        yield stream.take(
            np.append(
                np.arange(CONTEXT_LENGTH), positions[positions < len(stream.targets)]
            )
        )
