"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are lower-cased, non-letters are replaced with spaces, and n-grams are hashed to a fixed
number of TF-IDF features. The weights are trained with FTRL-Proximal, whose elastic-net penalty
leaves most of them at exactly 0 (McMahan et al., "Ad click prediction: a view from the trenches",
2013). Probabilities are then calibrated by temperature scaling on held-out rows (Guo et al., "On
calibration of modern neural networks", 2017).

Document frequencies are computed over all labelled rows. The weights are fitted on a bounded
sample, so neither the model nor the data collected to the driver grows with the corpus.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from remitscope.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    list_sums,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_binary_array,
)
from remitscope.llm.tasks import (
    map_partitions,
    make_arrow_udf,
    slice_batches,
    make_struct_array,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = (
    18  # The other 14 bits of a 32-bit key hold the row index within a batch slice.
)
_N_FEATURES = 1 << _FEATURE_BITS
_ENTRY_DTYPE = np.dtype([("feature", "u4"), ("count", "u4")])
_LETTER_PATTERN = r"\p{L}"
_CALIBRATION_SHARE = 5  # Hold out every fifth sampled row.
_MIN_CALIBRATION_ROWS = 20
_SAMPLE_PARTS = (
    24  # Transferring a large task result uses several times its size in JVM memory.
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample is capped at ``max_rows`` rows and about ``max_bytes`` of text in total. Both budgets
    are split equally across languages so that rare languages are not underrepresented.
    """

    max_rows: int = 8_000
    max_bytes: int = 32 << 20
    epochs: int = 3
    min_steps: int = 300
    batch_rows: int = 32
    rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.01


class SparseMatrix(NamedTuple):
    """A compressed sparse row (CSR) matrix with one row per text."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> SparseMatrix:
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], sizes)
        return SparseMatrix(
            self.features[indices], self.values[indices], lengths_to_offsets(sizes)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dense product of this matrix and ``weights.T``."""
        products = (row.take(self.features) * self.values for row in weights)
        return np.column_stack(
            [list_sums(product, self.bounds) for product in products]
        )

    def tf_idf(self, idf: np.ndarray) -> SparseMatrix:
        """Convert counts to sublinear TF-IDF values with L2-normalised rows."""
        values = (1 + np.log(self.values, dtype=np.float32)) * idf.take(self.features)
        norms = np.sqrt(list_sums(values * values, self.bounds)).astype(np.float32)
        return self._replace(values=values / np.repeat(norms, np.diff(self.bounds)))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. The weights of feature ``f`` are stored in column ``columns[f]``.

    Features whose weights are all 0 share column 0.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: SparseMatrix) -> np.ndarray:
        tfidf = counts.tf_idf(self.idf)
        tfidf = tfidf._replace(features=self.columns.take(tfidf.features))
        return tfidf.times(self.weights) / self.temperature

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and its probability ``score`` for each text in a batch slice."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.asarray(
                pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
            )
            probs = _softmax(self.logits(ngram_counts(texts)))[has_letter]
            predictions[has_letter], scores[has_letter] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        names = pa.array([*self.languages, UNDETERMINED])
        return make_struct_array(lang_pred=names.take(predictions), score=scores)


def fit_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Duplicate rows count each time. If no rows qualify, the model has no languages.
    """
    examples = labelled.select("text", "lang").filter(F.isnotnull("lang"))
    examples = examples.filter(F.col("text").rlike(_LETTER_PATTERN))
    examples = examples.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64("*"), 1) / 2.0**63
    )
    lang_stats = examples.groupBy("lang").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(octet_length(text)) AS n_bytes"),
        F.expr("min(lot) AS least_lot"),
    )
    lang_stats = sorted(lang_stats.collect())  # One row per language.
    languages = tuple(stats.lang for stats in lang_stats)
    idf = _compute_idf(examples, sum(stats.n_rows for stats in lang_stats))
    if not languages:
        return LanguageModel((), idf, np.zeros(_N_FEATURES, np.int32), np.zeros((0, 1)))

    def get_sample_fraction(stats: Row) -> float:
        max_fraction = min(
            config.max_rows / stats.n_rows, config.max_bytes / stats.n_bytes
        )
        return max(max_fraction / len(languages), stats.least_lot)

    fractions = {stats.lang: get_sample_fraction(stats) for stats in lang_stats}
    counts, sample = _stratified_sample(examples, fractions, config.max_rows)
    labels = np.asarray(pc.index_in(sample["lang"], pa.array(languages)))

    # Stratify the holdout split so that each language's first few rows are always used for training.
    by_language = np.lexsort((sample["draw"], labels))
    is_holdout = concat_ranges(1, np.bincount(labels)) % _CALIBRATION_SHARE == 0
    is_holdout &= is_holdout.sum() >= _MIN_CALIBRATION_ROWS
    train_rows = by_language[~is_holdout]
    calibration_rows = by_language[is_holdout]

    learner = _Ftrl(counts.features, len(languages), config)
    for batch in _shuffled_batches(train_rows, config):
        learner.learn(counts.take(batch).tf_idf(idf), labels[batch])
    model = LanguageModel(languages, idf, *learner.sparse_weights())
    logits = model.logits(counts.take(calibration_rows))
    return replace(model, temperature=fit_temperature(logits, labels[calibration_rows]))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, using only the full ``text``.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties resolve to the first language in code point order. Rows are scored
    independently and other columns are preserved. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_type = "struct<lang_pred string, score double>"
    prediction = make_arrow_udf(
        lambda texts: broadcast_model.value.predict(texts), result_type
    )("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def ngram_counts(texts: pa.Array) -> SparseMatrix:
    """Count the hashed character n-grams of each text in a batch slice."""
    contents = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    padded = [f" {content.decode(errors='replace')} " for content in contents]
    code_points = np.frombuffer(
        ("".join(padded) + " " * _MAX_NGRAM_LENGTH).encode("utf-32-le"), "<u4"
    )
    letters = _case_folding_table().take(code_points)
    row_prefixes = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
    prefix_by_char = np.repeat(row_prefixes[:-1], [len(text) for text in padded])

    # An n-gram may start or end with a space, but never spans a word boundary.
    n_chars = len(prefix_by_char)
    hashes = np.zeros(n_chars, np.uint32)
    is_valid = letters[:n_chars] > 0
    keys = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes += letters[offset : offset + n_chars] + 1
        hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        if offset == 1:
            is_valid |= letters[1 : 1 + n_chars] > 0
        elif offset > 1:
            is_valid &= letters[offset - 1 : offset - 1 + n_chars] > 0
        keys.append((hashes >> 32 - _FEATURE_BITS | prefix_by_char)[is_valid])
    keys = np.concatenate(keys)
    keys.sort()
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    return SparseMatrix(
        (keys % _N_FEATURES).astype(np.intp),
        np.diff(runs),
        np.searchsorted(keys, row_prefixes),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that maximises label likelihood, or 1 if there are no labels.

    A standard normal prior on the log temperature keeps a perfectly classified sample from driving
    the temperature to 0.
    """
    targets = np.eye(logits.shape[1])[labels]
    low = -8.0
    high = 8.0
    for _ in range(40):  # Bisect on the derivative of the loss.
        middle = (low + high) / 2
        scaled = logits / math.exp(middle)
        is_overconfident = np.sum((_softmax(scaled) - targets) * scaled) > middle
        low, high = (middle, high) if is_overconfident else (low, middle)
    return math.exp(middle)


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table mapping letters and marks to lower case, and other code points to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code_point in range(
        0x40000
    ):  # All letters are in the first four Unicode planes.
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _compute_idf(examples: DataFrame, n_rows: int) -> np.ndarray:
    def count_doc_freqs(batches):
        doc_freqs = np.zeros(_N_FEATURES, np.int64)
        for batch in slice_batches(batches, "text"):
            np.add.at(doc_freqs, ngram_counts(batch["text"]).features, 1)
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "holders": doc_freqs[features]})

    partial_counts = map_partitions(
        examples.select("text"), count_doc_freqs, "feature bigint, holders bigint"
    )
    total_counts = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_N_FEATURES)
    doc_freqs[np.asarray(total_counts["feature"])] = np.asarray(total_counts["holders"])
    return (1 + np.log((1 + n_rows) / (1 + doc_freqs))).astype(np.float32)


def _stratified_sample(
    examples: DataFrame, fractions: dict[str, float], max_rows: int
) -> tuple[SparseMatrix, pa.Table]:
    """Sample roughly the given fraction of each language; return n-gram counts and ``draw, lang``."""

    def encode_ngram_counts(texts: pa.Array) -> pa.Array:
        counts = ngram_counts(texts)
        return to_binary_array(
            np.rec.fromarrays(counts[:2], dtype=_ENTRY_DTYPE), counts.bounds
        )

    fraction = F.map_from_arrays(
        F.lit(list(fractions)), F.lit(list(fractions.values()))
    )[F.col("lang")]
    sample = (
        examples.withColumn("draw", F.col("lot") / fraction)
        .filter("draw <= 1")
        .distinct()  # Duplicates are sampled together and could otherwise fill the sample.
        .orderBy("draw", "lang")
        .limit(max_rows)
        .repartition(_SAMPLE_PARTS, "lot")
        .select(
            "draw",
            "lang",
            make_arrow_udf(encode_ngram_counts, "binary")("text").alias("counts"),
        )
        .toArrow()
    )
    entries = np.concatenate(
        [from_binary_array(chunk, _ENTRY_DTYPE)[0] for chunk in sample["counts"].chunks]
    )
    offsets = lengths_to_offsets(
        np.asarray(pc.binary_length(sample["counts"])) // _ENTRY_DTYPE.itemsize
    )
    metadata = pa.table(
        sample.drop_columns("counts").to_pydict()
    )  # A view would retain all buffers.
    return SparseMatrix(entries["feature"], entries["count"], offsets), metadata


def _shuffled_batches(rows: np.ndarray, config: TrainingConfig) -> Iterator[np.ndarray]:
    n_batches = max(len(rows) // config.batch_rows, 1)
    rng = np.random.default_rng(0)
    for _ in range(max(config.epochs, config.min_steps // n_batches)):
        yield from np.array_split(rng.permutation(rows), n_batches)


class _Ftrl:
    """Mini-batch FTRL-Proximal optimiser. Stores state only for the given ``features``."""

    def __init__(self, features: np.ndarray, n_classes: int, config: TrainingConfig):
        is_present = np.zeros(_N_FEATURES, bool)
        is_present[features] = True
        self._features = np.flatnonzero(is_present)
        self._training = config
        self._pulls, self._squares = np.zeros(
            (2, n_classes, len(self._features)), np.float32
        )

    def learn(self, batch: SparseMatrix, labels: np.ndarray) -> None:
        features, inverse = np.unique(batch.features, return_inverse=True)
        values = np.zeros((len(labels), len(features)), np.float32)
        values[parent_indices(batch.bounds), inverse] = batch.values
        columns = np.searchsorted(self._features, features)

        weights = self._leader(columns)
        errors = _softmax(values @ weights.T)
        errors[np.arange(len(labels)), labels] -= 1
        gradient = errors.T @ values
        old_sum_sq = self._squares[:, columns]
        new_sum_sq = self._squares[:, columns] = old_sum_sq + gradient**2
        sigma = (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / self._training.rate
        self._pulls[:, columns] += gradient - sigma * weights

    def sparse_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``columns`` and ``weights`` arrays for a :class:`LanguageModel`."""
        weights = self._leader(slice(None))
        is_nonzero = weights.any(axis=0)
        columns = np.zeros(_N_FEATURES, np.int32)
        columns[self._features[is_nonzero]] = np.arange(1, is_nonzero.sum() + 1)
        return columns, np.pad(weights[:, is_nonzero], ((0, 0), (1, 0)))

    def _leader(self, columns: np.ndarray | slice) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus regularisation."""
        z = self._pulls[:, columns]
        config = self._training
        inverse_rate = (
            config.smoothing + np.sqrt(self._squares[:, columns])
        ) / config.rate
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - config.l1, 0)
            / (inverse_rate + config.l2)
        )
