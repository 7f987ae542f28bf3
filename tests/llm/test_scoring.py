"""Tests for language-model scoring: exact counts, gradient checks and held-out performance."""

import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from remitscope.llm import queries, scoring
from remitscope.llm.attention import CONTEXT_LENGTH, AttentionNetwork, TokenStream
from remitscope.llm.scoring import SubwordModel, TrainingConfig, score_documents, train
from remitscope.llm.unigrams import UnigramModel
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    table,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
GROUP_SIZE = 32
N_SYMBOLS = GROUP_SIZE**2


def compute_base_scores(rows, is_training):
    def tokenize(text):
        return [*[word.encode().lower() for word in split_words(text)], None]

    counts = Counter(
        token for i, text in rows if is_training(i) for token in tokenize(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, score


def packed(ids):
    return np.array(ids, np.uint16).tobytes()


def random_network(n_symbols):
    """Return a network with random double-precision parameters."""
    size = len(AttentionNetwork(8, n_symbols).parameters)
    return AttentionNetwork(8, n_symbols, np.random.default_rng(0).normal(0, 0.4, size))


@pytest.fixture
def network():
    return random_network(N_SYMBOLS)


def reference_log_probability(network, text, position):
    """Compute one symbol's log probability without batching, windowing or masking."""
    layers = network.layers
    context = layers.embedding[[N_SYMBOLS, *text[:position]][-CONTEXT_LENGTH:]][::-1]
    attention_scores = context @ layers.key @ (context[0] @ layers.query)
    weights = np.exp(attention_scores + layers.distance_bias[: len(context)])
    hidden = context[0] + weights / weights.sum() @ context @ layers.value
    output = hidden + np.maximum(hidden @ layers.expand, 0) @ layers.contract
    group, member = divmod(text[position], GROUP_SIZE)
    groups = np.exp(output @ layers.group_weights + layers.group_bias)
    members = np.exp(output @ layers.member_weights[group] + layers.member_bias[group])
    return math.log(groups[group] / groups.sum() * members[member] / members.sum())


def test_windowed_scores_match_per_symbol_reference(network, rng):
    texts = [
        rng.choices(range(N_SYMBOLS), k=length)
        for length in (1, 40, 3, 16, 17, 4_500, 2)
    ]
    bounds = np.cumsum([0, *map(len, texts)])
    expected = [
        reference_log_probability(network, t, position)
        for t in texts
        for position in range(len(t))
    ]
    assert network.log_probabilities(np.concatenate(texts), bounds) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences(network, rng):
    symbols = np.array(rng.choices(range(100), k=64))
    bounds = np.array([0, 5, 50, 64])
    gradient = network.with_parameters(
        network.gradient(TokenStream.of(symbols, bounds))
    ).layers
    for name, weights in vars(network.layers).items():
        perturbation = np.random.default_rng(1).normal(0, 1e-6, weights.shape)
        losses = []
        for step in (perturbation, -2 * perturbation):
            weights += step
            losses.append(-network.log_probabilities(symbols, bounds).mean())
        weights += perturbation
        expected_delta = 2 * np.sum(getattr(gradient, name) * perturbation)
        assert losses[0] - losses[1] == pytest.approx(expected_delta, rel=1e-4), name


def test_training_matches_reference_adam_and_skips_unused_parameters(rng, monkeypatch):
    network = random_network(10_000)
    reference = random_network(10_000)
    texts = [
        rng.choices(range(start, start + 150), k=64)
        for start in (0, 9_850, 100, 5_000, 0)
    ]
    batches = [TokenStream.of(np.array(text), np.array([0, 5, 64])) for text in texts]
    first_moment = second_moment = 0
    for step, batch in enumerate(batches, start=1):
        gradient = reference.gradient(batch)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.98 * second_moment + 0.02 * gradient**2
        reference.parameters -= (
            0.02 * first_moment / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-6)
        )

    # Count updates by spying on np.sqrt: Adam takes one square root per updated parameter.
    update_counts, original_sqrt = [], np.sqrt
    monkeypatch.setattr(
        np,
        "sqrt",
        lambda x, **kwargs: update_counts.append(x.size) or original_sqrt(x, **kwargs),
    )
    assert network.train(batches, rate=0.02) == 320
    assert 0 < sum(update_counts) < len(batches) * len(network.parameters) / 10
    np.testing.assert_allclose(
        network.parameters, reference.parameters, rtol=0, atol=1e-9
    )


def test_backward_pass_reuses_forward_pass_memory():
    network = AttentionNetwork.untrained(16, np.ones(N_SYMBOLS))
    symbols = np.arange(2_048) % N_SYMBOLS
    bounds = np.array([0, 2_048])
    tracemalloc.start()
    try:
        network.log_probabilities(symbols, bounds)
        forward_peak = tracemalloc.get_traced_memory()[1]
        network.gradient(TokenStream.of(symbols, bounds))
        assert tracemalloc.get_traced_memory()[1] < 1.5 * forward_peak
    finally:
        tracemalloc.stop()


def test_token_probabilities_sum_to_one():
    model = SubwordModel.untrained(np.arange(3_000.0) % 50, width=8)
    network = random_network(model.network.n_symbols)
    texts = np.column_stack([np.full(3_000, 7), model.symbols]).ravel()
    log_probs = (
        network.log_probabilities(texts, np.arange(0, 6_001, 2))[1::2]
        + model.log_shares
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


@pytest.mark.parametrize("n_used", [0, 1, 2_000, 49_000])
def test_each_used_token_id_maps_to_unique_symbol(n_used):
    model = SubwordModel.untrained((np.arange(49_152) < n_used) * 3.0, width=8)
    assert len(set(model.symbols[:n_used]) - set(model.symbols[n_used:])) == n_used


def test_model_distinguishes_rare_tokens_by_context():
    model = SubwordModel.untrained(np.ones(2_000), width=8)
    correct_pairs = [[1, 1_743], [2, 1_999]]
    swapped_pairs = [[1, 1_999], [2, 1_743]]
    stream = TokenStream.of(
        model.symbols[np.ravel(correct_pairs * 8)], np.arange(0, 33, 2)
    )
    model.network.train([stream] * 200, rate=0.02)
    scores = model.log10_probabilities(
        pa.array(map(packed, correct_pairs + swapped_pairs))
    ).to_pylist()
    assert min(scores[:2]) > max(scores[2:]) + 1


def test_query_counts_exactly_and_reduces_held_out_perplexity(
    spark, sample_folder, sample_documents
):
    scored_pdf = queries.lm_scoring(spark, sample_folder).toPandas()
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    expected = compute_base_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    assert_same_rows(scored_pdf[list(BASE_COLUMNS)].itertuples(index=False), expected)
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    # Subword frequencies alone give a perplexity of about 320.
    assert 10 ** (-held_out_pdf.score.sum() / held_out_pdf.n_subwords.sum()) < 100


def test_attention_learns_dependencies_beyond_previous_word(spark, rng):
    # Synthetic phrases whose last word depends on the first.
    phrases = ["red and then dog", "blue and then cat"]
    swapped_phrases = ["red and then cat", "blue and then dog"]
    rows = [(i, " ".join(rng.choices(phrases, k=30))) for i in range(400)]
    rows += [(-1, " ".join(phrases * 10)), (-2, " ".join(swapped_phrases * 10))]
    config = TrainingConfig(max_epochs=8, tokens_per_task=25_000, batch_tokens=512)
    docs_df = make_documents_df(spark, rows)
    scores, rerun_scores = (
        dict(
            collect_rows(
                score_documents(df, F.col("doc_id") >= 0, config), "doc_id", "score"
            )
        )
        for df in (docs_df, docs_df.repartition(2))
    )
    assert scores[-1] > -15 and scores[-2] < scores[-1] - 20
    assert rerun_scores == pytest.approx(scores, rel=1e-3)


@pytest.mark.parametrize("min_tokens", [100, 12_000])
def test_every_training_text_contributes_to_a_gradient_step(spark, min_tokens):
    # Each text has a unique token ID, whose embedding only changes if the text is trained on.
    texts_df = table(spark, [(packed([i] * 20),) for i in range(500)], ids=pa.binary())
    config = TrainingConfig(min_tokens=min_tokens, tokens_per_task=1_000)
    model = train(texts_df, 500, config)
    untrained = SubwordModel.untrained(np.full(500, 20.0), config.width)
    deltas = np.abs(model.network.layers.embedding - untrained.network.layers.embedding)
    assert np.count_nonzero(deltas[model.symbols].max(axis=1) > 1e-6) == 500


def test_training_weights_duplicate_texts_by_frequency(spark):
    # All four token IDs are equally frequent, so only the network can predict their order.
    common_texts = [packed([1, 2] * 20), packed([3, 4] * 20)]
    rare_texts = [packed([1, 4, 3, 2] * 20)]
    texts_df = table(
        spark, [(ids,) for ids in common_texts * 500 + rare_texts], ids=pa.binary()
    )
    model = train(
        texts_df, 500, TrainingConfig(tokens_per_task=20_000, batch_tokens=512)
    )
    common_score, rare_score = model.log10_probabilities(
        pa.array([packed([1, 2]), packed([1, 4])])
    )
    assert common_score.as_py() > rare_score.as_py() + 1


def test_only_duplicate_texts_are_shuffled_for_counting(spark, monkeypatch, capsys):
    rows = [(packed([i, i]),) for i in [*range(200), 7, 7, 9]]
    shuffled_rows = set()
    original_materialize = scoring.materialize

    def materialize_spy(df, **options):
        df.explain()
        if "hashpartitioning(ids" in capsys.readouterr().out:
            shuffled_rows.update(collect_rows(df, "ids"))
        return original_materialize(df, **options)

    monkeypatch.setattr(scoring, "materialize", materialize_spy)
    train(table(spark, rows, ids=pa.binary()), 500, TrainingConfig(cycles=1))
    assert shuffled_rows == {rows[7], rows[9]}


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_duplicate_counts_are_exact(spark, monkeypatch, hashes_collide):
    texts = [
        None,
        None,
        b"",
        *[packed([i]) for i in range(50)],
        *[packed([1, 2])] * 300,
    ]
    if hashes_collide:
        monkeypatch.setattr(
            F, "xxhash64", lambda column: (F.hash(column) % 20).cast("bigint")
        )
    counts_df = scoring._count_duplicates(table(spark, zip(texts), ids=pa.binary()))
    assert_same_rows(collect_rows(counts_df, "ids", "count"), Counter(texts).items())


def test_rare_words_are_shuffled_with_only_their_row_key(spark, rng, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = list(
        enumerate([None, "", *[random_text(rng, 50, "abÉé") for _ in range(10)]] * 3)
    )
    docs_df = make_documents_df(spark, rows)
    model = UnigramModel(docs_df.where("doc_id < 8"), slot_bits=3)
    scored_df = model.with_scores(
        docs_df.withColumn("words", model.look_up("text")), "words", "doc_id"
    )
    scored_df.explain()
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)", capsys.readouterr().out)
    assert sorted(shuffle_keys) == ["doc_id", "doc_id", "word", "word"]
    assert_same_rows(
        collect_rows(scored_df, *BASE_COLUMNS),
        compute_base_scores(rows, lambda i: i < 8),
    )


def test_words_without_hash_slot_fall_back_to_join(spark, rng):
    rows = [(i, random_text(rng, 50, "abÉé")) for i in range(60)]
    docs_df = make_documents_df(spark, rows)
    model = UnigramModel(docs_df.where("doc_id < 50"), slot_bits=3)
    scored_df = model.with_scores(
        docs_df.withColumn("words", model.look_up("text")), "words"
    )
    assert_same_rows(
        collect_rows(scored_df, *BASE_COLUMNS),
        compute_base_scores(rows, lambda i: i < 50),
    )


@pytest.mark.parametrize("last_training_id", [-1, 3])
def test_edge_case_rows(spark, rng, last_training_id):
    rows = [(1, None), (2, ""), (3, "The É"), (3, "The É"), (None, "THE é")]
    rows.append((4, random_text(rng, 90_000)))
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "score", F.lit("old")
    )
    scored_rows = (
        score_documents(docs_df, F.col("doc_id") <= last_training_id)
        .toArrow()
        .to_pylist()
    )
    expected = compute_base_scores(
        rows, lambda doc_id: doc_id and doc_id <= last_training_id
    )
    assert_same_rows(
        [[row[name] for name in BASE_COLUMNS] for row in scored_rows], expected
    )
    assert all(
        -12 * row["n_subwords"] < row["score"] < 0 and row["ids"] == "ids"
        for row in scored_rows
    )


def test_empty_input(spark):
    assert score_documents(make_documents_df(spark, []), F.lit(True)).collect() == []
