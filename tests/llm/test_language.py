"""Tests for language identification, evaluated on held-out data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from remitscope.llm import queries
from remitscope.llm.language import (
    TrainingConfig,
    fit_language_model,
    fit_temperature,
    identify_language,
    ngram_counts,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    table,
    with_conflicting_columns,
)

# Synthetic languages, each defined only by its alphabet.
ALPHABETS = {"one": "abcdefgh", "two": "efghijkl", "three": "абвгдежз"}


def make_labelled_df(spark, rows):
    return table(spark, rows, text=pa.string(), lang=pa.string())


def test_query_is_accurate_and_calibrated(spark, sample_folder, sample_documents):
    predictions = (
        queries.language_id(spark, sample_folder).toPandas().set_index("doc_id")
    )
    assert predictions.held_out.to_dict() == {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
        for doc in sample_documents
    }
    holdout = predictions[predictions.held_out]
    is_correct = holdout.lang_pred == holdout.index.map(
        {d["doc_id"]: d["lang"] for d in sample_documents}
    )
    assert is_correct.mean() >= 0.97
    assert (
        abs(holdout.score.mean() - is_correct.mean()) < 0.02
        and predictions.score.between(0, 1).all()
    )


def test_sparse_model_learns_rare_language_from_capped_sample(spark, rng):
    class_counts = {"one": 3_000, "two": 300, "three": 3}
    rows = [
        (random_text(rng, 20, ALPHABETS[lang]), lang)
        for lang, n in class_counts.items()
        for _ in range(n)
    ]
    rows += [(None, "one"), ("123", "digits"), ("unlabelled", None)]
    model = fit_language_model(
        make_labelled_df(spark, rows), TrainingConfig(max_rows=300, l1=0.1)
    )
    assert model.languages == ("one", "three", "two")
    unpenalised = fit_language_model(
        make_labelled_df(spark, rows), TrainingConfig(max_rows=300, l1=0)
    )
    assert np.count_nonzero(model.weights) < 0.7 * np.count_nonzero(unpenalised.weights)
    retrained = fit_language_model(
        make_labelled_df(spark, rows[::-1]), TrainingConfig(max_rows=300, l1=0.1)
    )
    assert np.array_equal(model.weights, retrained.weights)

    # The last text's dominant language only appears after a long prefix in another language.
    texts = [random_text(rng, 20, alphabet).upper() for alphabet in ALPHABETS.values()]
    texts += [None, "", "1 + 2"]
    texts.append(
        random_text(rng, 20_000, ALPHABETS["one"][:2])
        + random_text(rng, 100_000, ALPHABETS["two"])
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts))
    ).withColumn("score", F.lit("old"))
    actual = sorted(
        collect_rows(identify_language(docs_df, model), "doc_id", "lang_pred", "score")
    )
    assert [row[1] for row in actual] == [
        "one",
        "two",
        "three",
        "und",
        "und",
        "und",
        "two",
    ]
    assert [row[2] for row in actual[3:6]] == [0, 0, 0]


def test_learns_language_when_all_examples_are_duplicates(spark, rng):
    rows = [
        (random_text(rng, 20, alphabet), lang) for lang, alphabet in ALPHABETS.items()
    ]
    model = fit_language_model(
        make_labelled_df(spark, rows * 1_000), TrainingConfig(max_rows=30)
    )
    result_df = identify_language(make_labelled_df(spark, rows), model)
    assert all(
        lang == predicted
        for lang, predicted in collect_rows(result_df, "lang", "lang_pred")
    )


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0.0)), ([("x", "en")], ("en", 1.0))]
)
def test_handles_empty_or_single_row_training_set(spark, rows, answer):
    model = fit_language_model(make_labelled_df(spark, rows))
    docs_df = make_documents_df(spark, [(1, "some text"), (1, "some text")])
    assert_same_rows(
        collect_rows(identify_language(docs_df, model), "lang_pred", "score"),
        [answer] * 2,
    )
    assert identify_language(make_documents_df(spark, []), model).collect() == []


def test_ngrams_are_independent_of_other_texts_in_batch():
    single = ngram_counts(pa.array(["Ab, ab"]))
    batched = ngram_counts(pa.array(["x", "AB ab", "y"]))
    # Each n-gram occurs twice: "a", "b", " a", "ab", "b ", " ab" and "ab ".
    assert single.values.tolist() == [2] * 7
    assert np.array_equal(single.features, batched.take(np.array([1])).features)


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 4))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)
