"""Tests that each corpus pipeline stage applies its transformation, including on edge-case rows."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from remitscope.sources.scratch import materialize
from tests.comparing import collect_rows
from tests.llm.corpora import random_text, table, with_conflicting_columns

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
RESULT_NAMES = (
    "score lang_pred n_removed kept position positions taken target length".split()
)


def with_first_attempt_failure(df):
    """Return the same rows, but make every task fail on its first attempt."""

    @F.udf("boolean")
    def is_retry():
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("The executor is lost")
        return True

    return df.filter(is_retry.asNondeterministic()())


def test_stages_remove_bad_content_and_keep_clean_documents_despite_task_failures(
    spark, rng
):
    # Two synthetic languages.
    alphabets = {"one": "abcdefgh", "two": "stuvwxyz"}
    texts = [
        (random_text(rng, 120, alphabets[lang]), lang) for lang in [*alphabets] * 20
    ]
    clean_rows = [
        (i, text, lang, f"s{i % 3}", len(text)) for i, (text, lang) in enumerate(texts)
    ]
    unique_text = random_text(rng, 30, alphabets["one"])
    long_text = random_text(rng, 3_000, alphabets["one"])
    injected_rows = [
        (100, None, "one", "s0", None),
        (101, "12 + 34", None, None, 7),
        (102, texts[0][0], "one", "s0", 0),  # Exact duplicate.
        (103, f"{unique_text}\n{texts[2][0]}", "one", "s0", 0),  # Duplicate line.
        (104, f"{texts[4][0]} abba", "one", "s0", 0),  # Near-duplicate.
        (None, long_text, None, None, None),
        clean_rows[1],
    ]
    docs_df = with_conflicting_columns(
        table(spark, clean_rows + injected_rows, **COLUMNS)
    )
    docs_df = docs_df.withColumns({name: F.lit(name) for name in RESULT_NAMES})
    dtypes = docs_df.dtypes
    extra_values = docs_df.first()[len(COLUMNS) :]
    outputs = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = materialize(stage(spark, with_first_attempt_failure(docs_df), ""))
        outputs[name] = sorted(
            collect_rows(docs_df), key=lambda row: (row[0] is None, row[0])
        )
        if name != "sequence_packing":
            assert docs_df.dtypes == dtypes and {
                row[len(COLUMNS) :] for row in outputs[name]
            } == {extra_values}

    ids = {name: [row[0] for row in rows] for name, rows in outputs.items()}
    assert ids["language_id"] == [0, 1, *range(1, 40), 102, 103, 104, None]
    assert ids["line_dedup"] == [0, 1, *range(1, 40), 103, 104, None]
    assert [row[:5] for row in outputs["jaccard_join"]] == [
        *clean_rows,
        (103, unique_text, "one", "s0", len(unique_text)),
        (None, long_text, None, None, len(long_text)),
    ]
    sample_counts = [
        ids["source_mixing"].count(doc_id) for doc_id in ids["jaccard_join"]
    ]
    assert set(sample_counts) == {0, 1, 2, 3} and sum(sample_counts) == len(
        ids["source_mixing"]
    )
    assert [row[0] for row in outputs["sequence_packing"] if row[1] == 0] == ids[
        "source_mixing"
    ]


def test_pipeline_packs_sample_data(spark, sample_data):
    packed_df = corpus_pipeline.run(spark, str(sample_data / "sf0.001"))
    lengths = [
        length
        for _, length in collect_rows(packed_df.groupBy("sequence_id").sum("length"))
    ]
    assert max(lengths) <= 4096 and 20 < len(lengths) < sum(lengths) / 4096 + 2


@pytest.mark.parametrize(
    "rows", [[], [(None,) * 5, (1, "", "", "", 0)]], ids=["empty", "blank"]
)
@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES))
def test_every_stage_handles_empty_or_blank_input(spark, name, rows):
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, table(spark, rows, **COLUMNS), ""
    )
    assert len(result_df.collect()) == (
        0 if name in ("language_id", "source_mixing") else len(rows)
    )
