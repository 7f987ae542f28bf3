"""Tests for substring deduplication against a brute-force scan of all word windows."""

import pytest

from remitscope.llm import queries, statements
from remitscope.llm.substrings import remove_duplicate_substrings
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_substring_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(spark, rows, window, **options):
    deduped_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), window, **options
    )
    actual = collect_rows(deduped_df, "doc_id", "n_words", "n_removed", "text")
    assert sorted((*row[:3], split_words(row[3])) for row in actual) == list(
        brute_force_substring_dedup(rows, window)
    )


def test_query_matches_reference_sql(spark, sample_folder):
    actual = collect_rows(
        queries.substring_dedup(spark, sample_folder).drop("removed_spans")
    )
    assert sum(n_removed for _, _, n_removed, _ in actual) > 10_000
    assert_same_rows(
        actual, fetch_sql_rows(sample_folder, statements.SUBSTRING_DEDUP_SQL)
    )


def test_detects_duplicate_windows_at_any_offset_and_ignores_shorter_matches(
    spark, rng
):
    texts = []
    for prefix_length in range(12):
        for length in (19, 20, 21):
            passage = random_text(rng, length)
            texts += [
                f"{random_text(rng, n)} {passage} {random_text(rng, n % 3)}"
                for n in (prefix_length, 3, 14)
            ]
    ids = rng.sample(range(-500, 500), len(texts))
    assert_matches_brute_force(spark, list(zip(ids, texts)), 20, bucket_bytes=1_000)


@pytest.mark.parametrize("window", [1, 7, 12])
def test_two_word_vocabulary_matches_brute_force(spark, rng, window):
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(60)]
    assert_matches_brute_force(spark, rows, window, bucket_bytes=500)


def test_high_frequency_passages_and_very_long_texts(spark, rng):
    passage = random_text(rng, 40)
    long_text = random_text(rng, 100_000)
    rows = [(i, f"{random_text(rng, i % 13)} {passage}") for i in range(3_000)]
    assert_matches_brute_force(
        spark, [*rows, (-1, f"{long_text} {long_text}"), (-2, "la " * 200_000)], 20
    )


def test_edge_case_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, None),
        (3, ""),
        (4, "x\ta  b\nc y\n"),
    ]
    rows += [(5, "a b c é a b c"), (5, "other")]
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(make_documents_df(spark, rows)), window=3
    )
    actual = collect_rows(
        deduped_df,
        "doc_id",
        "text",
        "n_words",
        "removed_spans.start",
        "removed_spans.end",
    )
    assert_same_rows(
        actual,
        [
            (1, "a b c", 3, [], []),
            (1, "a b c", 3, [], []),
            (None, "a b c", 3, [], []),
            (2, None, 0, [], []),
            (3, "", 0, [], []),
            (4, "x\ty\n", 5, [1], [4]),
            (5, "é ", 7, [0, 4], [3, 7]),
            (5, "other", 1, [], []),
        ],
    )
    assert set(collect_rows(deduped_df, "row", "places", "`a.b`")) == {
        ("row", "places", "a.b")
    }


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
