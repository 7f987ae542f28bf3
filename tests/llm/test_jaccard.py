"""Tests for the n-gram Jaccard similarity join against brute-force results."""

import pytest

from remitscope.llm import queries, statements
from remitscope.llm.jaccard import Banding, drop_near_duplicates, find_near_duplicates
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows
from tests.llm.corpora import (
    make_documents_df,
    brute_force_components,
    random_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_jaccard_dedup(rows):
    def extract_ngrams(words):
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    ngram_sets = {doc_id: extract_ngrams(split_words(text)) for doc_id, text in rows}
    return brute_force_components(
        ngram_sets, lambda a, b: a and 5 * len(a & b) >= 4 * len(a | b)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.95, 1.0])
@pytest.mark.parametrize("recall", [0.9, 0.9999])
def test_banding_uses_fewest_bands_for_target_recall(threshold, recall):
    banding = Banding.for_recall(threshold, recall)
    assert banding.bands * banding.rows <= 192
    assert banding._replace(bands=banding.bands - 1).recall(threshold) < recall
    assert banding.recall(threshold) >= recall


def test_query_matches_reference_sql(spark, sample_folder):
    actual = collect_rows(
        queries.jaccard_join(spark, sample_folder), "doc_id", "n_links"
    )
    assert sum(n_links > 0 for _, n_links in actual) > 100
    assert_same_rows(
        actual, fetch_sql_rows(sample_folder, statements.JACCARD_LINK_COUNTS_SQL)
    )


@pytest.mark.parametrize("block_ngrams", [1_500, 1 << 19])
def test_finds_clusters_and_transitive_matches_near_threshold(spark, rng, block_ngrams):
    base_text = random_text(rng, 100)
    edit_chain = [random_text(rng, 100)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(200)]
    texts += edit_chain + [random_text(rng, 30) for _ in range(30)]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), block_ngrams=block_ngrams
    )
    assert_same_rows(collect_rows(result_df), brute_force_jaccard_dedup(rows))


def test_handles_edge_case_texts(spark, rng):
    long_text = random_text(rng, 150_000)
    texts = [
        None,
        None,
        "",
        " ",
        "a b",
        "a\tb\n",
        "a b c",
        "A b",
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    texts += [
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7",
        "la " * 9,
        "la " * 99,
    ]
    actual = collect_rows(
        find_near_duplicates(
            with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
        )
    )
    assert_same_rows(actual, brute_force_jaccard_dedup(enumerate(texts)))
    assert {(11, 1, 10, False), (12, 0, 12, True)} < set(
        actual
    )  # Jaccard similarity 4/5 and 3/4.


def test_keeps_one_row_per_duplicate_cluster(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "a b"), (None, "a b"), (3, None), (4, None)]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, [*rows, (5, "x"), (5, "y")]))
    )
    actual = collect_rows(deduped_df, "doc_id", "row", "id")
    assert_same_rows(actual, [(doc_id, "row", "id") for doc_id in (None, 1, 3, 4, 5)])


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
