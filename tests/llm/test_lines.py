"""Tests for line-level deduplication and the underlying patience diff."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from remitscope.llm import queries
from remitscope.llm.lines import remove_common_blocks
from remitscope.llm.patience import find_common_blocks
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, random_text, with_conflicting_columns

SEQUENCES = st.lists(st.integers(0, 8), max_size=25)


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_blocks_are_equal_ordered_and_maximal(old, new):
    blocks = find_common_blocks(old, new)
    prev_end = (0, 0)
    for index, (i, j, size) in enumerate(blocks):
        assert old[i : i + size] == new[j : j + size]
        assert (
            i >= prev_end[0] and j >= prev_end[1] and (index == 0 or (i, j) != prev_end)
        )
        prev_end = (i + size, j + size)
    assert bool(blocks) == bool(set(old) & set(new))


def test_unique_lines_anchor_the_alignment():
    # The longest common subsequence would be the braces.
    assert find_common_blocks("x}}}abY", "Zab}}}w") == [(4, 1, 2)]
    assert find_common_blocks("abcde", "deabc") == [(0, 2, 3)]


def test_removes_long_common_blocks_from_later_documents(spark, rng):
    a, b, c, unique_text = (random_text(rng, 15) for _ in range(4))
    rows = [
        (1, f"{a}\nYes.\n{b}\nNo.\n{c}"),
        (2, f"{unique_text}\n  {a}\r\nYes.\n\n{b}\nMine."),
        (3, "No.\nShort lines agree by chance."),
        (4, f"{a}\nYes.\n{b}\nNo.\n{c}"),
    ]
    deduped_df = remove_common_blocks(make_documents_df(spark, rows))
    assert sorted(
        collect_rows(deduped_df, "doc_id", "text", "n_lines", "removed_lines")
    ) == [
        (*rows[0], 5, []),
        (2, f"{unique_text}\nMine.", 6, [1, 2, 3, 4]),
        (*rows[2], 2, []),
        (4, "", 5, [0, 1, 2, 3, 4]),
    ]


def test_rare_line_candidates_match_all_pairs_alignment(spark, rng):
    pool = [random_text(rng, rng.randint(1, 9)) for _ in range(150)]
    docs = [
        sum((pool[start : start + 3] for start in rng.sample(range(150), 3)), [])
        for _ in range(40)
    ]
    expected = []
    for doc_id, lines in enumerate(docs):
        blocks = [
            block for old in docs[:doc_id] for block in find_common_blocks(old, lines)
        ]
        long_blocks = [
            (j, n)
            for _, j, n in blocks
            if len("".join(lines[j : j + n]).encode()) >= 50
        ]
        expected.append(
            (doc_id, sorted({i for j, n in long_blocks for i in range(j, j + n)}))
        )
    docs_df = make_documents_df(spark, enumerate(map("\n".join, docs)))
    actual = collect_rows(
        remove_common_blocks(docs_df, max_rare_holders=40), "doc_id", "removed_lines"
    )
    assert sorted(actual) == expected


@pytest.mark.parametrize("copies", [3, 2_000])
def test_removes_duplicate_block_at_any_document_frequency(spark, rng, copies):
    block = "\n".join(random_text(rng, 2) for _ in range(10))
    unique_texts = [random_text(rng, 12) for _ in range(copies)]
    docs_df = make_documents_df(
        spark, [(i, f"{text}\n{block}") for i, text in enumerate(unique_texts)]
    )
    actual = sorted(collect_rows(remove_common_blocks(docs_df), "doc_id", "text"))
    assert [text for _, text in actual] == [
        f"{unique_texts[0]}\n{block}",
        *unique_texts[1:],
    ]


@pytest.mark.parametrize("holders", [9, 1_000])
def test_removes_frequent_blocks_regardless_of_order_in_first_document(
    spark, rng, holders
):
    a, b = random_text(rng, 60), random_text(rng, 60)
    unique_texts = [random_text(rng, 12) for _ in range(holders - 1)]
    texts = [f"{a}\n{b}", *[f"{text}\n{b}\n{a}" for text in unique_texts]]
    deduped_df = remove_common_blocks(make_documents_df(spark, enumerate(texts)))
    first, *rest = [
        text for _, text in sorted(collect_rows(deduped_df, "doc_id", "text"))
    ]
    assert sum(a in text or b in text for text in rest) == 0
    assert first == texts[0] and rest == unique_texts


def test_frequent_line_dedup_removes_exactly_the_previously_seen_spans(spark, rng):
    pool = [
        letter * size for letter, size in zip("abcdefg", (3, 9, 20, 25, 49, 50, 80))
    ]
    docs = [rng.choices([*pool, ""], k=rng.randint(1, 12)) for _ in range(80)]
    seen, expected = set(), []
    for doc_id, lines in enumerate(docs):
        nonblank_indices = [index for index, line in enumerate(lines) if line]
        spans = [range(i, j + 1) for i in nonblank_indices for j in nonblank_indices]
        blocks = {span: tuple(lines[i] for i in span if lines[i]) for span in spans}
        expected.append(
            (doc_id, sorted({i for s in spans if blocks[s] in seen for i in s}))
        )
        seen.update(block for block in blocks.values() if len("".join(block)) >= 50)
    deduped_df = remove_common_blocks(
        make_documents_df(spark, enumerate(map("\n".join, docs)))
    )
    assert sorted(collect_rows(deduped_df, "doc_id", "removed_lines")) == expected


@pytest.mark.parametrize("holders", [9, 60])
def test_removes_short_boilerplate_but_keeps_coincidental_matches(spark, rng, holders):
    # The licence line and the answers are synthetic test data.
    notice = "Released under the MIT License."
    retained_lines = [
        ["Yes.", random_text(rng, 12), random_text(rng, 12)] for _ in range(holders)
    ]
    for lines in retained_lines[:2]:
        lines.append("I think so too.")
    texts = ["\n".join([*lines[:2], notice, *lines[2:]]) for lines in retained_lines]
    deduped_df = remove_common_blocks(make_documents_df(spark, enumerate(texts)))
    actual = [text for _, text in sorted(collect_rows(deduped_df, "doc_id", "text"))]
    assert actual == [texts[0], *map("\n".join, retained_lines[1:])]


def test_query_removes_only_duplicate_lines(spark, sample_folder, sample_documents):
    actual = collect_rows(
        queries.line_dedup(spark, sample_folder), "doc_id", "text", "removed_lines"
    )
    texts = {doc["doc_id"]: doc["text"] for doc in sample_documents}
    seen, long_dups_removed = {""}, []
    for doc_id, text, removed in sorted(actual):
        lines = texts[doc_id].split("\n")
        assert text == "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        lines = [line.strip() for line in lines]
        assert {lines[i] for i in removed} <= seen
        long_dups_removed += [
            i in removed for i, x in enumerate(lines) if x in seen and len(x) > 100
        ]
        seen.update(lines)
    assert (
        len(actual) == len(texts)
        and sum(long_dups_removed) > 0.98 * len(long_dups_removed) > 300
    )


def test_edge_case_rows(spark, rng):
    text = random_text(rng, 20)
    long_text = "\n".join(random_text(rng, 3) for _ in range(30_000))
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, ""),
        (4, text),
        (4, "other"),
    ]
    rows += [(5, long_text), (6, f"new\n{long_text}")]
    deduped_df = remove_common_blocks(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = [(*row, 0) for row in rows[:5] + rows[6:8]] + [
        (4, "", 1),
        (6, "new", 30_000),
    ]
    assert_same_rows(collect_rows(deduped_df, "doc_id", "text", "n_removed"), expected)
    assert set(collect_rows(deduped_df, "lines", "document")) == {("lines", "document")}


def test_filtering_long_result_takes_linear_time(spark, rng):
    shared_text = random_text(rng, 20)
    unique_text = "\n".join(random_text(rng, 3) for _ in range(50_000))
    deduped_df = remove_common_blocks(
        make_documents_df(
            spark, [(1, shared_text), (2, f"{shared_text}\n{unique_text}")]
        )
    )
    start_time = time.monotonic()
    assert collect_rows(deduped_df.filter("length(text) > 1000"), "text") == [
        (unique_text,)
    ]
    assert time.monotonic() - start_time < 60


def test_empty_input(spark):
    assert remove_common_blocks(make_documents_df(spark, [])).collect() == []
