"""Tests for source mixing against iterative excess redistribution and numerical integration."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from remitscope.llm import queries, statements
from remitscope.llm.mixing import plan_mix, build_ramp_schedules, training_order
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows
from tests.llm.corpora import table, with_conflicting_columns


def make_doc_sizes_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), source=pa.string(), n=pa.int64())


def make_schedules_df(spark, **weights):
    return table(
        spark, weights.items(), source=pa.string(), weights=pa.list_(pa.float64())
    )


def compute_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source], _ = 3 * sizes[source], weights.pop(source)


def assert_meets_targets(plan_df):
    rows = collect_rows(plan_df, "source", "size", "target", "taken")
    sizes = Counter()
    sampled = Counter()
    max_doc_size = Counter()
    for source, size, _, n_words in rows:
        assert n_words in (0, size, 2 * size, 3 * size)
        sizes[source] += size
        sampled[source] += n_words
        max_doc_size[source] = max(max_doc_size[source], size)
    targets = compute_redistributed_targets(sizes)
    assert {source: target for source, _, target, _ in rows} == pytest.approx(targets)
    assert all(
        abs(sampled[source] - targets[source]) <= max_doc_size[source] / 2
        for source in targets
    )


def test_query_meets_targets_without_python_udfs(spark, sample_folder, capsys):
    plan_df = queries.source_mixing(spark, sample_folder)
    assert_meets_targets(plan_df)
    expected = fetch_sql_rows(sample_folder, statements.DOCUMENT_AND_SOURCE_SIZES_SQL)
    assert_same_rows(collect_rows(plan_df, "doc_id", "size", "source_size"), expected)
    plan_df.explain()
    assert not {"Python", "Arrow", "Cartesian"} & set(capsys.readouterr().out.split())


def test_query_interleaves_all_sources_into_one_stream(spark, rng, tmp_path):
    # Synthetic texts, including a duplicate row and a null ID.
    rows = [(i, "abc"[i % 3], "word " * rng.randint(0, 20)) for i in range(1_200)]
    rows += [
        (-1, "c", "two words"),
        (-1, "c", "two words"),
        (None, "b", "one"),
        (-2, "a", None),
    ]
    docs_df = table(
        spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string()
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    mix = queries.source_mixing(spark, str(tmp_path)).collect()
    assert Counter(doc.doc_id for doc in mix) == Counter(
        doc_id for doc_id, _, _ in rows
    )
    assert all(doc.taken == doc.size * len(doc.steps) for doc in mix)

    samples = [
        (*sample, d.size, d.source)
        for d in mix
        for sample in zip(d.steps, d.starts, d.positions)
    ]
    steps, starts, positions, sizes, sources = map(np.array, zip(*sorted(samples)))
    assert list(steps) == list(range(len(samples))) and list(positions) == sorted(
        positions
    )
    assert list(starts) == list(np.cumsum(sizes) - sizes)
    # The source weights ramp from (1.5, 2, 2.5) to (0.5, 2, 3.5).
    in_first_half = starts < sizes.sum() / 2
    for mask, weights in (
        (in_first_half, [1.25, 2, 2.75]),
        (~in_first_half, [0.75, 2, 3.25]),
    ):
        shares = [
            sizes[mask & (sources == source)].sum() / sizes[mask].sum()
            for source in "abc"
        ]
        assert shares == pytest.approx(np.divide(weights, 6), abs=0.005)


def test_plan_caps_small_sources_at_three_epochs_and_is_deterministic(spark, rng):
    counts = {
        "hot": 3_000,
        "b": 900,
        "B": 300,
        "": 40,
        "é": 2,
        "ｚ": 700,
        "𝄞": 200,
        None: 500,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs_df = make_doc_sizes_df(
        spark, [(i, source, rng.randint(0, 99)) for i, source in enumerate(sources)]
    )
    plan_df, rerun_df = (
        plan_mix(df, build_ramp_schedules(df), F.col("n"))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert_meets_targets(plan_df)
    assert sorted(collect_rows(plan_df)) == sorted(collect_rows(rerun_df))


def test_training_order_follows_schedules(spark):
    weights = {"early": [4.0, 0.0, 0.0], "late": [0.0, 2.0], "steady": [1.0, 1.0]}
    docs_df = make_doc_sizes_df(
        spark, [(i, source, 10) for i, source in enumerate(list(weights) * 500)]
    )
    plan_df = plan_mix(
        docs_df, make_schedules_df(spark, **weights), F.col("n"), budget_share=2
    )
    order = collect_rows(training_order(plan_df), "position", "source")
    assert [position for position, _ in order] == sorted(
        position for position, _ in order
    )
    for source, knots in weights.items():
        for progress in (0.1, 0.3, 0.5, 0.9, 1.0):
            grid = np.linspace(0, progress, 2_001)
            expected = 1_000 * np.trapezoid(
                np.interp(grid, np.linspace(0, 1, len(knots)), knots), grid
            )
            assert (
                abs(sum(s == source and pos <= progress for pos, s in order) - expected)
                <= 0.51
            )


def test_edge_case_rows(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 5),
        (2, "a", None),
        (3, "zero", 0),
        (4, "x", 15),
    ]
    schedules_df = make_schedules_df(
        spark, a=[1.0, 1.0], zero=[1.0, 1.0], absent=[9.0, 9.0]
    )
    plan_df = plan_mix(
        with_conflicting_columns(make_doc_sizes_df(spark, rows)),
        schedules_df,
        F.col("n"),
    )
    assert_same_rows(
        collect_rows(plan_df, "doc_id", "size", "target", "taken"),
        [(1, 5, 30.0, 10), (1, 5, 30.0, 10), (None, 5, 30.0, 10)]
        + [(2, 0, 30.0, 0), (3, 0, 0.0, 0), (4, 15, 0.0, 0)],
    )
    assert set(collect_rows(plan_df, "band", "rank", "`a.b`")) == {
        ("band", "rank", "a.b")
    }


@pytest.mark.parametrize("rows", [[], [(1, None, 0)]])
def test_empty_or_zero_size_input(spark, rows):
    docs_df = make_doc_sizes_df(spark, rows)
    plan_df = plan_mix(docs_df, build_ramp_schedules(docs_df), F.col("n"))
    assert collect_rows(plan_df, "target", "taken") == [(0.0, 0)] * len(rows)
