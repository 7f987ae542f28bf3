"""Tests for the range join and nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from remitscope.llm import queries, range_join
from remitscope.llm.neighbours import (
    ProjectedIndex,
    SearchConfig,
    chi_square_quantile,
    nearest_neighbours,
)
from remitscope.llm.vectors import normalize_rows
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_embeddings_df,
    brute_force_components,
    with_conflicting_columns,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def generate_clustered_vectors(n_rows, n_clusters, dimension, spread):
    """Generate random vectors with varying norms around ``n_clusters`` centroids."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(n_clusters, dimension))[
        rng.integers(n_clusters, size=n_rows)
    ]
    vectors = centroids + spread * rng.normal(size=centroids.shape)
    return vectors * rng.uniform(1, 2, (n_rows, 1))


def recall(pairs, vectors, query_ids, k):
    """Compute recall@k for the retrieved ``(query_id, vec_id)`` pairs."""
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return (
        len({(q, v) for q, row in zip(query_ids, top_k) for v in row} & set(pairs))
        / top_k.size
    )


@pytest.mark.parametrize(("dimension", "spread"), [(3, 3.0), (32, 0.33)])
@pytest.mark.parametrize("cell_rows", [15, 8192])
def test_range_join_finds_each_pair_exactly_once(spark, dimension, spread, cell_rows):
    vectors = generate_clustered_vectors(400, 12, dimension, spread)
    vectors[::3] = vectors[7]  # Make a third of the vectors exact duplicates.
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = range_join.find_embedding_duplicates(df, cell_rows=cell_rows)
    expected = brute_force_components(
        dict(enumerate(normalize_rows(vectors))), lambda a, b: a @ b >= 0.9
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_vectors_near_pivots_are_not_replicated_to_other_cells():
    pivots = np.eye(32)
    vectors = np.repeat(pivots, 20, axis=0) + np.random.default_rng(0).normal(
        0, 0.05, (640, 32)
    )
    cells = range_join._VoronoiCells(pivots, radius=math.sqrt(0.2))
    ((_, home_cells, replicas),) = cells.locate(
        [pa.record_batch({"vector": vectors.tolist()})]
    )
    assert (
        home_cells.tolist() == np.repeat(np.arange(32), 20).tolist()
        and not replicas.any()
    )


def test_range_join_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300]),
        (3, [1e-300, 0.0, 0.0]),
        (None, [1.0]),
    ]
    rows += [(4, [-1.0, 0.0]), (4, None), *enumerate(INVALID_VECTORS * 2, start=10)]
    actual = collect_rows(
        range_join.find_embedding_duplicates(
            with_conflicting_columns(make_embeddings_df(spark, rows))
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, *range(10, 22))]
    assert_same_rows(
        actual, [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons]
    )


def test_dedup_query_returns_every_vector(spark, sample_folder):
    columns = pq.read_table(f"{sample_folder}/embeddings.parquet").to_pydict()
    unit_vectors = dict(
        zip(columns["vec_id"], normalize_rows(np.array(columns["embedding"])))
    )
    expected = brute_force_components(unit_vectors, lambda a, b: a @ b >= 0.9)
    assert_same_rows(
        collect_rows(queries.embedding_dedup(spark, sample_folder)), expected
    )


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(*args)
        for args in [(0.95, 1), (0.5, 2), (0.99, 12), (0.9, 7)]
    ]
    assert actual == pytest.approx([3.841, 1.386, 26.217, 12.017], abs=1e-3)


def test_search_query_has_high_recall_and_exact_scores(spark, sample_data):
    folder = sample_data / "sf0.1"
    table = pq.read_table(folder / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    query_ids = np.arange(0, len(vectors), 20)
    actual = sorted(collect_rows(queries.embedding_neighbours(spark, str(folder))))
    assert [row[:2] for row in actual] == [
        (q, rank) for q in query_ids for rank in range(1, 21)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    exact_scores = [vectors[q] @ vectors[v] for q, _, v, _ in actual]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, rel=1e-12)
    assert recall([(q, v) for q, _, v, _ in actual], vectors, query_ids, 20) >= 0.97


def test_search_handles_varying_norms_across_shards_and_blocks(spark):
    vectors = generate_clustered_vectors(1_500, 30, 24, 0.5)
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    config = SearchConfig(k=5, leaf_rows=16)
    result_df = nearest_neighbours(
        df.filter("vec_id % 3 = 0"), df, config, block_values=5_000
    )
    assert (
        recall(
            collect_rows(result_df, "query_id", "vec_id"),
            vectors,
            np.arange(0, 1_500, 3),
            5,
        )
        >= 0.97
    )


def test_search_terminates_early_on_well_separated_clusters():
    vectors = normalize_rows(generate_clustered_vectors(10_000, 100, 64, 0.2))
    query_ids = np.arange(100)
    index = ProjectedIndex(np.arange(10_000), vectors, SearchConfig())
    actual = index.search(query_ids, vectors[query_ids]).to_pydict()
    assert (
        recall(zip(actual["query_id"], actual["vec_id"]), vectors, query_ids, 20)
        >= 0.97
    )
    assert index.n_verified < 0.1 * 100 * 10_000


def test_search_breaks_ties_by_smallest_id(spark):
    df = make_embeddings_df(spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(900)])
    result_df = nearest_neighbours(
        df.filter("vec_id IN (1, 500)"), df, SearchConfig(k=3), 1_000
    )
    assert [row[2] for row in sorted(collect_rows(result_df))] == [0, 2, 3, 0, 1, 2]


def test_search_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, -1.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, [*rows, *enumerate(INVALID_VECTORS, start=10)])
    )
    assert sorted(collect_rows(nearest_neighbours(df, df))) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -3.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
        (3, 1, 1, -3.0),
        (3, 2, 2, -3.0),
    ]


def test_handles_empty_input(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert range_join.find_embedding_duplicates(empty_df).collect() == []
    for dfs in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(*dfs).collect() == []
