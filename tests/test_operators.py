"""Tests for the generic operators, verified against brute force on small edge-case inputs."""

import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from remitscope.operators import profiling
from remitscope.operators.components import connected_components
from remitscope.operators.edit_similarity import (
    find_similarity_links,
    find_similar_pairs,
)
from remitscope.operators.itemsets import frequent_itemsets
from remitscope.operators.joins import (
    join_exploded,
    filter_new_keys,
    possibly_in,
    surely_not_in,
    tiled_join,
)
from remitscope.operators.keys import (
    assign_surrogate_key,
    check_foreign_keys,
    check_keys,
)
from remitscope.operators.partitioning import repartition_small_input
from remitscope.operators.quantiles import (
    interpolated_quantile,
    find_quantile_candidates,
    weighted_quantile,
)
from remitscope.operators.running import add_rank_stats
from remitscope.operators.set_similarity import find_similar_sets
from remitscope.operators.trimming import trim_log_outliers
from remitscope.operators.two_way_effects import fit_owner_effects
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def rng():
    return random.Random(0)


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark):
    codes_df = spark.range(5_000).selectExpr("nullif(concat('c', id), 'c7') AS code")
    code_by_key = dict(
        collect_rows(assign_surrogate_key(codes_df, ["code"], "key", above=10))
    )
    assert sorted(code_by_key) == list(range(11, 5_011))
    shuffled_df = codes_df.orderBy(F.rand(1)).repartition(3)
    assert (
        dict(collect_rows(assign_surrogate_key(shuffled_df, ["code"], "key", above=10)))
        == code_by_key
    )


def test_key_checks_count_constraint_violations(spark):
    rows = [(1, "a"), (1, "A"), (1, "b"), (2, None), (None, None), (None, "c")]
    df = spark.createDataFrame(rows, "id bigint, code string")
    assert collect_rows(check_keys(df, unique=["id", "code"], required=["code"])) == [
        ("id", "unique", 1),
        ("code", "unique", 1),
        ("code", "not_null", 2),
    ]
    assert collect_rows(check_foreign_keys(df, {"id": spark.range(2, 4)})) == [
        ("id", 3, 1, 2)
    ]


def test_duplicate_count_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, None)], "id int, text string")
    assert collect_rows(profiling.duplicate_row_count(df)) == [(0,)]
    assert collect_rows(profiling.duplicate_row_count(df, ignore=["id"])) == [(2,)]


def test_quartiles_are_interpolated(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c"), (10, "d")], "x int, text string"
    )
    assert_same_rows(
        collect_rows(profiling.describe_numeric(df)),
        [("x", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0)],
    )


@pytest.mark.parametrize("n_rows", [4_999, 5_000, 60_002])
def test_quartiles_are_exact_across_distributions(spark, n_rows):
    df = spark.range(n_rows, numPartitions=40).selectExpr(
        "id + 9000000000 AS narrow",
        f"if(id < {n_rows // 2}, -1e9, 1e9) + id AS gap_at_the_median",
        "if(id % 3 = 0, 5, id % 11) AS mostly_ties",
        "exp(hash(id) / 1e8) AS many_magnitudes",
        "7 AS constant",
    )
    actual = collect_rows(
        profiling.describe_numeric(df), "column_name", "p25", "p50", "p75"
    )
    pandas_df = df.toPandas().astype(float)
    assert {name: tuple(quartiles) for name, *quartiles in actual} == {
        name: pytest.approx(
            tuple(np.quantile(pandas_df[name], [0.25, 0.5, 0.75])), rel=1e-13
        )
        for name in df.columns
    }


@pytest.mark.parametrize("max_band_values", [1_000_000, 3])
def test_quantiles_are_independent_of_band_size(spark, rng, max_band_values):
    groups = {
        "single": [4.0],
        "ties": [0.0] * 300 + [-1.5, 2.0],
        "signed": [rng.gauss(0, 1_000) for _ in range(501)],
        "nested": [
            1e6 + rng.random() * 10.0 ** rng.choice([3, -2, -6]) for _ in range(900)
        ],
    }
    rows = [
        (name, value, rng.choice([1, 2, 90]))
        for name in groups
        for value in groups[name]
    ]
    null_rows = [(None, 1.0, 1), ("ties", None, 1)]
    df = spark.createDataFrame(rows + null_rows, "name string, x double, w int")
    fractions = [Decimal(text) for text in ("0", "0.1", "0.25", "0.5", "0.99", "1")]

    def compute_quantiles(quantile_fn, weight_col):
        candidates_df = find_quantile_candidates(
            df, ["name"], "x", fractions, weight_col, max_band_values=max_band_values
        )
        quantiles = F.array(*[quantile_fn("x", fraction) for fraction in fractions])
        return dict(collect_rows(candidates_df.groupBy("name").agg(quantiles)))

    float_fractions = [float(fraction) for fraction in fractions]
    assert compute_quantiles(interpolated_quantile, None) == {
        name: pytest.approx(list(np.quantile(values, float_fractions)), rel=1e-14)
        for name, values in groups.items()
    }
    expanded_by_weight = brute_force.group_by_key(
        sorted(row[:2] for row in rows for _ in range(row[2]))
    )
    assert compute_quantiles(weighted_quantile, "w") == {
        name: [
            values[max(math.ceil(fraction * len(values)) - 1, 0)]
            for fraction in fractions
        ]
        for name, values in expanded_by_weight.items()
    }


def test_hash_collisions_are_not_counted_as_duplicates(spark):
    # Hashing skips nulls, so these two rows collide.
    df = spark.createDataFrame([(1, None), (None, 1)], "a int, b int")
    assert profiling.find_duplicate_candidates(df, df.columns).count() == 2
    assert collect_rows(profiling.duplicate_row_count(df)) == [(0,)]


@pytest.mark.parametrize("descending", [False, True])
def test_ranks_and_running_totals_within_groups(spark, rng, descending):
    rows = [
        (
            row_id,
            rng.choice(["a", "a", "b", None]),
            rng.choice([0, 0, rng.randint(-900, 90_000)]),
        )
        for row_id in range(600)
    ]
    df = spark.createDataFrame(rows, "id int, grp string, value int")
    expected = []
    for row_id, group, value in rows:
        group_values = [other for _, other_group, other in rows if other_group == group]
        preceding = [
            other
            for other in group_values
            if (other > value if descending else other < value)
        ]
        window_values = preceding + [value] * group_values.count(value)
        expected.append(
            (
                row_id,
                len(preceding) + 1,
                len(window_values),
                sum(window_values),
                len(group_values),
            )
        )
    ranked_df = add_rank_stats(df, ["grp"], "value", descending)
    columns = ("id", "rank", "rows_so_far", "value_so_far", "rows_so_far_total")
    assert_same_rows(collect_rows(ranked_df, *columns), expected)


def test_tiled_join_matches_inner_join_and_mitigates_skew(spark):
    left_df = spark.range(400).selectExpr("id AS l", "if(id < 300, 0, id) AS key")
    right_df = spark.range(350).selectExpr("id AS r", "if(id < 100, 0, id) AS key")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=10)
    assert_same_rows(
        collect_rows(joined_df, "l", "r"),
        collect_rows(left_df.join(right_df, "key"), "l", "r"),
    )
    rows_per_partition = Counter(collect_rows(joined_df, F.spark_partition_id()))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


@pytest.mark.parametrize(
    ("n_values", "strategy"), [(50, "BuildRight"), (10**9, "SortMergeJoin")]
)
def test_exploded_side_is_never_broadcast(spark, capsys, n_values, strategy):
    exploded_df = spark.range(1).selectExpr("explode(sequence(id, 99)) AS id")
    joined_df = join_exploded(exploded_df, spark.range(50), "id", n_values)
    joined_df.explain()
    assert strategy in capsys.readouterr().out and joined_df.count() == 50


def test_filter_new_keys_drops_existing_keys(spark):
    history_df = spark.range(1_000).union(spark.range(1_000))
    new_df = filter_new_keys(spark.range(998, 1_002), history_df, ["id"])
    assert sorted(collect_rows(new_df)) == [(1_000,), (1_001,)]


def test_repartitions_only_small_inputs(spark):
    splits = 2 * spark.sparkContext.defaultParallelism
    small_df, large_df = (
        spark.range(100, numPartitions=n) for n in (splits - 1, splits)
    )
    assert repartition_small_input(large_df, ["id"], splits_per_core=2) is large_df
    repartitioned_df = repartition_small_input(small_df, ["id"], splits_per_core=2)
    assert not repartitioned_df.sameSemantics(small_df)
    assert_same_rows(collect_rows(repartitioned_df), collect_rows(small_df))


@pytest.mark.parametrize("max_edges_in_one_task", [0, 100, 500_000])
def test_connected_components_of_path_star_and_random_graphs(
    spark, rng, max_edges_in_one_task
):
    path_nodes = rng.sample(range(-200, 200), 400)
    edges = list(zip(path_nodes, path_nodes[1:])) + [
        (n, n + 1) for n in range(1_000, 1_300)
    ]
    edges += [(2_999, leaf) for leaf in range(2_000, 2_200)] * 2
    edges += [tuple(rng.sample(range(3_000, 3_400), 2)) for _ in range(200)]
    edges += [(10**18 - 1, 10**18 - 2), (0, 0)]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
    labels = collect_rows(
        connected_components(edges_df, max_edges_in_one_task), "component", "node"
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert len(labels) == len(expected)
    assert set(map(frozenset, brute_force.group_by_key(labels).values())) == set(
        expected.values()
    )


@pytest.mark.parametrize("threshold", [0.7, 0.8, 1.0])
def test_similar_sets_match_brute_force_across_set_sizes(spark, rng, threshold):
    sets = []
    for size in (1, 2, 3, 5, 8, 9, 10, 22, 25, 27, 58, 63, 70, 390, 420):
        item_pool = rng.sample(range(900), size + size // 4 + 1)
        sets += [
            set(rng.sample(item_pool, rng.randint(size, len(item_pool))))
            for _ in range(7)
        ]
        sets += [sets[-1], set(item_pool[:size]), set(item_pool[: size * 5 // 4])]
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    rows += [*rows[:50], (None, 1), (1, None)]
    df = spark.createDataFrame(rows, "o bigint, i bigint")
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if Fraction(len(set_a & set_b), len(set_a | set_b)) >= Fraction(str(threshold))
    ]
    assert_same_rows(collect_rows(find_similar_sets(df, "o", "i", threshold)), expected)


@pytest.mark.parametrize(
    ("max_edits", "comparisons_per_row"), [(2, 1_000), (2, 8), (1, 2), (0, 1)]
)
def test_similar_pairs_are_independent_of_block_size(
    spark, rng, max_edits, comparisons_per_row
):
    def add_typos(text):
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "𝄞"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    # Synthetic names and addresses with deliberate typos.
    names = [
        "north general hospital",
        "south general hospital",
        "abababab",
        "st a",
        "x",
    ]
    addresses = ["12 main street", "21 main street", "1"]
    rows = [
        (
            key,
            rng.choice("aab"),
            add_typos(rng.choice(names)),
            add_typos(rng.choice(addresses)),
        )
        for key in range(400)
    ]
    df = spark.createDataFrame(
        rows, "id bigint, city string, name string, address string"
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
        and all(brute_force.within_edit_distance(a[i], b[i], max_edits) for i in (2, 3))
    ]
    pairs_df = find_similar_pairs(
        df, "id", ["city"], ["name", "address"], max_edits, comparisons_per_row
    )
    assert_same_rows(collect_rows(pairs_df), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = possibly_in(
        spark.range(300_000), spark.range(0, 300_000, 3), ["id"]
    )
    assert (
        candidates_df.columns == ["id"]
        and candidates_df.where("id % 3 = 0").count() == 100_000
    )
    assert candidates_df.count() < 100_100


@pytest.mark.parametrize("n_wanted", [0, 100])
def test_bloom_filter_outputs_are_complementary(spark, n_wanted):
    df = spark.range(600).selectExpr("nullif(id % 300, 7) AS id")
    lookup_df = spark.range(n_wanted)
    candidates, unmatched = (
        collect_rows(filter_fn(df, lookup_df, ["id"]))
        for filter_fn in (possibly_in, surely_not_in)
    )
    assert_same_rows(candidates + unmatched, collect_rows(df))
    assert len(unmatched) > 390 and not set(candidates) & set(unmatched)


def test_dense_cluster_produces_sparse_links(spark, settings):
    settings({"spark.sql.shuffle.partitions": "4"})
    rows = [(key, "a", f"x{chr(0x4E00 + key)}") for key in range(5_000)]
    df = spark.createDataFrame(rows, "id bigint, city string, name string")
    links_df = find_similarity_links(df, "id", ["city"], ["name"], max_edits=2)
    assert links_df.count() < 4 * 5_000  # Out of 12.5 million matching pairs.
    assert collect_rows(
        connected_components(links_df).groupBy("component").count()
    ) == [(0, 5_000)]


def test_frequent_itemsets_respect_max_size(spark, rng):
    baskets = [rng.sample(range(12), rng.randint(1, 7)) for _ in range(100)]
    baskets += [list(range(100, 116))] * 7
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = spark.createDataFrame(
        rows * 2 + [(None, 1), (500, None)], "o bigint, i bigint"
    )
    itemset_counts = Counter(
        items
        for basket in baskets
        for n in (1, 2, 3)
        for items in combinations(sorted(basket), n)
    )
    support = {items: count / len(baskets) for items, count in itemset_counts.items()}
    independent_support = {
        items: math.prod(support[item,] for item in items) for items in itemset_counts
    }
    expected = [
        (
            list(items),
            count,
            support[items],
            support[items] / independent_support[items],
        )
        for items, count in itemset_counts.items()
        if support[items] >= 0.06
    ]
    assert_same_rows(
        collect_rows(frequent_itemsets(df, "o", "i", 2, 0.06, max_size=3)), expected
    )


@pytest.mark.parametrize("cells_per_unit", [2_048, 2])
def test_outlier_trimming_is_independent_of_resolution(spark, rng, cells_per_unit):
    groups = [
        [5],
        [19.99] * 30,
        [99_999.99] * 40 + [99_999.98, 0.01],
        [10] * 17 + [1, 100],
        [10] * 2_000 + [10 * math.exp(0.02 * 1.6**step) for step in range(14)],
        [rng.lognormvariate(5, 0.5) for _ in range(3_000)] + [0.01, 99_999.99],
    ]
    groups = [[Decimal(f"{value:.2f}") for value in values] for values in groups]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    df = spark.createDataFrame(rows, "key int, amount decimal(12,2)")
    assert_same_rows(
        collect_rows(
            trim_log_outliers(df, "key", "amount", cells_per_unit=cells_per_unit)
        ),
        [(key, *brute_force.trimmed(values)) for key, values in enumerate(groups)],
    )


def test_owner_effects_handle_hot_key_and_sparse_chain(spark, rng):
    pairs = [(0, rng.randrange(20)) for _ in range(1_500)]
    pairs += [(rng.randrange(1, 200), rng.randrange(30)) for _ in range(1_000)]
    pairs += [(300 + i, 100 + i + offset) for i in range(25) for offset in (0, 1)] * 40
    pairs += [(900, 900)]
    rows = [
        (owner, item, item % 7 + owner % 5 / 3 + rng.gauss(0, 0.2))
        for owner, item in pairs
    ]
    df = spark.createDataFrame(rows, "who bigint, what bigint, value double")
    actual = dict(
        collect_rows(
            fit_owner_effects(df, "who", "what", "value", 0.005), "who", "effect"
        )
    )
    assert actual == pytest.approx(brute_force.owner_effects(rows), abs=0.005)
