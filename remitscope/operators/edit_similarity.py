"""Exact similarity self-join of rows whose text columns are each within a given edit distance.

If a string is split into ``max_edits + 1`` segments, any similar string contains one of them at
almost the same offset (Li, Deng, Wang and Feng, "Pass-Join", 2011). Blocking on segments therefore
splits a block of rows without losing a match. Removing the shared segment preserves the distance
bound, so a block that is still oversized, say because many names end in "hospital", is split again
on the remainders. Rows are compared only once their block needs no further splitting.

Every row produces two entries: an index entry that is split into segments, and a probe entry
(``seeks``) that looks up the segments of other rows. An entry's text columns hold the remainders.
Remainders can be more similar than the full strings, and block IDs are hashes that can collide, so
candidate pairs are verified against the original values in ``row``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitscope.functions.text import all_of
from remitscope.operators.components import spanning_forest
from remitscope.operators.grouping import union_all
from remitscope.operators.joins import join_exploded, tiled_join
from remitscope.sources.scratch import materialize, materialize_with_metrics


def find_similar_pairs(
    df: DataFrame,
    key: str,
    exact_cols: Sequence[str],
    fuzzy_cols: Sequence[str],
    max_edits: int,
    comparisons_per_row: int = 250,
) -> DataFrame:
    """Return the distinct key pairs ``a < b`` of all similar rows.

    Similar rows are equal on ``exact_cols`` and within ``max_edits`` on each of ``fuzzy_cols``.
    A block is split while it needs more than ``comparisons_per_row`` comparisons per row, on the
    fuzzy column with the highest estimated cardinality (the first, if tied). The column order and
    that threshold affect performance only, never the result. No column may be null.
    """
    return _verified_pairs(
        df, key, exact_cols, fuzzy_cols, max_edits, comparisons_per_row
    ).distinct()


def find_similarity_links(
    df: DataFrame,
    key: str,
    exact_cols: Sequence[str],
    fuzzy_cols: Sequence[str],
    max_edits: int,
    comparisons_per_row: int = 250,
) -> DataFrame:
    """Return a reduced edge list ``a, b`` with the same components as :func:`find_similar_pairs`.

    Pairs are reduced within the task that compares them, so dense clusters cause no large shuffle.
    """
    pairs = _verified_pairs(
        df, key, exact_cols, fuzzy_cols, max_edits, comparisons_per_row
    )
    return materialize(spanning_forest(pairs))


def _verified_pairs(
    df: DataFrame,
    key: str,
    exact_cols: Sequence[str],
    fuzzy_cols: Sequence[str],
    max_edits: int,
    comparisons_per_row: int,
) -> DataFrame:
    """Return every similar pair ``a < b``, once for each block the two rows share."""
    entries = df.select(
        F.col(key).alias("key"),
        F.struct(*exact_cols, *fuzzy_cols).alias("row"),
        *fuzzy_cols,
        F.xxhash64(*exact_cols).alias("block"),
        F.explode(F.lit([False, True])).alias("seeks"),
    )
    blocked_df = _split_oversized_blocks(
        entries, fuzzy_cols, max_edits, comparisons_per_row
    )

    index_df = blocked_df.filter("NOT seeks").selectExpr(
        "block", "key AS a", "row AS row_a"
    )
    probe_df = blocked_df.filter("seeks").selectExpr(
        "block", "key AS b", "row AS row_b"
    )
    row_a, row_b = F.col("row_a"), F.col("row_b")
    conditions = [
        F.levenshtein(row_a[name], row_b[name], max_edits) >= 0 for name in fuzzy_cols
    ]
    conditions += [row_a[name] == row_b[name] for name in exact_cols]
    # Use one opaque predicate, or Spark would turn the equalities into join keys and undo salting.
    is_match = F.coalesce(all_of(conditions), F.lit(False))
    return (
        tiled_join(index_df, probe_df, ["block"])
        .filter("a < b")
        .filter(is_match)
        .select("a", "b")
    )


def _split_oversized_blocks(
    entries: DataFrame,
    fuzzy_cols: Sequence[str],
    max_edits: int,
    comparisons_per_row: int,
) -> DataFrame:
    final_dfs = []
    while True:
        blocks, metrics = materialize_with_metrics(
            _blocks_with_pairs(entries, fuzzy_cols, max_edits, comparisons_per_row),
            blocks=F.count("*"),
            crowded=F.count("split_on"),
        )
        entries = materialize(
            join_exploded(entries, blocks, "block", metrics["blocks"])
        )
        final_dfs.append(entries.filter("split_on IS NULL"))
        if not metrics["crowded"]:
            return union_all(final_dfs)
        entries = _split_blocks(
            entries.filter("split_on IS NOT NULL"), fuzzy_cols, max_edits
        )


def _blocks_with_pairs(
    entries: DataFrame,
    fuzzy_cols: Sequence[str],
    max_edits: int,
    comparisons_per_row: int,
) -> DataFrame:
    """Return blocks with candidate pairs. If oversized, ``split_on`` names the column to split."""

    def split_score(position: int, name: str) -> Column:
        is_splittable = F.max(F.when(~F.col("seeks"), F.length(name))) > max_edits
        # Each distinct value sets one of 64 bits, which is enough for a rough cardinality estimate.
        cardinality = F.expr(f"bit_count(bit_or(shiftleft(1L, hash({name}))))")
        score = F.struct(cardinality, F.lit(-position), F.lit(name).alias("text"))
        return F.when(is_splittable, score)

    n_probe = F.count_if("seeks").cast("double")
    n_index = F.count_if(~F.col("seeks"))
    is_oversized = n_probe * n_index > comparisons_per_row * (n_probe + n_index)
    best_split = F.array_max(
        F.array(*[split_score(i, name) for i, name in enumerate(fuzzy_cols)])
    )
    blocks = entries.groupBy("block").agg(
        F.expr(
            "min(key) FILTER (WHERE NOT seeks) < max(key) FILTER (WHERE seeks) AS has_pair"
        ),
        F.when(is_oversized, best_split["text"]).alias("split_on"),
    )
    return blocks.filter("has_pair").drop("has_pair")


def _split_blocks(
    entries: DataFrame, fuzzy_cols: Sequence[str], max_edits: int
) -> DataFrame:
    """Explode each entry into one sub-block per segment that it indexes or probes."""
    n_segments = max_edits + 1
    # The indexed string is shorter by `length_diff`, and its segment is offset by `shift` in the
    # probe. With at most `i` edits before segment `i` and the rest after it, few placements fit.
    probe = [
        (i, length_diff, shift)
        for i in range(n_segments)
        for shift in range(-i, i + 1)
        for length_diff in range(shift - (max_edits - i), shift + (max_edits - i) + 1)
    ]
    index = [(i, 0, 0) for i in range(n_segments)]
    placements = F.when(F.col("seeks"), _placements_array(probe)).otherwise(
        _placements_array(index)
    )
    is_split = {name: F.col("split_on") == name for name in fuzzy_cols}
    split_text = F.coalesce(
        *[F.when(is_split[name], F.col(name)) for name in fuzzy_cols]
    )
    remainder = F.expr("left(whole, start) || substr(whole, stop + 1)")
    segment = F.expr("substr(whole, start + 1, stop - start)")
    return (
        entries.withColumns({"whole": split_text, "whole_length": F.length(split_text)})
        .select("*", F.inline(placements))
        .selectExpr("*", "whole_length - longer_by AS cut_length")
        .selectExpr(
            "*",
            f"int(cut_length * piece div {n_segments}) + shift AS start",
            f"int(cut_length * (piece + 1) div {n_segments}) + shift AS stop",
        )
        .filter("cut_length >= 0 AND start >= 0 AND stop <= whole_length")
        .select(
            "key",
            "row",
            *[
                F.when(is_split[c], remainder).otherwise(F.col(c)).alias(c)
                for c in fuzzy_cols
            ],
            F.xxhash64("block", "cut_length", "piece", segment).alias("block"),
            "seeks",
        )
    )


def _placements_array(placements: list[tuple[int, int, int]]) -> Column:
    template = "named_struct('piece', {}, 'longer_by', {}, 'shift', {})"
    return F.array(*[F.expr(template.format(*placement)) for placement in placements])
