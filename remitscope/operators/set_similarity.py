"""Exact set-similarity self-join using Jaccard similarity.

Uses prefix filtering with multi-item signatures. Each set's items are sorted by ascending global
frequency. Similar sets differ in only a few items, so their first ``k`` shared items fall within a
short prefix of both. The join key is therefore a combination of ``k`` of a set's rarest items,
never a single frequent item, and there are no false negatives.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitscope.operators.joins import tiled_join
from remitscope.sources.scratch import materialize

# Signature length is 1, plus 1 for each of these limits that the smaller set does not exceed.
# Large sets use shorter signatures because they have too many four-item combinations.
_SIGNATURE_SIZE_LIMITS = (24, 60, 400)


def find_similar_sets(
    df: DataFrame, owner_col: str, item_col: str, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all owner pairs whose item sets have a Jaccard similarity of at least ``threshold``.

    Returns ``owner_a < owner_b, shared, similarity``. Each owner's distinct items are collected
    into one array, so item cardinality should be bounded. Intended for high thresholds: the number
    of signatures grows quickly below about 0.6.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = F.lit(Decimal(str(threshold)))
    owner_sets = materialize(_collect_item_sets(df, owner_col, item_col, min_size))
    # Deduplicate so that identical sets are compared only once.
    sets = materialize(owner_sets.select("set_id", "items").distinct())

    candidates = (
        tiled_join(
            _build_index_signatures(sets, min_similarity),
            _build_probe_signatures(sets, min_similarity),
            ["signature"],
        )
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(F.col("size_a") >= F.col("size_b") * min_similarity)
        .select("set_a", "set_b")
        .distinct()
    )
    similar_pairs = (
        candidates.join(sets.toDF("set_a", "items_a"), "set_a")
        .join(sets.toDF("set_b", "items_b"), "set_b")
        .withColumn("shared", F.size(F.array_intersect("items_a", "items_b")))
        .selectExpr(
            "set_a",
            "set_b",
            "shared",
            "size(items_a) + size(items_b) - shared AS either",
        )
        .filter(F.col("shared") >= F.col("either") * min_similarity)
    )
    self_pairs = sets.selectExpr("set_id", "set_id", "size(items)", "size(items)")
    return _expand_to_owner_pairs(
        materialize(similar_pairs.union(self_pairs)), owner_sets
    )


def _collect_item_sets(
    df: DataFrame, owner_col: str, item_col: str, min_size: int
) -> DataFrame:
    """Return ``owner, items, set_id``, with items sorted rarest first. Equal sets share an id."""
    df = df.select(
        F.col(owner_col).alias("owner"), F.col(item_col).alias("item")
    ).dropna()
    frequencies = materialize(df.groupBy("item").count())
    return (
        df.distinct()
        .join(frequencies, "item")
        .groupBy("owner")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "item")))["item"].alias(
                "items"
            )
        )
        .filter(F.size("items") >= min_size)
        .withColumn("set_id", F.unhex(F.sha2(F.to_json("items"), 256)))
    )


def _build_index_signatures(sets: DataFrame, min_similarity: Column) -> DataFrame:
    """Build the index-side signatures, which are probed by sets of equal or larger size."""
    size = F.size("items")
    min_overlap = F.ceil(size * 2 * min_similarity / (1 + min_similarity))
    signature_params = {
        "length": _signature_length(size, min_similarity),
        "spare": size - min_overlap,
    }
    return _generate_signatures(sets.withColumns(signature_params)).toDF(
        "signature", "set_a", "size_a"
    )


def _build_probe_signatures(sets: DataFrame, min_similarity: Column) -> DataFrame:
    """Build the probe-side signatures, which look up sets of equal or smaller size."""
    size = F.size("items")
    min_match_size = F.ceil(size * min_similarity).cast("int")
    lengths = F.transform(
        F.sequence(min_match_size, size),
        lambda match_size: _signature_length(match_size, min_similarity),
    )
    exploded = sets.withColumn("length", F.explode(F.array_distinct(lengths)))
    return _generate_signatures(
        exploded.withColumn("spare", size - min_match_size)
    ).toDF("signature", "set_b", "size_b")


def _signature_length(smaller_size: Column, min_similarity: Column) -> Column:
    target_length = 1 + sum(
        (smaller_size <= limit).cast("int") for limit in _SIGNATURE_SIZE_LIMITS
    )
    return F.least(target_length, F.ceil(smaller_size * min_similarity).cast("int"))


def _generate_signatures(sets: DataFrame) -> DataFrame:
    """Hash every combination of ``length`` prefix items that skips at most ``spare`` items."""
    signatures = sets.withColumns({"signature": F.lit(0), "taken": F.lit(0)})
    for step in range(1, len(_SIGNATURE_SIZE_LIMITS) + 2):
        next_positions = F.expr(
            f"CASE WHEN length < {step} THEN array(taken) "
            f"ELSE sequence(taken + 1, {step} + least(int(spare), size(items) - length)) END"
        )
        signatures = signatures.withColumn("taken", F.explode(next_positions))
        signatures = signatures.withColumn(
            "signature", F.expr("xxhash64(signature, element_at(items, taken))")
        )
    return signatures.select("signature", "set_id", F.size("items"))


def _expand_to_owner_pairs(set_pairs: DataFrame, owner_sets: DataFrame) -> DataFrame:
    """Expand set pairs to owner pairs. A self-pair yields all pairs of that set's owners."""
    owners = owner_sets.select("owner", "set_id")
    pairs_with_owner = set_pairs.join(owners.toDF("one", "set_a"), "set_a")
    return (
        tiled_join(owners.toDF("other", "set_b"), pairs_with_owner, ["set_b"])
        .filter("set_a != set_b OR one < other")
        .selectExpr(
            "least(one, other) AS owner_a",
            "greatest(one, other) AS owner_b",
            "bigint(shared) AS shared",
            "shared / either AS similarity",
        )
    )
