"""Level-wise (Apriori-style) mining of frequent itemsets up to a maximum size.

MLlib's FP-growth has no size limit, so a few owners sharing forty items would make it enumerate a
trillion itemsets. Here a candidate is counted only if its two parent itemsets, which differ in
their last item, are both frequent.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.operators.grouping import union_all
from remitscope.operators.joins import join_exploded
from remitscope.sources.scratch import materialize, materialize_with_metrics


def frequent_itemsets(
    df: DataFrame,
    owner_col: str,
    item_col: str,
    min_owners: int,
    min_support: float,
    max_size: int,
) -> DataFrame:
    """Return frequent itemsets of up to ``max_size`` items as ``items, owners, support, lift``.

    An itemset needs at least ``min_owners`` owners and the fraction ``min_support`` of all owners.
    ``min_support`` also bounds the number of frequent items, and so the array collected per owner.
    """
    df = df.select(F.col(owner_col).alias("owner"), F.col(item_col).alias("item"))
    df = materialize(df.dropna().distinct())
    n_owners = df.select("owner").distinct().count()
    min_count = max(min_owners, math.ceil(n_owners * Decimal(str(min_support))))
    is_frequent = F.col("owners") >= min_count
    support = F.try_divide("owners", F.lit(n_owners))

    singletons = (
        df.groupBy("item").agg(F.count("*").alias("owners")).filter(is_frequent)
    )
    singletons = materialize(singletons.withColumn("item_support", support))
    # Collapse owners with the same frequent items into one weighted basket.
    baskets = materialize(
        df.join(singletons, "item", "left_semi")
        .groupBy("owner")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("owners"))
    )

    levels = [
        singletons.selectExpr(
            "array(item) AS items", "owners", "item_support AS by_chance"
        )
    ]
    prefixes = _extend_prefixes(baskets.selectExpr("*", "slice(rest, 1, 0) AS stem"))
    for _ in range(max_size - 1):
        frequent, metrics = materialize_with_metrics(
            prefixes.select("stem", F.explode("rest").alias("item"), "owners")
            .groupBy("stem", "item")
            .agg(F.sum("owners").alias("owners"))
            .filter(is_frequent)
            .join(levels[-1].selectExpr("items AS stem", "by_chance"), "stem")
            .join(singletons.drop("owners"), "item")
            .selectExpr(
                "stem", "item", "owners", "by_chance * item_support AS by_chance"
            ),
            sets=F.count("*"),
        )
        if not metrics["sets"]:
            break
        levels.append(
            frequent.selectExpr("stem || array(item) AS items", "owners", "by_chance")
        )
        extensions = frequent.groupBy("stem").agg(
            F.collect_list("item").alias("extensions")
        )
        pruned = join_exploded(prefixes, extensions, "stem", metrics["sets"])
        prefixes = _extend_prefixes(
            pruned.withColumn("rest", F.array_intersect("rest", "extensions"))
        )

    return union_all(levels).select(
        "items",
        "owners",
        support.alias("support"),
        (support / F.col("by_chance")).alias("lift"),
    )


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix (``stem``) by every item but the last of its sorted suffix (``rest``)."""
    return (
        prefixes.filter(F.size("rest") > 1)
        .selectExpr(
            "*", "posexplode(slice(rest, 1, size(rest) - 1)) AS (position, item)"
        )
        .selectExpr(
            "stem || array(item) AS stem",
            "slice(rest, position + 2, size(rest)) AS rest",
            "owners",
        )
    )
