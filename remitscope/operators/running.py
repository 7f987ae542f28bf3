"""Running totals and ranks over groups of any size.

A window sorts each group in one task. Here every group is first split into *buckets*, contiguous
ranges of its sort order. Windows run within a bucket, and a second window over the few bucket
totals supplies each bucket's offset. Buckets are computed from the values alone, so task retries
are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def log_bucket(value: Column, per_doubling: int = 32) -> Column:
    """Return a log-scale bucket for values that span orders of magnitude, such as dollar amounts.

    By default a bucket is about 2% wide, and about 8,000 buckets cover every 38-digit decimal.
    """
    number = value.cast("double")
    return F.floor(F.signum(number) * F.log2(F.abs(number) + 1) * per_doubling)


def hash_bucket(hash_value: Column, bits: int) -> Column:
    """Map a 64-bit hash to one of ``2 ** bits`` uniform buckets, preserving hash order."""
    return F.shiftright(hash_value, 64 - bits)


def compute_bucket_offsets(
    df: DataFrame, keys: Sequence[str], bucket_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group and bucket, with the offset and group total of each measure.

    ``<name>_before`` sums the group's preceding buckets and ``<name>_total`` the whole group.
    """
    window = Window.partitionBy(*keys).orderBy(bucket_col)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        df.groupBy(*keys, bucket_col)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            *keys,
            bucket_col,
            *[
                F.zeroifnull(F.sum(c).over(preceding)).alias(f"{c}_before")
                for c in measures
            ],
            *[F.sum(c).over(window).alias(f"{c}_total") for c in measures],
        )
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each non-null measure's running sum as ``<name>`` and its group sum as ``<name>_total``.

    ``bucket`` must have bounded cardinality and be non-decreasing in ``order``. Rows that tie in
    ``order`` are accumulated one at a time; pre-aggregate them if they should share a total.
    """
    # A struct key is null-safe, and lets the window and the join share a shuffle.
    partition_key = F.struct(*keys, "_band") if keys else F.col("_band")
    bucketed = df.withColumn("_band", bucket)
    offsets = compute_bucket_offsets(bucketed, keys, "_band", measures)
    offsets = offsets.withColumn("_cell", partition_key).drop(*keys, "_band")
    if not keys:
        offsets = F.broadcast(offsets)  # One row per bucket.

    window = (
        Window.partitionBy("_cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumn("_cell", partition_key)
        .withColumns(
            {name: F.sum(measure).over(window) for name, measure in measures.items()}
        )
        .join(offsets, "_cell")
        .withColumns({name: F.col(name) + F.col(f"{name}_before") for name in measures})
        .drop("_cell", "_band", *[f"{name}_before" for name in measures])
    )


def add_rank_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Rank rows within each group by the non-null ``value_col``. Tied rows share a rank.

    Adds ``rank``, then ``rows_so_far`` and ``value_so_far`` (cumulative count and sum, including
    ties), and their group totals ``rows_so_far_total`` and ``value_so_far_total``. Only distinct
    values are sorted, so even a value that most rows share does not skew the sort. ``df`` is read
    twice; materialize it if expensive.
    """
    join_key = F.struct(*keys, value_col) if keys else F.col(value_col)
    sort_key = -F.col(value_col) if descending else F.col(value_col)
    tie_count = F.col("_ties")
    ranks = add_running_totals(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_ties")),
        keys,
        [sort_key],
        log_bucket(sort_key, per_doubling=128),
        {"rows_so_far": tie_count, "value_so_far": tie_count * F.col(value_col)},
    )
    ranks = ranks.withColumns(
        {"rank": F.col("rows_so_far") - tie_count + 1, "_place": join_key}
    )
    ranks = ranks.drop(*keys, value_col, "_ties")
    return df.withColumn("_place", join_key).join(ranks, "_place").drop("_place")
