"""Exact quantiles that never collect a whole group's values in one task.

Spark's ``percentile`` holds a group's distinct values in one buffer, and a window sorts the whole
group in one task. Here a first scan builds a histogram of each group over narrow value buckets (the
``band`` column). It identifies the few buckets that contain a requested quantile, and a second scan
ranks their distinct values. Buckets that are too large for one task are subdivided the same way.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitscope.functions.text import any_of
from remitscope.operators.running import log_bucket
from remitscope.sources.scratch import materialize, materialize_with_metrics

_SPLITS_PER_SKEWED_BUCKET = 4_096
_TOTAL_COLUMNS = ("rows_total", "weight_total")


def find_quantile_candidates(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Collection[Decimal],
    weight: str | None = None,
    bands_per_doubling: int = 8,
    max_band_values: int = 1_000_000,
) -> DataFrame:
    """Return the distinct values around each group's quantiles, as input to the aggregates below.

    ``weight_so_far`` is the inclusive cumulative weight; ``rows_total`` and ``weight_total`` are
    group totals. Rows have weight 1 unless ``weight`` names a column of positive integers. Rows
    with a null value or group key are skipped. ``bands_per_doubling`` and ``max_band_values``
    affect performance only, never the resulting quantiles.
    """
    rows = df.dropna(subset=[*keys, value]).select(
        *keys,
        F.lit(0).alias("start"),
        value,
        (F.col(weight) if weight else F.lit(1)).alias("weight"),
        log_bucket(F.col(value), bands_per_doubling).alias("band"),
    )
    range_keys = [
        *keys,
        "start",
    ]  # Identify the range being bucketed; initially a whole group.
    while True:
        buckets, metrics = materialize_with_metrics(
            _find_quantile_buckets(rows, range_keys, value, fractions),
            most_values=F.max(F.when(F.col("low") < F.col("high"), F.col("size"))),
        )
        bucket_keys = [*keys, "start", *_TOTAL_COLUMNS]
        rows = (
            rows.join(buckets, [*range_keys, "band"])
            .withColumn("start", F.col("weight_before"))
            .groupBy(*bucket_keys, "low", "high", value)
            .agg(F.sum("weight").alias("weight"))
        )
        if (metrics["most_values"] or 0) <= max_band_values:
            cum_weight = F.col("start") + F.sum("weight").over(
                Window.partitionBy(bucket_keys).orderBy(value)
            )
            return rows.select(
                *keys, value, cum_weight.alias("weight_so_far"), *_TOTAL_COLUMNS
            )
        normalized = F.zeroifnull(
            F.try_divide(F.col(value) - F.col("low"), F.expr("high - low"))
        )
        rows = materialize(
            rows.withColumn("band", F.floor(normalized * _SPLITS_PER_SKEWED_BUCKET))
        )
        rows = rows.drop("low", "high")
        range_keys = bucket_keys


def interpolated_quantile(value: str, fraction: Decimal) -> Column:
    """Aggregate unweighted candidates to the value at position ``fraction * (n - 1)``.

    Positions are zero-based, and a position between two values is interpolated linearly.
    """
    numerator, scale = (
        fraction.as_integer_ratio()
    )  # Positions times ``scale`` are integers.
    target_pos = (F.col("rows_total") - 1) * numerator
    next_pos = F.col("weight_so_far") * scale
    lower = F.min(F.when(next_pos > target_pos, F.col(value)))
    upper = F.min(F.when(next_pos - scale >= target_pos, F.col(value)))
    return lower + (upper - lower) * ((F.max("rows_total") - 1) * F.lit(fraction) % 1)


def weighted_quantile(
    value: str, fraction: Decimal, among: Column | None = None
) -> Column:
    """Select the smallest candidate whose cumulative weight reaches ``fraction`` of the total.

    ``among`` filters the candidates, for when several groups are aggregated together.
    """
    numerator, denominator = fraction.as_integer_ratio()
    meets_target = (
        F.col("weight_so_far") * denominator >= F.col("weight_total") * numerator
    )
    return F.min(
        F.when(meets_target if among is None else among & meets_target, F.col(value))
    )


def _find_quantile_buckets(
    df: DataFrame, range_keys: list[str], value: str, fractions: Collection[Decimal]
) -> DataFrame:
    """Return the buckets within two ranks of a quantile, with the cumulative weight before each."""
    window = Window.partitionBy(
        range_keys
    )  # Each partition has a bounded number of buckets.
    buckets = df.groupBy(*range_keys, "band").agg(
        F.count("*").alias("size"),
        F.sum("weight").alias("band_weight"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    if "weight_total" not in range_keys:
        totals = [F.sum("size").over(window), F.sum("band_weight").over(window)]
        buckets = buckets.withColumns(dict(zip(_TOTAL_COLUMNS, totals)))
    cum_weight = F.col("start") + F.sum("band_weight").over(window.orderBy("band"))
    offset = F.col("weight_before")
    ranks = [F.col("weight_total") * float(fraction) for fraction in fractions]
    return buckets.withColumn(
        "weight_before", cum_weight - F.col("band_weight")
    ).filter(
        any_of(
            rank.between(offset - 2, offset + F.col("band_weight") + 2)
            for rank in ranks
        )
    )
