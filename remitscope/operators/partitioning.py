"""Repartitioning for inputs that have too few partitions to use all cores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def repartition_small_input(
    df: DataFrame, keys: Sequence[str], splits_per_core: int = 1
) -> DataFrame:
    """Rebalance a scan by ``keys`` if it has fewer than ``splits_per_core`` partitions per core.

    The shuffle is worthwhile before expensive per-row work. A large input is never shuffled.
    """
    min_partitions = splits_per_core * df.sparkSession.sparkContext.defaultParallelism
    return (
        df.hint("rebalance", *keys)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
