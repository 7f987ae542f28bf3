"""Skew-resistant joins that keep work distributed when a join key is hot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A hash table of a million key-value pairs takes a few tens of megabytes.
_MAX_BROADCAST_VALUES = 1_000_000


def join_to_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate that was grouped by the join keys.

    In a direct join, the final aggregation would run in the join's stage, where adaptive query
    execution (AQE) can neither detect that it is small nor split a skewed key of ``df``. The
    rebalance hint adds a stage boundary, which restores both optimizations.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)


def join_exploded(
    exploded: DataFrame, lookup: DataFrame, key: str, n_values: int
) -> DataFrame:
    """Join an exploded DataFrame to a lookup with a measured size of ``n_values`` values.

    Spark estimates an explode's output to be no larger than its input, and may broadcast it.
    This broadcasts the lookup if it is small, and otherwise forces a sort-merge join.
    """
    is_small = n_values <= _MAX_BROADCAST_VALUES
    return exploded.join(lookup.hint("broadcast" if is_small else "merge"), key)


def many_to_many_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], n_values: int
) -> DataFrame:
    """Join to a lookup with duplicate keys, broadcasting it if its size ``n_values`` allows."""
    if n_values <= _MAX_BROADCAST_VALUES:
        return df.join(F.broadcast(lookup), list(keys))
    return tiled_join(df, lookup, keys)


def possibly_in(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``wanted``, plus false positives, without shuffling ``df``.

    Use it before a join to avoid shuffling wide rows that have no match. The Bloom filter has at
    most a million 64-bit words, so the false positive rate rises beyond about ten million keys.
    """
    return _probe_bloom_filter(df, wanted, keys).filter("_passes").drop("_passes")


def surely_not_in(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the complement of :func:`possibly_in`. Rows with equal keys get the same result."""
    return (
        _probe_bloom_filter(df, wanted, keys)
        .filter("_passes IS NOT TRUE")
        .drop("_passes")
    )


def _probe_bloom_filter(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(_MAX_BROADCAST_VALUES))
    one = F.lit(1).cast("bigint")
    bits = [
        F.call_function("shiftleft", one, F.hash(key_hash, F.lit(seed)))
        for seed in range(3)
    ]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_contain = F.col("_bits").bitwiseAND(mask) == mask
    return probed.withColumn("_passes", might_contain).drop("_word", "_bits")


def filter_new_keys(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``history``. Batch keys must be unique.

    An anti join cannot broadcast its left side, and would shuffle the whole history for every
    batch. Semi-joining the history to the batch first needs only a scan if the batch is small.
    """
    existing_keys = history.select(*keys).join(batch, list(keys), "left_semi")
    return batch.join(existing_keys, list(keys), "left_anti")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 500
) -> DataFrame:
    """Run a salted inner join, for keys that are skewed on both sides.

    AQE detects skew from input sizes and misses a key whose output is large. Here the left rows of
    such a key are salted into tiles of about ``tile_rows`` rows, and its right rows are replicated
    to every tile. The result is the same as a plain join.
    """
    tiles_needed = F.ceil(F.count("*") / tile_rows).alias("_tiles")
    hot_keys = left.groupBy(*keys).agg(tiles_needed).filter("_tiles > 1")
    n_tiles = F.coalesce("_tiles", F.lit(1))
    salted = join_to_aggregate(left, hot_keys, keys, "left").withColumn(
        "_tile", F.pmod(F.xxhash64(*left.columns), n_tiles)
    )
    replicated = join_to_aggregate(right, hot_keys, keys, "left").withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    # An explicit partition count stops AQE from coalescing small inputs that have a large output.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted, replicated = (
        df.drop("_tiles").repartition(n_partitions, *keys, "_tile")
        for df in (salted, replicated)
    )
    return salted.join(replicated, [*keys, "_tile"]).drop("_tile")
