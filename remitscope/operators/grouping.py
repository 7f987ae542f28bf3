"""Grouping helpers. Each aggregates on the map side first, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def concat_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row, without a join."""
    combined = union_all(dfs)
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])


def row_counts(
    dfs: Mapping[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return each DataFrame's name in ``label_col`` and its row count in ``count_col``."""
    return union_all(
        df.agg(F.lit(name).alias(label_col), F.count("*").alias(count_col))
        for name, df in dfs.items()
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame in which rows with equal keys are identical.

    Spark has no map-side deduplication for streams and would shuffle every duplicate to the task
    that holds its key, so streaming input is first deduplicated within each Arrow batch.
    """

    def dedupe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return (df.mapInArrow(dedupe, df.schema) if df.isStreaming else df).dropDuplicates(
        list(keys)
    )


def sum_by(df: DataFrame, keys: Sequence[str], measures: Iterable[str]) -> DataFrame:
    """Sum columns per key, keeping their names."""
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


def sum_ignoring_case(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum columns by case-insensitive keys, keeping the spelling of each key that sorts first.

    ``min`` on strings forces a sort aggregate, so exact spellings are hash-aggregated first.
    """
    return (
        sum_by(df, keys, measures)
        .groupBy(*[F.lower(name) for name in keys])
        .agg(
            *[F.min(name).alias(name) for name in keys],
            *[F.sum(name).alias(name) for name in measures],
        )
        .select(*keys, *measures)
    )


def count_ignoring_case(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Count rows by a case-insensitive key, keeping the spelling that sorts first."""
    return sum_ignoring_case(
        df.select(key, F.lit(1).alias(count_col)), [key], [count_col]
    )


def most_frequent_record(
    df: DataFrame,
    key: str,
    attributes: Sequence[str],
    sums: Sequence[str] = (),
    least: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the most frequent combination of ``attributes`` for each key.

    Ties are broken in ascending order, nulls first. ``versions`` counts the distinct combinations.
    Columns in ``sums`` and ``least`` are aggregated with ``sum`` and ``min`` respectively over all
    the key's rows. ``weight`` names an optional column of frequency weights.
    """
    extra_aggs = [F.sum(name).alias(name) for name in sums]
    extra_aggs += [F.min(name).alias(name) for name in least]
    frequency = F.sum(weight) if weight else F.count("*")
    return (
        df.groupBy(key, *attributes)
        .agg((-frequency).alias("rarity"), *extra_aggs)
        .groupBy(key)
        .agg(
            F.min(F.struct("rarity", *attributes)).alias("winner"),
            F.count("*").alias("versions"),
            *extra_aggs,
        )
        .select(
            key, *[f"winner.{name}" for name in attributes], "versions", *sums, *least
        )
    )
