"""Table profiling: shape, null counts, duplicates, column widths and exact summary statistics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from remitscope.operators.quantiles import (
    interpolated_quantile,
    find_quantile_candidates,
)
from remitscope.sources.scratch import materialize

QUARTILES = {"p25": Decimal("0.25"), "p50": Decimal("0.5"), "p75": Decimal("0.75")}


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, sorted by ``order_by``."""
    return df.orderBy(order_by).limit(n)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, compared exactly and including null."""
    return df.select(column).distinct()


def count_conditions(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str, count_col: str
) -> DataFrame:
    """Count the rows matching each named condition in one scan, returning one row per condition."""
    counts = df.agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return counts.unpivot([], list(conditions), label_col, count_col)


def summarize_columns(df: DataFrame) -> DataFrame:
    """Compute profile and numeric statistics in one scan, returning one row per column.

    Spark does not prune the unused aggregates, so use this only when both sets are needed.
    """
    stats = {
        name: _numeric_aggregates(F.col(name).cast("double"))
        for name in _numeric_columns(df)
    }
    null_stats = _numeric_aggregates(F.lit(None).cast("double"))
    columns = [
        F.struct(*_profile_aggregates(df, name), *stats.get(name, null_stats))
        for name in df.columns
    ]
    return _aggregate_to_rows(df, columns)


def profile_table(df: DataFrame, summaries: DataFrame | None = None) -> DataFrame:
    """Return one row per column with its position, type, null counts and whether it is all null.

    Pass the output of :func:`summarize_columns` as ``summaries`` to avoid scanning the table.
    """
    if summaries is None:
        summaries = _aggregate_to_rows(
            df, [F.struct(*_profile_aggregates(df, name)) for name in df.columns]
        )
    return summaries.select(
        "column_name", "ordinal", "dtype", "n_rows", "non_null"
    ).selectExpr("*", "n_rows - non_null AS n_nulls", "non_null = 0 AS droppable")


def null_counts(df: DataFrame) -> DataFrame:
    """Return the number of nulls in each column."""
    return profile_table(df).selectExpr("column_name", "n_nulls AS nulls")


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop all-null columns. Triggers a table scan; an empty table keeps all its columns."""
    empty = (
        profile_table(df).filter("droppable AND n_rows > 0").collect()
    )  # One row per column.
    return df.drop(*[row.column_name for row in empty])


def max_byte_length(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Return a single row with the maximum length of a string column in UTF-8 bytes."""
    return df.agg(F.max(F.octet_length(column)).alias(alias))


def audit_column_widths(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Return each string column's maximum length and how many values exceed its declared width."""
    columns = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"{width} AS declared_width"),
            F.expr(f"max(length(`{name}`)) AS longest_chars"),
            F.expr(f"max(octet_length(`{name}`)) AS longest_bytes"),
            F.expr(f"count_if(length(`{name}`) > {width}) AS too_long"),
        )
        for name, width in widths.items()
    ]
    return _aggregate_to_rows(df, columns)


def duplicate_key_count(
    df: DataFrame, keys: Sequence[str], alias: str = "duplicates"
) -> DataFrame:
    """Return a single row counting duplicates beyond each key's first row. Nulls compare equal."""
    return (
        df.groupBy(*keys)
        .count()
        .agg(F.zeroifnull(F.sum(F.col("count") - 1)).alias(alias))
    )


def duplicate_row_count(
    df: DataFrame, ignore: Iterable[str] = (), alias: str = "duplicates"
) -> DataFrame:
    """Return a single row counting duplicates of earlier rows on all columns except ``ignore``."""
    compare_cols = df.drop(*ignore).columns
    return duplicate_key_count(
        find_duplicate_candidates(df, compare_cols), compare_cols, alias
    )


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key hash is not unique, a superset of the true duplicates.

    When duplicates are rare, this shuffles eight bytes per row and leaves few to compare in full.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().filter("count > 1").drop("count")
    )
    return hashed.join(duplicate_hashes, "_hash", "left_semi").select(*df.columns)


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Return one row per numeric column: ``n, mean, std, min_value, p25, p50, p75, max_value``.

    The quartiles are exact and interpolated, but only about 1% of the values are shuffled.
    Pass the output of :func:`summarize_columns` as ``summaries`` to skip one of the three scans.
    """
    columns = _numeric_columns(df) if columns is None else list(columns)
    numeric_df = df.select(*[F.col(name).cast("double") for name in columns])
    position = F.array_position(F.lit(columns), F.col("column_name")) - 1
    stats = (
        (summarize_columns(numeric_df) if summaries is None else summaries)
        .withColumns({"position": position, "n": F.col("non_null")})
        .filter("position >= 0")
    )
    values = numeric_df.select(
        F.posexplode(F.array(*columns)).alias("position", "value")
    )
    candidates = find_quantile_candidates(
        values, ["position"], "value", QUARTILES.values(), bands_per_doubling=128
    )
    quartiles = candidates.groupBy("position").agg(
        *[
            interpolated_quantile("value", q).alias(name)
            for name, q in QUARTILES.items()
        ]
    )
    described = stats.join(
        F.broadcast(quartiles), "position", "left"
    )  # One row per column.
    return described.select(
        "column_name", "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def _numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _profile_aggregates(df: DataFrame, name: str) -> list[Column]:
    return [
        F.lit(name).alias("column_name"),
        F.lit(df.columns.index(name) + 1).alias("ordinal"),
        F.lit(df.schema[name].dataType.simpleString()).alias("dtype"),
        F.count("*").alias("n_rows"),
        F.count(name).alias("non_null"),
    ]


def _numeric_aggregates(column: Column) -> list[Column]:
    return [
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("std"),
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
    ]


def _aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Compute struct aggregates in one scan and turn each into a row."""
    return df.agg(F.array(*aggregates).alias("rows")).select(F.inline("rows"))
