"""Surrogate keys, and audits of the constraints that Parquet tables cannot enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from remitscope.operators.grouping import union_all
from remitscope.operators.running import hash_bucket, add_running_totals

# With 4,096 buckets, ten billion keys come to about 2.5 million per window partition.
_KEY_BAND_BITS = 12


class ConstraintError(Exception):
    """Raised when a table violates a key constraint and must not be published."""


def assign_surrogate_key(
    df: DataFrame, natural_key: Sequence[str], key_col: str, above: Column | int = 0
) -> DataFrame:
    """Assign consecutive keys from ``above + 1``, ordered by hash bucket and then natural key.

    The keys depend only on the set of natural keys, not on row order or partitioning, and each
    task handles a small fraction of the rows. ``df`` is read twice; materialize it if expensive.
    """
    bucket = hash_bucket(F.xxhash64(*natural_key), _KEY_BAND_BITS)
    numbered = add_running_totals(df, [], natural_key, bucket, {key_col: F.lit(1)})
    return numbered.select((F.col(key_col) + above).alias(key_col), *df.columns)


def max_surrogate_key(df: DataFrame, key_col: str) -> Column:
    """Return a scalar subquery for the highest key in use (at least 0). New keys must exceed it."""
    return df.agg(F.greatest(F.max(key_col), F.lit(0))).scalar()


def check_keys(
    df: DataFrame, unique: Sequence[str] = (), required: Sequence[str] = ()
) -> DataFrame:
    """Audit unique and not-null constraints in one scan: ``column_name, rule, violations``.

    A ``unique`` rule counts the non-null values that are duplicated, ignoring case for strings.
    A ``not_null`` rule counts the rows with a null. Rules that pass report 0.
    """
    rules = [(name, "unique") for name in unique] + [
        (name, "not_null") for name in required
    ]
    all_integral = all(
        isinstance(df.schema[name].dataType, IntegralType) for name in unique
    )
    common_type = "bigint" if all_integral else "string"
    check_exprs = [F.col(name) if all_integral else F.lower(name) for name in unique]
    check_exprs += [F.when(F.isnull(name), 0) for name in required]

    is_unique_rule = F.col("position") < len(unique)
    violations = F.when(is_unique_rule, (F.col("count") > 1).cast("bigint")).otherwise(
        F.col("count")
    )
    rule_results = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.zeroifnull(F.sum(F.when(F.col("position") == i, violations))).alias(
                "violations"
            ),
        )
        for i, (name, rule) in enumerate(rules)
    ]
    values = F.array(*[expr.cast(common_type) for expr in check_exprs])
    return (
        df.select(F.posexplode(values).alias("position", "value"))
        .filter(F.isnotnull("value"))
        .groupBy("position", "value")
        .count()
        .agg(F.array(*rule_results).alias("rules"))
        .select(F.inline("rules"))
    )


def check_foreign_keys(fact: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Audit foreign keys in one scan: ``foreign_key, orphans, missing_keys, null_keys``.

    ``parents`` maps each key column to the table where it is the primary key. Rows are counted per
    key value before the join, so only distinct values are looked up. Null keys are not orphans.
    """
    key_counts = (
        fact.select(F.posexplode(F.array(*parents)).alias("position", "key"))
        .groupBy("position", "key")
        .count()
    )
    parent_keys = union_all(
        parent.select(F.lit(position).alias("position"), F.col(name).alias("key"))
        for position, (name, parent) in enumerate(parents.items())
    )
    key_results = []
    for position, name in enumerate(parents):
        is_orphan = (F.col("position") == position) & F.isnotnull("key")
        is_null = (F.col("position") == position) & F.isnull("key")
        key_results.append(
            F.struct(
                F.lit(name).alias("foreign_key"),
                F.zeroifnull(F.sum(F.when(is_orphan, F.col("count")))).alias("orphans"),
                F.count_if(is_orphan).alias("missing_keys"),
                F.zeroifnull(F.sum(F.when(is_null, F.col("count")))).alias("null_keys"),
            )
        )
    unmatched = key_counts.join(parent_keys, ["position", "key"], "left_anti")
    return unmatched.agg(F.array(*key_results).alias("keys")).select(F.inline("keys"))


def require_no_violations(audit_df: DataFrame, table_name: str) -> None:
    """Raise :class:`ConstraintError` if an audit (one row per rule) reports any violations."""
    failed_rules = [row.asDict() for row in audit_df.filter("violations > 0").collect()]
    if failed_rules:
        raise ConstraintError(f"{table_name} breaks its constraints: {failed_rules}")
