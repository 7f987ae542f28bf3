"""Merge-on-read upserts and deletes, applied without rewriting the base table's files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField

# Orders the changes to a key. Within a step, an upsert (odd) overrides a delete (even).
PRECEDENCE_FIELD = StructField("_precedence", IntegerType())


def build_amendment(
    delete_keys: DataFrame, upsert_rows: DataFrame, step: int
) -> DataFrame:
    """Build a change set that deletes ``delete_keys`` and upserts ``upsert_rows``."""
    deletes = delete_keys.withColumn(PRECEDENCE_FIELD.name, F.lit(2 * step))
    upserts = upsert_rows.withColumn(PRECEDENCE_FIELD.name, F.lit(2 * step + 1))
    return upserts.unionByName(deletes, allowMissingColumns=True)


def apply_amendments(
    base: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    inherited_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply the latest change for each key to ``base``.

    Nulls in an upserted row's ``inherited_cols`` fall back to the base row's values. The base is
    not shuffled as long as the set of changed keys is small enough for Spark to broadcast.
    """
    key_cols, changed_keys = list(key_cols), changes.select(*key_cols)
    latest = changes.groupBy(key_cols).agg(
        F.max_by(F.struct("*"), PRECEDENCE_FIELD.name).alias("row")
    )
    upserts = latest.select("row.*").filter(F.col(PRECEDENCE_FIELD.name) % 2 == 1)
    if inherited_cols:
        replaced = base.join(changed_keys, key_cols, "left_semi")
        # Grouping proves the join key is unique, so Spark prunes the join unless a query needs it.
        base_values = replaced.groupBy(key_cols).agg(
            F.first(F.struct(*inherited_cols)).alias("_before")
        )
        coalesced_cols = {
            name: F.coalesce(name, f"_before.{name}") for name in inherited_cols
        }
        upserts = upserts.join(base_values, key_cols, "left").withColumns(
            coalesced_cols
        )
    unchanged = base.join(changed_keys, key_cols, "left_anti")
    return unchanged.select(*base.columns).union(upserts.select(*base.columns))
