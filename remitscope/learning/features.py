"""Train/holdout split and leave-one-out target encoding features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitscope.session import run_concurrently
from remitscope.sources.scratch import materialize

# IDs divisible by this value are held out from training for model evaluation.
HOLDOUT_MODULUS = 5


def add_holdout_flag(df: DataFrame, id_col: str) -> DataFrame:
    """Add the ``held_out`` flag. Held-out rows are excluded from training but still scored."""
    return df.withColumn("held_out", F.col(id_col) % HOLDOUT_MODULUS == 0)


def add_peer_sums(
    df: DataFrame,
    peer_groups: Mapping[str, Sequence[str]],
    target_cols: Sequence[str],
    attributes: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add ``<group>_rows`` and ``<group>_<target>``: the count and sums of a row's training peers.

    Each training row is excluded from its own aggregates to prevent target leakage. Null and unseen
    keys have no peers and get zeros. Per-key statistics stay in lookup tables, so models that use
    these features need only a few coefficients regardless of key cardinality.

    A group's ``attributes`` table is merged into its lookup so both are added in one join, because
    Spark cannot split a skewed key shared by two consecutive joins.
    """
    train_df = df.filter("NOT held_out")
    sum_exprs = {"rows": F.lit(1), **{name: F.col(name) for name in target_cols}}

    def build_lookup(group: str) -> DataFrame:
        join_keys = list(peer_groups[group])
        lookup_df = train_df.groupBy(join_keys).agg(
            *[F.sum(expr).alias(f"{group}_{name}") for name, expr in sum_exprs.items()]
        )
        if attributes and group in attributes:
            lookup_df = lookup_df.join(attributes[group], join_keys, "full")
        return materialize(lookup_df)

    lookups = run_concurrently(
        df.sparkSession, [partial(build_lookup, group) for group in peer_groups]
    )
    for join_keys, lookup_df in zip(peer_groups.values(), lookups):
        df = df.join(lookup_df, list(join_keys), "left")
    is_training = (~F.col("held_out")).cast("int")
    return df.withColumns(
        {
            f"{group}_{name}": F.zeroifnull(
                F.col(f"{group}_{name}") - expr * is_training
            )
            for group in peer_groups
            for name, expr in sum_exprs.items()
        }
    )


def peer_mean(
    group: str, target_col: str, prior: Column | float, prior_weight: float
) -> Column:
    """Return the peers' target mean, smoothed toward ``prior`` by ``prior_weight`` pseudo-rows."""
    target_sum = F.col(f"{group}_{target_col}")
    n_peers = F.col(f"{group}_rows")
    return (target_sum + prior * prior_weight) / (n_peers + prior_weight)
