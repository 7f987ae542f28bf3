"""Least-squares fit of ``value = item level + owner effect``, with a ridge penalty on the effects.

Given the levels, each effect is a mean shrunk toward zero, so only the levels need to be solved
for. The solver uses the preconditioned conjugate gradient method, storing its vectors as columns of
a DataFrame with one row per item. Each iteration collects only a few aggregates to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitscope.sources.scratch import LoopState, materialize, collect_metrics

# Level updates below this are floating-point noise, so further iterations cannot improve the fit.
_ROUNDOFF_TOLERANCE = 1e-13
_STATE_COLUMNS = ("item", "n_item", "level", "residual", "direction")


def fit_owner_effects(
    df: DataFrame,
    owner_col: str,
    item_col: str,
    value_col: str,
    tolerance: float = 0.005,
) -> DataFrame:
    """Fit the owner effects that minimise the sum of squared residuals and squared effects.

    Returns the owner column and ``n_rows, effect``, with each effect within ``tolerance`` of the
    exact solution. All three input columns must be non-null. Rows are pre-aggregated by owner and
    item, so a task processes at most one row per item for each owner.
    """
    pair_totals = materialize(
        df.groupBy(F.col(owner_col).alias("owner"), F.col(item_col).alias("item")).agg(
            F.count("*").alias("n"), F.sum(value_col).alias("total")
        )
    )
    # Every iteration aggregates by owner, so partition and sort once to avoid repeated shuffles.
    by_owner = pair_totals.repartition("owner").sortWithinPartitions("owner")
    by_owner.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        levels = _solve_levels(by_owner, tolerance)
    finally:
        by_owner.unpersist()
    return (
        pair_totals.join(levels, "item")
        .groupBy(F.col("owner").alias(owner_col))
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(total - n * level) / (sum(n) + 1) AS effect"),
        )
    )


def _solve_levels(pair_totals: DataFrame, tolerance: float) -> DataFrame:
    state = _initialize_state(pair_totals)
    loop_state = LoopState()
    while True:
        state = loop_state.replace(_add_normal_matrix_product(pair_totals, state))
        metrics = collect_metrics(
            state,
            imbalance=F.max("imbalance"),
            correction=F.expr("max(abs(residual) / n_item)"),
            along_direction=F.expr("sum(direction * curvature)"),
            residual_norm=F.expr("sum(residual * residual / n_item)"),
            mixed=F.expr("sum(residual * curvature / n_item)"),
            curvature_norm=F.expr("sum(curvature * curvature / n_item)"),
        )
        if (metrics["imbalance"] or 0) <= tolerance or metrics[
            "correction"
        ] <= _ROUNDOFF_TOLERANCE:
            return state.select("item", "level")
        step_size = metrics["residual_norm"] / metrics["along_direction"]
        norm_reduction = step_size * (
            2 * metrics["mixed"] - step_size * metrics["curvature_norm"]
        )
        beta = max(1 - norm_reduction / metrics["residual_norm"], 0.0)
        residual = F.col("residual") - F.col("curvature") * step_size
        state = state.select(
            "item",
            "n_item",
            (F.col("level") + F.col("direction") * step_size).alias("level"),
            residual.alias("residual"),
            (residual / F.col("n_item") + F.col("direction") * beta).alias("direction"),
        )


def _initialize_state(pair_totals: DataFrame) -> DataFrame:
    """Set each level to its item mean and compute the residual from the implied owner effects."""
    item_means = materialize(
        pair_totals.groupBy("item").agg(F.expr("sum(total) / sum(n) AS level"))
    )
    owner_window = Window.partitionBy("owner")
    effect = F.sum(F.expr("total - n * level")).over(owner_window) / (
        F.sum("n").over(owner_window) + 1
    )
    return materialize(
        pair_totals.join(item_means, "item")
        .withColumn("effect", effect)
        .groupBy("item", "level")
        .agg(F.expr("sum(n) AS n_item"), F.expr("-sum(n * effect) AS residual"))
        .selectExpr("*", "residual / n_item AS direction")
    )


def _add_normal_matrix_product(pair_totals: DataFrame, state: DataFrame) -> DataFrame:
    """Add ``curvature`` (the levels' normal matrix times ``direction``) and ``imbalance``.

    ``imbalance`` is the largest absolute normal-equation residual among the item's owners. Its
    maximum bounds the error of every effect, because the inverse of the owner matrix has
    non-negative rows that sum to one.
    """
    owner_window = Window.partitionBy("owner")
    return (
        pair_totals.join(state, "item")
        .select(
            "*",
            (
                F.sum(F.expr("n * direction")).over(owner_window)
                / (F.sum("n").over(owner_window) + 1)
            ).alias("absorbed"),
            F.sum(F.expr("n * residual / n_item"))
            .over(owner_window)
            .alias("imbalance"),
        )
        .groupBy(*_STATE_COLUMNS)
        .agg(
            F.expr("sum(n * (direction - absorbed)) AS curvature"),
            F.expr("max(abs(imbalance)) AS imbalance"),
        )
    )
