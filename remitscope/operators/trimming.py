"""Iterative outlier trimming (sigma clipping) on a log scale, run to convergence.

A group can need hundreds of iterations, too many to run one Spark pass for each. Instead, a pass
aggregates each group into narrow histogram bins (cells) and iterates on those aggregates until a
cutoff splits a bin. Only groups with a split bin need another pass. The result is exact in both
cases, and the number of bins per group is bounded regardless of row count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.operators.grouping import union_all
from remitscope.sources.scratch import LoopState, materialize_with_metrics

# Prevents floating-point error from dropping a value that lies exactly on a cutoff.
_CUTOFF_TOLERANCE = 1e-13
_RESULT_SCHEMA = (
    "n_rows bigint, n_kept bigint, rounds int, log_mean double, "
    "lowest double, highest double, settled boolean"
)


def trim_log_outliers(
    df: DataFrame,
    key_col: str,
    value_col: str,
    n_stddevs: float = 3.0,
    cells_per_unit: int = 2_048,
) -> DataFrame:
    """Iteratively drop values more than ``n_stddevs`` from their key's mean on a log scale.

    Keys must be non-null and values positive. Returns the key column and ``n_rows, n_kept, rounds,
    geometric_mean, lowest, highest``, where ``rounds`` counts the iterations that removed rows.
    At the default resolution, amounts from one cent to ten billion span 57,000 bins.
    """
    values = df.select(
        key_col,
        F.col(value_col).cast("double").alias("value"),
        F.lit(1).alias("weight"),
    )
    pass_results, loop_state = [], LoopState()
    while True:
        pass_result, metrics = materialize_with_metrics(
            _run_trim_pass(values, key_col, n_stddevs, cells_per_unit),
            open=F.count_if(~F.col("settled")),
        )
        pass_results.append(pass_result)
        if not metrics["open"]:
            break
        values = loop_state.replace(
            values.join(pass_result.where("NOT settled"), key_col)
            .where("value BETWEEN lowest AND highest")
            .groupBy(key_col, "value")
            .agg(F.sum("weight").alias("weight"))
        )

    value_type = df.schema[value_col].dataType
    return (
        union_all(pass_results)
        .groupBy(key_col)
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.min("n_kept").alias("n_kept"),
            F.sum("rounds").cast("int").alias("rounds"),
            F.exp(F.max_by("log_mean", "settled")).alias("geometric_mean"),
            F.max("lowest").cast(value_type).alias("lowest"),
            F.min("highest").cast(value_type).alias("highest"),
        )
    )


def _run_trim_pass(
    values: DataFrame, key_col: str, n_stddevs: float, cells_per_unit: int
) -> DataFrame:
    """Return one row per key. If not ``settled``, ``lowest`` and ``highest`` are pending cutoffs."""

    def trim_group(flat_bins: np.ndarray) -> tuple:
        bins = flat_bins.reshape(-1, 5)
        n_rows, rounds = int(bins[:, 0].sum()), 0
        while True:
            bin_count, bin_mean, sum_sq_dev, bin_min, bin_max = bins.T
            n_kept = int(bin_count.sum())
            log_mean = np.average(bin_mean, weights=bin_count)
            log_stddev = np.sqrt(
                (sum_sq_dev + bin_count * (bin_mean - log_mean) ** 2).sum()
                / max(n_kept - 1, 1)
            )
            max_deviation = n_stddevs * log_stddev + _CUTOFF_TOLERANCE
            lower = max(np.exp(log_mean - max_deviation), bin_min.min())
            upper = min(np.exp(log_mean + max_deviation), bin_max.max())
            in_bounds = (bin_min >= lower) & (bin_max <= upper)
            if in_bounds.all():
                return n_rows, n_kept, rounds, log_mean, lower, upper, True
            rounds += 1
            if np.any(~in_bounds & (bin_max >= lower) & (bin_min <= upper)):
                return n_rows, n_kept, rounds, log_mean, lower, upper, False
            bins = bins[in_bounds]

    @F.pandas_udf(_RESULT_SCHEMA)
    def trim_groups_udf(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([trim_group(bins) for bins in groups])

    # Square the offset from the bin edge, not the log value, to avoid catastrophic cancellation.
    bins = (
        values.selectExpr(
            "*", f"floor(ln(value) * {cells_per_unit}) / {cells_per_unit} AS edge"
        )
        .selectExpr("*", "ln(value) - edge AS offset")
        .groupBy(key_col, "edge")
        .agg(
            F.expr("sum(weight) AS n"),
            F.expr("sum(weight * offset) AS offsets"),
            F.expr("sum(weight * offset * offset) AS squares"),
            F.expr("min(value) AS least"),
            F.expr("max(value) AS greatest"),
        )
    )
    bin_mean = F.expr("edge + offsets / n")
    sum_sq_dev = F.expr("greatest(squares - offsets * offsets / n, 0)")
    bin_stats = F.array("n", bin_mean, sum_sq_dev, "least", "greatest")
    histograms = bins.groupBy(key_col).agg(
        F.flatten(F.collect_list(bin_stats)).alias("cells")
    )
    return histograms.select(key_col, trim_groups_udf("cells").alias("outcome")).select(
        key_col, "outcome.*"
    )
