"""Random samples of exact size that don't depend on row order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitscope.operators.running import compute_bucket_offsets, hash_bucket
from remitscope.sources.scratch import materialize

_HASH_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, interval: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(stratum_size / interval)`` rows from each stratum.

    Selects the rows with the lowest seeded hash of their unique ``key``. Row counts per hash bucket
    identify the buckets that contain them, so only about the sample itself is sorted, bucket by
    bucket. Adds ``stratum_size``, ``sample_size`` and the sampling ``weight``.
    """
    hashed = df.withColumns(
        {"stratum": F.struct(*strata), "ticket": F.xxhash64(F.lit(seed), key)}
    ).withColumn("band", hash_bucket(F.col("ticket"), _HASH_BUCKET_BITS))
    selected_buckets = materialize(
        compute_bucket_offsets(hashed, strata, "band", {"rows": F.lit(1)})
        .select(
            F.struct(*strata).alias("stratum"),
            "band",
            "rows_before",
            F.col("rows_total").alias("stratum_size"),
            F.expr(f"(rows_total + {interval - 1}) div {interval}").alias(
                "sample_size"
            ),
        )
        .filter("rows_before < sample_size")
    )
    bucket_window = Window.partitionBy("stratum", "band").orderBy("ticket", key)
    return (
        hashed.join(selected_buckets, ["stratum", "band"])
        .withColumn("draw", F.col("rows_before") + F.row_number().over(bucket_window))
        .filter("draw <= sample_size")
        .select(*df.columns, "stratum_size", "sample_size")
        .withColumn("weight", F.col("stratum_size") / F.col("sample_size"))
    )
