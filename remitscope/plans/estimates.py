"""Sketch-based distinct counts and quantiles for fact tables too large to aggregate exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope import schemas

_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
_GRAINS = ["procedure_department", "procedure", "department", "all"]


def provider_sketches(claims: DataFrame, precision: int = 14) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of providers for each procedure and department.

    The relative standard error is about ``2 ** (-precision / 2)``, which is 0.8% by default.
    """
    return (
        claims.dropna(subset=list(schemas.CLAIM_FOREIGN_KEYS))
        .groupBy("procedure_id", "department_id")
        .agg(
            F.count("*").alias("claims"),
            F.hll_sketch_agg("doctor_id", precision).alias("sketch"),
        )
    )


def provider_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct provider counts at all four grains by merging the sketches."""
    return (
        sketches.cube("procedure_id", "department_id")
        .agg(
            F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
            F.sum("claims").alias("claims"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_providers"),
        )
        .select("grain", "procedure_id", "department_id", "claims", "approx_providers")
    )


def amount_quartiles(claims: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each measure by place of service.

    The relative rank error is at most ``1 / accuracy``.
    """
    probabilities = list(_QUANTILES.values())
    measure_stats = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n"),
            F.percentile_approx(name, probabilities, accuracy)
            .cast("array<decimal(12,2)>")
            .alias("estimates"),
        )
        for name in schemas.CLAIM_MEASURES
    ]
    return (
        claims.groupBy("place_of_service")
        .agg(F.array(*measure_stats).alias("measures"))
        .select("place_of_service", F.inline("measures"))
        .filter("n > 0")
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(_QUANTILES)})
        .drop("estimates")
    )
