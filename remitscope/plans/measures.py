"""Additive measures shared by all revenue reports and dashboards.

Reports aggregate the fact table by its foreign keys before joining the dimensions. Spark doesn't
push aggregates below joins, and pre-aggregating to one row per key avoids join skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitscope.functions.claims import total_amount
from remitscope.functions.money import dollar_sum, safe_ratio
from remitscope.operators.grouping import sum_ignoring_case

MEASURES = ("total_claims", "total_services_performed", "total_billed", "total_paid")


def claim_totals(claims: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``MEASURES`` by ``keys``, or globally if none are given. Sums ignore nulls."""
    return claims.groupBy(*keys).agg(
        F.count("*").alias("total_claims"),
        F.sum("total_services").alias("total_services_performed"),
        dollar_sum(total_amount("billed_amount")).alias("total_billed"),
        dollar_sum(total_amount("paid_amount")).alias("total_paid"),
    )


def doctor_totals(
    claims: DataFrame, doctors: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return ``MEASURES`` and attributes per doctor. A ``left`` join keeps unmatched claims."""
    known_doctors = doctors.withColumn("is_known", F.lit(True))
    return claim_totals(claims, "doctor_id").join(known_doctors, "doctor_id", how)


def rollup_case_insensitive(totals: DataFrame, *keys: str) -> DataFrame:
    """Sum ``MEASURES`` by ``keys``, ignoring case and keeping the spelling that sorts first."""
    return sum_ignoring_case(totals, keys, MEASURES)


def collection_rate() -> Column:
    """Return total paid over total billed: a ratio of sums, not the mean of per-claim rates."""
    return safe_ratio("total_paid", "total_billed")


def provider_name() -> Column:
    """Concatenate first and last name. Organizations' empty first names leave a leading space."""
    return F.concat("first_name", F.lit(" "), "last_name")
