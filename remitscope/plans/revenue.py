"""The five revenue reports and the headline metrics.

Provider reports take ``doctor_totals``, the result of
:func:`remitscope.plans.measures.doctor_totals`, so they can share one scan of the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitscope.functions.money import format_dollars, percentage, format_percentage
from remitscope.operators.grouping import sum_ignoring_case
from remitscope.plans.measures import (
    MEASURES,
    claim_totals,
    collection_rate,
    provider_name,
    rollup_case_insensitive,
)


def headline_totals(claims: DataFrame) -> DataFrame:
    """Return overall claim totals and the payment-to-charge percentage as numeric columns."""
    totals = claim_totals(claims)
    return totals.withColumn("collection_pct", percentage("total_paid", "total_billed"))


def headline_financials(claims: DataFrame) -> DataFrame:
    """Return overall claim totals with amounts and rate formatted for reporting."""
    return claim_totals(claims).select(
        "total_claims",
        "total_services_performed",
        format_dollars("total_billed").alias("total_billed"),
        format_dollars("total_paid").alias("total_paid"),
        format_percentage("total_paid", "total_billed").alias("payment_to_charge_rate"),
    )


def lowest_rate_specialty_totals(
    doctor_totals: DataFrame, min_claims: int = 100, n: int = 15
) -> DataFrame:
    """Return the bottom ``n`` specialties by collection rate with over ``min_claims`` claims."""
    return (
        rollup_case_insensitive(doctor_totals, "specialty")
        .filter(F.col("total_claims") > min_claims)
        .orderBy(collection_rate(), F.lower("specialty"))
        .limit(n)
    )


def lowest_rate_specialties(
    doctor_totals: DataFrame, min_claims: int = 100, n: int = 15
) -> DataFrame:
    """Return :func:`lowest_rate_specialty_totals` with amounts and rate formatted for reporting."""
    return lowest_rate_specialty_totals(doctor_totals, min_claims, n).select(
        "specialty",
        "total_claims",
        format_dollars("total_billed").alias("total_billed"),
        format_dollars("total_paid").alias("total_paid"),
        format_percentage("total_paid", "total_billed").alias("collection_rate"),
    )


def top_providers_per_specialty(doctor_totals: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` providers by payments in each specialty, including ties.

    Spark applies the rank filter in every task before the shuffle, so even a large specialty
    shuffles only each task's top-ranked rows to its window partition.
    """
    rank_window = Window.partitionBy(F.lower("specialty")).orderBy(F.desc("total_paid"))
    return (
        doctor_totals.select(
            "specialty", provider_name().alias("provider_name"), "city", "total_paid"
        )
        .withColumn("rank_in_specialty", F.rank().over(rank_window))
        .filter(F.col("rank_in_specialty") <= k)
        .orderBy(F.lower("specialty"), "rank_in_specialty")
    )


def largest_write_offs(
    claims: DataFrame, procedures: DataFrame, min_billed: int = 1_000_000, n: int = 15
) -> DataFrame:
    """Return the top ``n`` procedures by write-off, of those billed over ``min_billed`` dollars."""
    procedure_totals = claim_totals(claims, "procedure_id").join(
        procedures, "procedure_id"
    )
    return (
        rollup_case_insensitive(procedure_totals, "hcpcs_code", "description")
        .filter(F.col("total_billed") > min_billed)
        .withColumn("amount_written_off", F.col("total_billed") - F.col("total_paid"))
        .orderBy(
            F.desc("amount_written_off"), F.lower("hcpcs_code"), F.lower("description")
        )
        .limit(n)
        .select(
            "description",
            F.col("total_services_performed").alias("times_performed"),
            "total_billed",
            "total_paid",
            "amount_written_off",
            percentage("total_paid", "total_billed").alias("collection_pct"),
        )
    )


def spend_by_city(
    doctor_totals: DataFrame, min_claims: int = 500, n: int = 20
) -> DataFrame:
    """Return the top ``n`` cities by payments with over ``min_claims`` claims.

    Cities with the same name are grouped together.
    """
    # Each doctor has one row and one city, so the row count is the distinct provider count.
    totals_with_count = doctor_totals.withColumn("providers", F.lit(1))
    return (
        sum_ignoring_case(totals_with_count, ["city"], ["providers", *MEASURES])
        .filter(F.col("total_claims") > min_claims)
        .orderBy(F.desc("total_paid"), F.lower("city"))
        .limit(n)
        .select(
            "city",
            "providers",
            F.col("total_claims").alias("claims"),
            "total_paid",
            percentage("total_paid", "total_billed").alias("collection_pct"),
        )
    )


def market_concentration(
    claims: DataFrame, doctors: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return each department type's highest-paid providers and their share of its payments.

    One aggregation computes per-doctor totals and a subtotal for each case variant of the type.
    The rank filter keeps only top providers and subtotals, so no task holds all a type's doctors.
    """
    payments = (
        claim_totals(claims, "doctor_id", "department_id")
        .join(departments, "department_id")
        .join(
            doctors.select("doctor_id", provider_name().alias("top_provider")),
            "doctor_id",
        )
        .withColumns(
            {"bucket": F.lower("department_type"), "spelling": F.col("department_type")}
        )
    )
    doctor_keys = ["bucket", "doctor_id", "top_provider"]
    subtotal_keys = ["bucket", "spelling"]
    is_subtotal = F.isnull("doctor_id")
    rank_window = Window.partitionBy(*subtotal_keys, is_subtotal).orderBy(
        F.desc("paid")
    )
    department_type_window = Window.partitionBy("bucket")
    return (
        payments.groupingSets([doctor_keys, subtotal_keys], *doctor_keys, "spelling")
        .agg(F.sum("total_paid").alias("paid"))
        .withColumn("rank", F.rank().over(rank_window))
        .filter("rank = 1")
        .withColumn("department_type", F.min("spelling").over(department_type_window))
        .withColumn(
            "dept_total",
            F.sum(F.when(is_subtotal, F.col("paid"))).over(department_type_window),
        )
        .filter(~is_subtotal)
        .select(
            "department_type",
            "top_provider",
            F.col("paid").alias("top_provider_paid"),
            "dept_total",
            percentage("paid", "dept_total").alias("market_share_pct"),
        )
        .orderBy(F.desc("market_share_pct"))
    )
