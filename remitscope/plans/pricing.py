"""Pricing reports: charge benchmarks, outliers, provider markups and write-offs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.functions.claims import total_amount, is_valid
from remitscope.functions.money import dollar_sum_or_zero
from remitscope.operators.cleaning import lower_columns
from remitscope.operators.grouping import sum_by
from remitscope.operators.quantiles import (
    interpolated_quantile,
    find_quantile_candidates,
    weighted_quantile,
)
from remitscope.operators.trimming import trim_log_outliers
from remitscope.operators.two_way_effects import fit_owner_effects
from remitscope.plans.measures import claim_totals, collection_rate
from remitscope.sources.scratch import materialize

_SITES = {"facility": "F", "office": "O"}
_BENCHMARKS = {
    "billed_p10": ("billed", Decimal("0.1")),
    "billed_p50": ("billed", Decimal("0.5")),
    "billed_p90": ("billed", Decimal("0.9")),
    "paid_p50": ("paid", Decimal("0.5")),
}
_OUTER_QUARTILES = {"q1": Decimal("0.25"), "q3": Decimal("0.75")}


def site_of_service_gap(claims: DataFrame) -> DataFrame:
    """Compare facility and office volume, charge and collection rate for procedures in both."""
    comparable_claims = claims.filter(
        is_valid()
        & F.expr(
            "procedure_id IS NOT NULL AND billed_amount > 0 AND total_services > 0"
        )
        & F.col("place_of_service").isin(*_SITES.values())
    )
    metrics = {
        "services": F.col("total_services_performed"),
        "charge": F.col("total_billed").cast("double")
        / F.col("total_services_performed"),
        "rate": collection_rate(),
    }
    site_aggregates = [
        F.max(F.when(F.col("place_of_service") == code, metric)).alias(f"{site}_{name}")
        for name, metric in metrics.items()
        for site, code in _SITES.items()
    ]
    return (
        claim_totals(comparable_claims, "procedure_id", "place_of_service")
        .groupBy("procedure_id")
        .agg(*site_aggregates)
        .dropna()
        .withColumn("rate_ratio", F.try_divide("facility_rate", "office_rate"))
    )


def write_off_breakdown(
    claims: DataFrame, doctors: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Split billed amounts exactly into fee-schedule reduction, denials, remainder and payment."""
    is_denied = F.col("paid_amount") == 0
    allowed = F.col("allowed_amount")
    amounts = {
        "total_billed": F.col("billed_amount"),
        "above_fee_schedule": F.col("billed_amount") - allowed,
        "denied": F.when(is_denied, allowed),
        "unpaid_remainder": F.when(~is_denied, allowed - F.col("paid_amount")),
        "total_paid": F.col("paid_amount"),
    }
    # Category has low cardinality, so join it first to aggregate claims to a few rows per doctor.
    per_doctor = (
        claims.filter(is_valid() & F.isnotnull("total_services"))
        .join(procedures, "procedure_id", "left")
        .groupBy("doctor_id", "category", "place_of_service")
        .agg(
            F.count("*").alias("claims"),
            F.count_if(is_denied).alias("denied_claims"),
            *[
                dollar_sum_or_zero(total_amount(amount)).alias(name)
                for name, amount in amounts.items()
            ],
        )
    )
    keys = ["specialty", "category", "place_of_service"]
    enriched = lower_columns(per_doctor.join(doctors, "doctor_id", "left"), keys)
    return sum_by(enriched, keys, ["claims", "denied_claims", *amounts])


def procedure_price_benchmarks(claims: DataFrame) -> DataFrame:
    """Compute exact charge and payment percentiles per procedure, weighted by service count."""
    amounts = (
        claims.filter(
            is_valid() & F.expr("procedure_id IS NOT NULL AND total_services > 0")
        )
        .withColumnsRenamed({"billed_amount": "billed", "paid_amount": "paid"})
        .unpivot(
            ["procedure_id", "total_services"], ["billed", "paid"], "measure", "amount"
        )
    )
    percentiles = [
        weighted_quantile(
            "amount", probability, among=F.col("measure") == measure
        ).alias(name)
        for name, (measure, probability) in _BENCHMARKS.items()
    ]
    keys = ["procedure_id", "measure"]
    probabilities = {p for _, p in _BENCHMARKS.values()}
    return (
        find_quantile_candidates(
            amounts, keys, "amount", probabilities, weight="total_services"
        )
        .groupBy("procedure_id")
        .agg(
            F.max("rows_total").alias("claims"),
            F.max("weight_total").alias("services"),
            *percentiles,
        )
    )


def charge_outliers(
    claims: DataFrame, min_peers: int = 20, iqr_multiplier: float = 3
) -> DataFrame:
    """Find claims billed more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3.

    Quartiles are computed per peer group: claims with the same procedure and place of service.
    """
    peer_keys = ["procedure_id", "place_of_service"]
    charges = claims.select("claim_id", *peer_keys, "billed_amount")
    quartiles = [
        interpolated_quantile("billed_amount", probability)
        .cast("decimal(14,4)")
        .alias(name)
        for name, probability in _OUTER_QUARTILES.items()
    ]
    billed = F.col("billed_amount")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = (q3 - q1) * F.lit(Decimal(str(iqr_multiplier)))
    bounds = materialize(
        find_quantile_candidates(
            charges, peer_keys, "billed_amount", _OUTER_QUARTILES.values()
        )
        .groupBy(*peer_keys)
        .agg(F.max("rows_total").alias("peers"), *quartiles)
        .filter(F.col("peers") >= min_peers)
        .withColumns({"lowest": q1 - margin, "highest": q3 + margin})
    )
    direction = F.when(billed > F.col("highest"), "high").otherwise("low")
    return (
        charges.join(bounds, peer_keys)
        .filter(~billed.between(F.col("lowest"), F.col("highest")))
        .select(*charges.columns, "peers", "q1", "q3", direction.alias("direction"))
    )


def trimmed_procedure_charges(
    claims: DataFrame, max_deviations: float = 3.0
) -> DataFrame:
    """Compute each procedure's geometric mean charge after trimming outliers."""
    charges = claims.filter("procedure_id IS NOT NULL AND billed_amount > 0")
    return trim_log_outliers(
        charges, "procedure_id", "billed_amount", max_deviations
    ).selectExpr(
        "procedure_id",
        "n_rows AS claims",
        "n_kept AS kept_claims",
        "rounds",
        "geometric_mean AS typical_charge",
        "lowest AS lowest_kept",
        "highest AS highest_kept",
    )


def provider_markup_effects(claims: DataFrame) -> DataFrame:
    """Estimate each provider's markup factor relative to others billing the same procedures."""
    charges = claims.filter("billed_amount > 0").dropna(
        subset=["doctor_id", "procedure_id"]
    )
    charges = charges.withColumn("log_charge", F.log("billed_amount"))
    return fit_owner_effects(
        charges, "doctor_id", "procedure_id", "log_charge"
    ).selectExpr("doctor_id", "n_rows AS claims", "exp(effect) AS markup_factor")
