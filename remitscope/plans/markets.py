"""Provider market reports: concentration, rankings and specialty mix adjustment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitscope.functions.claims import total_amount, is_rejected
from remitscope.functions.money import (
    TOTAL_TYPE,
    dollar_sum,
    dollar_sum_or_zero,
    safe_ratio,
)
from remitscope.operators.cleaning import lower_columns
from remitscope.operators.grouping import sum_by, union_all
from remitscope.operators.joins import join_to_aggregate, possibly_in, surely_not_in
from remitscope.operators.running import add_rank_stats
from remitscope.plans.measures import (
    MEASURES,
    claim_totals,
    collection_rate,
    doctor_totals,
)
from remitscope.sources.scratch import materialize

_PAID_CONDITION = "paid_amount > 0 AND total_services > 0"
# A single task can handle this many claims for one doctor without pre-aggregation.
_MAX_UNAGGREGATED_CLAIMS = 1_000


def city_mix_adjusted_rate(claims: DataFrame, doctors: DataFrame) -> DataFrame:
    """Compare each city's collection rate with the rate expected from its specialty mix."""
    billed_claims = claims.filter(
        "billed_amount > 0 AND total_services > 0 AND paid_amount IS NOT NULL"
    )
    keys = ["state", "city", "specialty"]
    totals = materialize(
        sum_by(
            lower_columns(doctor_totals(billed_claims, doctors), keys), keys, MEASURES
        )
    )
    totals = totals.withColumn(
        "specialty", F.struct("specialty")
    )  # Make the join key null-safe.
    specialty_rates = sum_by(totals, ["specialty"], MEASURES).select(
        "specialty", collection_rate().alias("specialty_rate")
    )
    return (
        join_to_aggregate(totals, specialty_rates, ["specialty"])
        .withColumn("expected_paid", F.col("specialty_rate") * F.col("total_billed"))
        .groupBy("state", "city")
        .agg(
            F.sum("total_claims").alias("claims"),
            safe_ratio(F.sum("total_paid"), F.sum("total_billed")).alias("actual_rate"),
            (F.sum("expected_paid") / F.sum("total_billed")).alias("expected_rate"),
        )
        .withColumn("location_index", F.try_divide("actual_rate", "expected_rate"))
    )


def standardized_payment_gap(claims: DataFrame, doctors: DataFrame) -> DataFrame:
    """Compare each city's payments with standardized amounts, which exclude local price effects.

    Only claims with both amounts are included, so the two totals cover the same services.
    """
    comparable_claims = claims.dropna(
        subset=["paid_amount", "standardized_amount", "total_services"]
    )
    per_doctor = comparable_claims.groupBy("doctor_id").agg(
        F.count("*").alias("claims"),
        dollar_sum(total_amount("paid_amount")).alias("total_paid"),
        dollar_sum(total_amount("standardized_amount")).alias("total_standardized"),
    )
    city_keys = ["state", "city"]
    enriched = lower_columns(per_doctor.join(doctors, "doctor_id"), city_keys)
    return sum_by(
        enriched, city_keys, ["claims", "total_paid", "total_standardized"]
    ).withColumns(
        {
            "local_adjustment": F.col("total_paid") - F.col("total_standardized"),
            "price_index": safe_ratio("total_paid", "total_standardized"),
        }
    )


def service_intensity(claims: DataFrame) -> DataFrame:
    """Compare each provider's service count with a peer baseline for the same number of patients.

    The baseline is computed per procedure and excludes the provider's own claims (leave-one-out),
    so a dominant provider is not measured against themselves. Procedures billed by only one
    provider are excluded from both actual and expected counts.
    """
    eligible_claims = claims.filter(
        "total_services > 0 AND total_beneficiaries > 0"
    ).dropna(subset=["doctor_id", "procedure_id"])
    procedure_totals = materialize(
        eligible_claims.groupBy("procedure_id").agg(
            F.sum("total_services").alias("all_services"),
            F.sum("total_beneficiaries").alias("all_beneficiaries"),
        )
    )
    peer_rate_sql = (
        "(all_services - total_services) / (all_beneficiaries - total_beneficiaries)"
    )
    return (
        sum_by(
            eligible_claims,
            ["doctor_id", "procedure_id"],
            ["total_services", "total_beneficiaries"],
        )
        .join(procedure_totals, "procedure_id")
        .filter("all_beneficiaries > total_beneficiaries")
        .groupBy("doctor_id")
        .agg(
            F.count("*").alias("procedures"),
            F.sum("total_services").alias("services"),
            F.sum(F.col("total_beneficiaries") * F.expr(peer_rate_sql)).alias(
                "expected_services"
            ),
        )
        .withColumn("intensity", F.col("services") / F.col("expected_services"))
    )


def local_market_concentration(
    claims: DataFrame, doctors: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute top share, top-four share and Herfindahl-Hirschman index by city and department type.

    Only the top-four share needs a ranking. Spark applies the rank filter before the shuffle, so
    the largest city is never fully sorted in a single task.
    """
    market_keys = ["state", "city", "department_type"]
    enriched = (
        claim_totals(claims.filter(_PAID_CONDITION), "doctor_id", "department_id")
        .join(departments, "department_id")
        .join(doctors, "doctor_id")
    )
    payments = sum_by(
        lower_columns(enriched, market_keys),
        [*market_keys, "doctor_id"],
        ["total_paid"],
    )
    paid = F.col("total_paid")
    rank_window = Window.partitionBy(*market_keys).orderBy(paid.desc())
    top_providers = payments.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter("place <= 4")
    return (
        union_all([payments, top_providers.select(*market_keys, paid.alias("leading"))])
        .groupBy(*market_keys)
        .agg(
            F.count(paid).alias("providers"),
            F.sum(paid).alias("total_paid"),
            safe_ratio(F.max(paid), F.sum(paid)).alias("top_share"),
            safe_ratio(F.sum("leading"), F.sum(paid)).alias("top4_share"),
            (F.sum(F.pow(paid, 2)) / F.pow(F.sum(paid), 2) * 10_000).alias("hhi"),
        )
    )


def payment_pareto(claims: DataFrame) -> DataFrame:
    """Rank paid providers by total payments, descending, and compute their cumulative share."""
    paid_claims = claims.filter(_PAID_CONDITION).filter(F.isnotnull("doctor_id"))
    totals = materialize(
        claim_totals(paid_claims, "doctor_id").select("doctor_id", "total_paid")
    )
    return add_rank_stats(totals, [], "total_paid", descending=True).select(
        "doctor_id",
        "total_paid",
        F.col("rank").alias("paid_rank"),
        F.col("value_so_far").cast(TOTAL_TYPE).alias("cumulative_paid"),
        safe_ratio("value_so_far", "value_so_far_total").alias("cumulative_share"),
    )


def provider_scorecard(claims: DataFrame, doctors: DataFrame) -> DataFrame:
    """Return each doctor's volume, amounts, rejections, main procedure and specialty percentile."""
    doctor_claims = claims.filter(F.isnotnull("doctor_id"))
    totals = materialize(
        doctor_claims.groupBy("doctor_id").agg(
            F.count("*").alias("claims"),
            F.count_if(is_rejected()).alias("rejected_claims"),
            dollar_sum_or_zero(total_amount("billed_amount")).alias("total_billed"),
            dollar_sum_or_zero(total_amount("paid_amount")).alias("total_paid"),
        )
    )
    high_volume_doctors = totals.filter(F.col("claims") > _MAX_UNAGGREGATED_CLAIMS)
    scorecards = materialize(
        doctors.select("doctor_id", F.lower("specialty").alias("specialty"))
        .join(totals, "doctor_id", "left")
        .join(
            _procedures_per_doctor(doctor_claims, high_volume_doctors),
            "doctor_id",
            "left",
        )
        .fillna(
            0, ["claims", "rejected_claims", "total_billed", "total_paid", "procedures"]
        )
    )
    return add_rank_stats(scorecards, ["specialty"], "total_paid").select(
        "doctor_id",
        "claims",
        "procedures",
        "rejected_claims",
        "total_billed",
        "total_paid",
        collection_rate().alias("collection_rate"),
        "main_procedure_id",
        (F.col("rows_so_far") / F.col("rows_so_far_total")).alias(
            "specialty_percentile"
        ),
    )


def _procedures_per_doctor(
    claims: DataFrame, high_volume_doctors: DataFrame
) -> DataFrame:
    """Count each doctor's ``procedures`` and return the highest paid as ``main_procedure_id``.

    The fact table has about one row per doctor and procedure, so grouping by both would barely
    reduce it. Payments are partitioned by doctor only, and one sort serves both aggregation levels.
    Only ``high_volume_doctors`` are pre-aggregated, which limits skew by shuffling one row per
    procedure for each hot key.
    """
    doctor_keys = ["doctor_id"]
    pair_keys = ["doctor_id", "procedure_id"]
    payments = claims.filter(F.isnotnull("procedure_id")).select(
        *pair_keys, total_amount("paid_amount").alias("paid")
    )
    preaggregated = sum_by(
        possibly_in(payments, high_volume_doctors, doctor_keys), pair_keys, ["paid"]
    )
    # An explicit partition count stops AQE from coalescing these narrow rows into larger sorts.
    num_partitions = int(claims.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pair_window = Window.partitionBy(*pair_keys).orderBy("procedure_id")
    unbounded_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    paid_desc_key = F.struct(-F.zeroifnull("paid"), "procedure_id")
    return (
        union_all(
            [preaggregated, surely_not_in(payments, high_volume_doctors, doctor_keys)]
        )
        .repartition(num_partitions, *doctor_keys)
        .withColumns(
            {
                "paid": F.sum("paid").over(unbounded_window),
                "nth": F.row_number().over(pair_window),
            }
        )
        .filter("nth = 1")
        .groupBy(*doctor_keys)
        .agg(
            F.count("*").alias("procedures"),
            F.min(paid_desc_key)["procedure_id"].alias("main_procedure_id"),
        )
    )
