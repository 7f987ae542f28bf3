"""Data quality audit of the fact table: amount rules, cleaning and rates by place of service.

Functions that report counts or means take ``audit_totals``, the output of
:func:`compute_audit_totals`, so they can share a single scan of the fact table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.functions.claims import (
    AMOUNT_RULES,
    REJECTING_RULES,
    violates_rule,
    is_rejected,
    is_valid,
    claim_collection_rate,
)
from remitscope.functions.text import any_of
from remitscope.operators import profiling
from remitscope.operators.grouping import concat_single_rows, sum_by
from remitscope.operators.sampling import stratified_sample
from remitscope.sources.scratch import materialize

# Suspected sentinel value for charges that are too large to record.
PLACEHOLDER_CHARGE = Decimal("99999.99")
# Excluded from the audit because no source links claims to hospitals.
RESERVED_COLUMN = "hospital_id"

_AVERAGED_AMOUNTS = ("billed", "allowed", "paid")
_UNCLEANED_RATE_SQL = """
    SELECT place_of_service, avg(double(try_divide(paid_amount, billed_amount))) AS full_rate
    FROM {claims}
    WHERE place_of_service IS NOT NULL
    GROUP BY place_of_service
"""


def describe_claims(claims: DataFrame, summaries: DataFrame | None = None) -> DataFrame:
    """Compute exact summary statistics for the fact table's numeric columns."""
    return profiling.describe_numeric(claims.drop(RESERVED_COLUMN), summaries=summaries)


def duplicate_counts(claims: DataFrame) -> DataFrame:
    """Count duplicate rows, duplicate ids, and duplicate content that a surrogate key would hide.

    The first pass counts ids and content hashes. The second compares all columns, but only for rows
    with a repeated hash. Duplicate rows also have duplicate content, so this pass finds both.
    """
    content_cols = claims.drop("claim_id", RESERVED_COLUMN).columns
    hashed = claims.withColumn("hash", F.xxhash64(*content_cols))
    counts = materialize(
        hashed.selectExpr("stack(2, true, claim_id, false, hash) AS (is_id, value)")
        .groupBy("is_id", "value")
        .count()
        .groupBy("is_id", F.expr("if(count > 1 AND NOT is_id, value, NULL) AS hash"))
        .agg(
            F.expr("sum(count) AS total_rows"),
            F.expr("sum(count - 1) AS duplicate_claim_ids"),
        )
    )
    content_counts = (
        hashed.join(counts, "hash", "left_semi")
        .groupBy(*content_cols)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(F.struct("claim_id")).alias("ids"),
        )
    )
    return (
        concat_single_rows(
            counts.filter("is_id"),
            content_counts.selectExpr(
                "sum(rows - ids) AS duplicate_rows",
                "sum(rows - 1) AS duplicate_content",
            ),
        )
        .select(
            "total_rows", "duplicate_rows", "duplicate_claim_ids", "duplicate_content"
        )
        .fillna(0)
    )


def compute_audit_totals(claims: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the audit's counts and sums by ``keys``, or over all claims if none are given.

    Spark prunes any aggregates that are not used downstream.
    """
    is_valid_claim = is_valid()
    valid_rate = F.when(is_valid_claim, claim_collection_rate())
    return claims.groupBy(*keys).agg(
        F.count("*").alias("original"),
        F.count_if(is_valid_claim).alias("cleaned"),
        F.count_if(is_rejected()).alias("rejected"),
        *[F.count_if(violates_rule(rule)).alias(rule) for rule in AMOUNT_RULES],
        *[
            F.sum(F.when(is_valid_claim, F.col(f"{k}_amount"))).alias(f"cleaned_{k}")
            for k in _AVERAGED_AMOUNTS
        ],
        F.avg(valid_rate).alias("avg_collection_rate"),
        F.count_if(valid_rate > 1).alias("rates_above_one"),
    )


def rule_violation_counts(audit_totals: DataFrame) -> DataFrame:
    """Count the claims that violate each amount rule. A claim can violate several rules."""
    return _grand_totals(audit_totals, *AMOUNT_RULES).unpivot(
        [], list(AMOUNT_RULES), "rule", "violations"
    )


def zero_billed_count(audit_totals: DataFrame) -> DataFrame:
    """Count the claims whose collection rate is undefined because the billed amount is zero."""
    return _grand_totals(audit_totals, "zero_billed")


def violating_rows(claims: DataFrame, rule: str) -> DataFrame:
    """Return the claims that violate the given amount rule, for root cause analysis."""
    return claims.filter(AMOUNT_RULES[rule]).drop(RESERVED_COLUMN)


def add_row_rate(claims: DataFrame) -> DataFrame:
    """Add a per-claim ``collection_rate`` column."""
    return claims.withColumn("collection_rate", claim_collection_rate())


def filter_valid_claims(claims: DataFrame) -> DataFrame:
    """Return the valid claims with their collection rates."""
    return add_row_rate(claims.filter(is_valid()).drop(RESERVED_COLUMN))


def rejected_claims(claims: DataFrame) -> DataFrame:
    """Return one row per rejected claim, with a flag for each rejection rule."""
    flags = {rule: violates_rule(rule) for rule in REJECTING_RULES}
    return claims.filter(is_rejected()).drop(RESERVED_COLUMN).withColumns(flags)


def cleaning_reconciliation(audit_totals: DataFrame) -> DataFrame:
    """Check that cleaning removes only the rejected claims. Null amounts cause a discrepancy."""
    return _grand_totals(audit_totals, "original", "cleaned", "rejected").selectExpr(
        "original",
        "cleaned",
        "original - cleaned AS removed",
        "rejected",
        "original - cleaned - rejected AS unexplained",
        "original - cleaned = rejected AS reconciles",
    )


def rate_check(claims: DataFrame) -> DataFrame:
    """Compute exact collection rate statistics for valid claims and count the rates above one."""
    return concat_single_rows(
        profiling.describe_numeric(
            filter_valid_claims(claims), ["collection_rate"]
        ).drop("column_name"),
        count_rates_above_one(compute_audit_totals(claims)),
    )


def count_rates_above_one(audit_totals: DataFrame) -> DataFrame:
    """Count the valid claims with a rate above one, which only a negative charge can cause."""
    return _grand_totals(audit_totals, "rates_above_one")


def sentinel_rows(
    valid_claims: DataFrame,
    column: str = "billed_amount",
    value: Decimal = PLACEHOLDER_CHARGE,
) -> DataFrame:
    """Return the claims where ``column`` equals a suspected sentinel value."""
    return valid_claims.filter(F.col(column) == F.lit(value))


def retained_anomalies(
    valid_claims: DataFrame, high_volume_threshold: int = 100_000
) -> DataFrame:
    """Return one row per anomaly on each valid claim. Cleaning does not remove these claims."""
    anomaly_rules = {
        "zero_paid": F.col("paid_amount") == 0,
        "high_volume": F.col("total_services") >= high_volume_threshold,
        "placeholder_charge": F.col("billed_amount") == F.lit(PLACEHOLDER_CHARGE),
    }
    matched_rules = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in anomaly_rules.items()])
    )
    return valid_claims.filter(any_of(anomaly_rules.values())).select(
        "claim_id",
        F.explode(matched_rules).alias("anomaly"),
        "total_services",
        "billed_amount",
        "paid_amount",
        "collection_rate",
    )


def place_of_service_summary(totals_by_place: DataFrame) -> DataFrame:
    """Compute the unweighted mean amounts and rate of valid claims per place of service."""
    means = [
        F.expr(f"double(cleaned_{kind}) / cleaned AS avg_{kind}")
        for kind in _AVERAGED_AMOUNTS
    ]
    return totals_by_place.filter(
        "place_of_service IS NOT NULL AND cleaned > 0"
    ).select(
        "place_of_service",
        F.col("cleaned").alias("claims"),
        *means,
        "avg_collection_rate",
    )


def cross_check_rates(claims: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Compare the audited mean rate per place of service with that of the uncleaned fact table.

    The uncleaned rate is computed by a SQL query that shares no code with the audit.
    """
    audit_rates = place_of_service_summary(
        compute_audit_totals(claims, "place_of_service")
    )
    uncleaned_rates = claims.sparkSession.sql(_UNCLEANED_RATE_SQL, claims=claims)
    rate_diff = F.abs(F.col("avg_collection_rate") - F.col("full_rate"))
    return uncleaned_rates.join(audit_rates, "place_of_service", "left").select(
        "place_of_service",
        F.col("avg_collection_rate").alias("audit_rate"),
        "full_rate",
        F.coalesce(rate_diff <= tolerance, F.lit(False)).alias("agrees"),
    )


def audit_sample(
    claims: DataFrame, sampling_interval: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of claims, stratified by department and rejection status."""
    strata = claims.select("claim_id", "department_id", is_rejected().alias("rejected"))
    return stratified_sample(
        strata, ["department_id", "rejected"], "claim_id", sampling_interval, seed
    )


def _grand_totals(audit_totals: DataFrame, *count_cols: str) -> DataFrame:
    return sum_by(audit_totals, [], count_cols).fillna(0)
