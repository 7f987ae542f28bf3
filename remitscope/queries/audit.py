"""Entry points for profiling and auditing the claims fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitscope.jobs import auditing
from remitscope.operators import profiling
from remitscope.plans import audit
from remitscope.sources.tables import Tables
from remitscope.sources.warehouse import Warehouse


def claims_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Publish the full claims audit and return the collection rates by place of service.

    The ``audit_*`` tables contain a preview, profile, statistics, duplicates, rule violations and
    the cleaning reconciliation. ``rejected_claims`` is for the billing team.
    """
    with Warehouse(spark, warehouse).draft() as draft:
        return auditing.write_claims_audit(draft, Tables(spark, data_dir, year).claims)


def table_profile(
    spark: SparkSession, data_dir: str, table: str = "fact_claims"
) -> DataFrame:
    """Profile a table's shape, data types, missing values and uninformative columns."""
    return profiling.profile_table(Tables(spark, data_dir).read(table))


def null_counts(
    spark: SparkSession, data_dir: str, table: str = "fact_claims"
) -> DataFrame:
    """Count the nulls in each column of a table."""
    return profiling.null_counts(Tables(spark, data_dir).read(table))


def drop_empty_columns(
    spark: SparkSession, data_dir: str, table: str = "fact_claims"
) -> DataFrame:
    """Return a table with its all-null columns dropped."""
    return profiling.drop_empty_columns(Tables(spark, data_dir).read(table))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` claims by ``claim_id``."""
    return profiling.preview(Tables(spark, data_dir).claims, "claim_id", n)


def distinct_values(
    spark: SparkSession, data_dir: str, column: str = "place_of_service"
) -> DataFrame:
    """Return the distinct values of a fact table column."""
    return profiling.distinct_values(Tables(spark, data_dir).claims, column)


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate claims, both including and excluding the surrogate key."""
    return audit.duplicate_counts(Tables(spark, data_dir).claims)


def duplicate_key_count(
    spark: SparkSession, data_dir: str, key: str = "claim_id"
) -> DataFrame:
    """Count claims with a duplicate key, excluding each key's first occurrence."""
    return profiling.duplicate_key_count(Tables(spark, data_dir).claims, [key])


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every numeric column of the fact table."""
    return audit.describe_claims(Tables(spark, data_dir).claims)


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims that violate each amount rule."""
    return audit.rule_violation_counts(_load_audit_totals(spark, data_dir))


def zero_billed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims with a billed amount of zero."""
    return audit.zero_billed_count(_load_audit_totals(spark, data_dir))


def violating_rows(
    spark: SparkSession, data_dir: str, rule: str = "paid_above_billed"
) -> DataFrame:
    """Return the claims that violate the given amount rule."""
    return audit.violating_rows(Tables(spark, data_dir).claims, rule)


def valid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims that pass validation, with a row-level collection rate.

    A claim is valid if neither its paid nor its allowed amount exceeds its billed amount, and none
    of the three is null. No other filters are applied.
    """
    return audit.filter_valid_claims(Tables(spark, data_dir).claims)


def add_row_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row-level collection rate to every claim, including invalid ones."""
    return audit.add_row_rate(Tables(spark, data_dir).claims)


def rejected_claims(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the rejected claims and the rules they violate for the billing team."""
    with Warehouse(spark, warehouse).draft() as draft:
        return draft.write(
            "rejected_claims", audit.rejected_claims(Tables(spark, data_dir).claims)
        )


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether cleaning removes exactly the claims that violate a rule.

    A claim with a null amount may be neither valid nor rejected; ``unexplained`` counts those.
    """
    return audit.cleaning_reconciliation(_load_audit_totals(spark, data_dir))


def rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the collection rate distribution after cleaning and count rates above 1."""
    return audit.rate_check(Tables(spark, data_dir).claims)


def sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid claims billed at the suspected sentinel value of 99,999.99."""
    return audit.sentinel_rows(valid_claims(spark, data_dir))


def retained_anomalies(
    spark: SparkSession, data_dir: str, high_volume: int = 100_000
) -> DataFrame:
    """Report anomalies that pass validation: zero payment, high volume or a sentinel charge."""
    return audit.retained_anomalies(valid_claims(spark, data_dir), high_volume)


def place_of_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amounts and mean collection rate of valid claims per place of service."""
    return audit.place_of_service_summary(
        _load_audit_totals(spark, data_dir, "place_of_service")
    )


def cross_check_rates(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Compare the audit's mean rate per place of service with the same mean over all claims.

    The two are computed independently. They match if cleaning changed the mean by no more than
    ``tolerance``.
    """
    return audit.cross_check_rates(Tables(spark, data_dir).claims, tolerance)


def audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample for manual review, stratified by department and rejection status.

    One in every ``one_in`` claims is sampled per stratum, rounded up so that every department's
    rejected claims are represented. Weights sum to the fact table's row count.
    """
    return audit.audit_sample(Tables(spark, data_dir).claims, one_in, seed)


def _load_audit_totals(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return audit.compute_audit_totals(Tables(spark, data_dir).claims, *keys)
