"""Build the claims fact table from service lines and quarantine lines that fail validation.

Input dimensions must be materialized tables with one row per natural key. Spark then has size
statistics and broadcasts the small ones. Joins to large dimensions shuffle, and adaptive query
execution splits the skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remitscope import schemas
from remitscope.functions.claims import total_amount
from remitscope.functions.money import dollar_sum
from remitscope.functions.parsing import parse_amount, parse_count, parse_npi
from remitscope.functions.text import any_of, is_non_empty, normalize_text
from remitscope.operators.cleaning import conform_to_schema
from remitscope.operators.partitioning import repartition_small_input
from remitscope.sources.tables import Star

LOADED = "loaded"

# Maps each fact table measure to its source column in the staging table.
MEASURE_SOURCES = {
    "total_beneficiaries": "total_beneficiaries",
    "total_services": "total_services",
    "billed_amount": "avg_submitted_charge",
    "allowed_amount": "avg_allowed_amount",
    "paid_amount": "avg_payment_amount",
    "standardized_amount": "avg_standardized_amount",
}


def parse_measure(name: str) -> Column:
    """Parse a fact table measure from its string column in the staging table."""
    parse = parse_count if name in schemas.CLAIM_COUNTS else parse_amount
    return parse(MEASURE_SOURCES[name]).alias(name)


def validate_lines(lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Parse each line and set ``outcome`` to ``loaded`` or its first validation failure.

    Null measures are valid; unparseable ones are not. Invalid lines keep their original values in
    the ``raw`` struct. Department names are not trimmed, so a specialty that only ever appears with
    surrounding whitespace matches no department.
    """
    department_lookup = departments.selectExpr(
        "lower(department_name) AS specialty", "department_id"
    )
    parsed = repartition_small_input(lines, ["npi"]).select(
        parse_npi("npi").alias("npi_number"),
        F.lower("hcpcs_code").alias("code"),
        normalize_text("provider_type").alias("specialty"),
        *[parse_measure(name) for name in MEASURE_SOURCES],
        "place_of_service",
        F.struct(*lines.columns).alias("raw"),
    )
    has_invalid_measure = any_of(
        F.isnull(name) & F.isnotnull(f"raw.{source}")
        for name, source in MEASURE_SOURCES.items()
    )
    outcome = (
        F.when(F.isnull("npi_number"), "bad_npi")
        .when(~is_non_empty("code"), "missing_code")
        .when(F.isnull("department_id"), "unmatched_specialty")
        .when(has_invalid_measure, "bad_measure")
        .otherwise(LOADED)
    )
    return (
        parsed.join(department_lookup, "specialty", "left")
        .withColumn("outcome", outcome)
        .withColumn("raw", F.when(F.col("outcome") != LOADED, F.col("raw")))
    )


def fact_claims(
    lines: DataFrame,
    doctors: DataFrame,
    procedures: DataFrame,
    departments: DataFrame,
    ids_above: Column | int = 0,
) -> DataFrame:
    """Convert every line to a claim with surrogate keys, plus ``outcome`` and ``raw`` columns.

    Only ``loaded`` rows belong in the fact table. Claim IDs are unique but not consecutive, which
    avoids a shuffle. They are nondeterministic until written.
    """
    procedure_lookup = procedures.selectExpr(
        "lower(hcpcs_code) AS code", "procedure_id"
    )
    claims = (
        validate_lines(lines, departments)
        .join(procedure_lookup, "code", "left")
        .join(doctors.select("npi_number", "doctor_id"), "npi_number", "left")
        .withColumn("claim_id", F.monotonically_increasing_id() + 1 + ids_above)
    )
    validation_schema = claims.select("outcome", "raw").schema
    return conform_to_schema(
        claims, StructType([*schemas.MODEL["fact_claims"], *validation_schema])
    )


def quarantined_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their original values and ``outcome``."""
    return validated_lines.filter(F.col("outcome") != LOADED).select("raw.*", "outcome")


def outcome_totals(validated_lines: DataFrame) -> DataFrame:
    """Count lines and sum parseable payments by outcome. Counts add up to the staging row count."""
    return validated_lines.groupBy("outcome").agg(
        F.count("*").alias("n_lines"),
        dollar_sum(total_amount("paid_amount")).alias("total_paid"),
    )


def with_natural_keys(star: Star) -> DataFrame:
    """Join claims to their dimensions to look up the NPI, procedure code and specialty."""
    return (
        star.claims.join(star.departments, "department_id")
        .join(star.procedures, "procedure_id")
        .join(star.doctors, "doctor_id")
        .select(
            "claim_id",
            "npi_number",
            "hcpcs_code",
            "hospital_id",
            "department_name",
            *schemas.CLAIM_MEASURES,
            "place_of_service",
        )
    )
