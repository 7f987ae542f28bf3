"""Apply a yearly release to the stored model: dimension upserts, history and yearly comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitscope.functions.money import TOTAL_TYPE, dollar_sum_or_zero, rounded_quotient
from remitscope.functions.parsing import parse_amount, parse_count
from remitscope.functions.text import all_of, is_non_empty, normalize_text
from remitscope.operators.grouping import union_all
from remitscope.operators.joins import join_to_aggregate
from remitscope.operators.keys import assign_surrogate_key, max_surrogate_key
from remitscope.plans.dimensions import DOCTOR_ATTRIBUTES, provider_lines
from remitscope.plans.measures import claim_totals
from remitscope.sources.scratch import materialize

# Provider attributes tracked in the SCD Type 2 history.
TRACKED_ATTRIBUTES = ("specialty", "city", "state")
_PROCEDURE_ATTRIBUTES = ("description", "category", "avg_medicare_payment")


def build_new_dimension_rows(
    stored: DataFrame, records: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return records with a new natural key, assigning surrogate keys above the stored maximum."""
    join_key = _normalize_join_key(stored, natural_key)
    existing_keys = stored.select(join_key.alias("match")).distinct()
    new_records = (
        records.withColumn("match", join_key)
        .join(existing_keys, "match", "left_anti")
        .drop("match")
    )
    return assign_surrogate_key(
        materialize(new_records),
        [natural_key],
        surrogate_key,
        max_surrogate_key(stored, surrogate_key),
    )


def build_key_lookup(
    dimension: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Map each natural key to its lowest surrogate key, so duplicates cannot fan out claims."""
    join_key = _normalize_join_key(dimension, natural_key)
    return dimension.groupBy(join_key.alias(natural_key)).agg(
        F.min(surrogate_key).alias(surrogate_key)
    )


def merge_doctors(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert doctors and label each row with an ``outcome``. Case-only changes are ignored."""
    outcome = F.when(_attributes_match(DOCTOR_ATTRIBUTES), "unchanged").otherwise(
        "updated"
    )
    return _merge(
        stored, records, "npi_number", "doctor_id", DOCTOR_ATTRIBUTES, outcome
    )


def merge_procedures(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert procedures and label each row with an ``outcome``. All matched codes are refreshed."""
    outcome = F.lit("refreshed")
    return _merge(
        stored, records, "hcpcs_code", "procedure_id", _PROCEDURE_ATTRIBUTES, outcome
    )


def initialize_history(doctors: DataFrame, year: int) -> DataFrame:
    """Create one current version per stored doctor, effective from ``year``."""
    versions = doctors.select(
        "npi_number", F.col("doctor_id").alias("stored_doctor_id"), *TRACKED_ATTRIBUTES
    )
    return versions.withColumns(_current_version_columns(year))


def update_history(history: DataFrame, records: DataFrame, year: int) -> DataFrame:
    """Apply a release as an SCD Type 2 update: close changed versions and open new ones.

    ``records`` has one row per NPI. Changes from any previous load of the same year are rolled
    back first, so a year can be safely reloaded.
    """
    prior_versions = history.filter(F.col("from_year") < year)
    was_current = F.isnull("to_year") | (F.col("to_year") >= year - 1)
    incoming = records.select(
        "npi_number", F.struct(*TRACKED_ATTRIBUTES).alias("record")
    )
    compared_versions = materialize(
        prior_versions.filter(was_current)
        .join(incoming, "npi_number", "left")
        .withColumn(
            "agrees",
            F.when(F.isnotnull("record"), _attributes_match(TRACKED_ATTRIBUTES)),
        )
        .withColumn("to_year", F.when(~F.col("agrees"), year - 1))
        .drop("record", "is_current")
    )
    # Attributes were compared above, so an anti join on NPI alone finds new and changed records.
    new_versions = records.join(
        compared_versions.filter("agrees"), "npi_number", "left_anti"
    )
    return (
        union_all(
            [
                prior_versions.filter(~was_current),
                compared_versions,
                new_versions.withColumns(_current_version_columns(year)),
            ]
        )
        .withColumn("is_current", F.isnull("to_year"))
        .select(*history.columns)
    )


def procedure_yearly_trend(
    lines: DataFrame, claims: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Compare each code's payments across two years, split into volume and price effects."""
    valid_condition = "paid_amount IS NOT NULL AND total_services > 0"
    stored_totals = claim_totals(claims.filter(valid_condition), "procedure_id").join(
        procedures, "procedure_id"
    )
    release_totals = (
        lines.select(
            "hcpcs_code",
            parse_amount("avg_payment_amount").alias("paid_amount"),
            parse_count("total_services").alias("total_services"),
        )
        .groupBy("hcpcs_code")
        .agg(
            F.expr(
                f"sum(total_services) FILTER (WHERE {valid_condition}) AS later_services"
            ),
            F.expr(
                f"sum(paid_amount * total_services) FILTER (WHERE {valid_condition}) AS later_paid"
            ),
        )
    )
    stored_totals = stored_totals.selectExpr(
        "hcpcs_code",
        "total_services_performed AS earlier_services",
        "total_paid AS earlier_paid",
    )
    status = (
        F.when(F.col("earlier_services") == 0, "new")
        .when(F.col("later_services") == 0, "dropped")
        .otherwise("continued")
    )
    volume_numerator = F.expr("(later_services - earlier_services) * earlier_paid")
    volume_effect = rounded_quotient(volume_numerator, F.col("earlier_services"), 2)
    service_columns = ["earlier_services", "later_services"]
    paid_columns = ["earlier_paid", "later_paid"]
    return (
        union_all([stored_totals, release_totals.dropna()])
        .filter(is_non_empty("hcpcs_code"))
        .groupBy(F.lower("hcpcs_code").alias("hcpcs_code"))
        .agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in service_columns],
            *[dollar_sum_or_zero(name).alias(name) for name in paid_columns],
        )
        .select("hcpcs_code", status.alias("status"), *service_columns, *paid_columns)
        .withColumn(
            "volume_effect", F.when(F.col("status") == "continued", volume_effect)
        )
        .withColumn(
            "price_effect",
            F.expr("later_paid - earlier_paid - volume_effect").cast(TOTAL_TYPE),
        )
    )


def provider_turnover(lines: DataFrame, doctors: DataFrame) -> DataFrame:
    """Count providers per specialty who stayed, left, arrived or switched between the two years."""
    stored_providers = doctors.filter(F.isnotnull("npi_number")).selectExpr(
        "npi_number", "specialty", "true AS earlier"
    )
    release_providers = provider_lines(lines).selectExpr(
        "npi_number", "provider_type AS specialty", "false AS earlier"
    )
    provider_specialties = (
        stored_providers.union(release_providers)
        .groupBy("npi_number", normalize_text("specialty").alias("specialty"))
        .agg(
            F.expr("bool_or(earlier) AS in_earlier"),
            F.expr("bool_or(NOT earlier) AS in_later"),
        )
    )
    providers = provider_specialties.groupBy("npi_number").agg(
        F.expr("bool_or(in_earlier) AND bool_or(in_later) AS both_years")
    )
    return (
        join_to_aggregate(provider_specialties, providers, ["npi_number"])
        .groupBy("specialty")
        .agg(
            F.expr("count_if(in_earlier AND in_later) AS stayed"),
            F.expr("count_if(NOT in_later AND both_years) AS switched_out"),
            F.expr("count_if(NOT in_later AND NOT both_years) AS departed"),
            F.expr("count_if(NOT in_earlier AND both_years) AS switched_in"),
            F.expr("count_if(NOT in_earlier AND NOT both_years) AS arrived"),
        )
    )


def _merge(
    stored: DataFrame,
    records: DataFrame,
    natural_key: str,
    surrogate_key: str,
    attributes: Sequence[str],
    matched_outcome: Column,
) -> DataFrame:
    """Upsert ``records`` into ``stored``, leaving ``absent`` and ``unchanged`` rows as they are."""
    join_key = _normalize_join_key(stored, natural_key)
    incoming = records.select(
        join_key.alias("match"), F.struct(*attributes).alias("record")
    )
    skip_update = F.col("outcome").isin("absent", "unchanged")
    existing_rows = (
        stored.withColumns(
            {"match": join_key, f"stored_{surrogate_key}": F.col(surrogate_key)}
        )
        .join(incoming, "match", "left")
        .withColumn(
            "outcome", F.when(F.isnull("record"), "absent").otherwise(matched_outcome)
        )
        .withColumns(
            {
                name: F.when(skip_update, F.col(name)).otherwise(
                    F.col(f"record.{name}")
                )
                for name in attributes
            }
        )
    )
    inserted_rows = build_new_dimension_rows(
        stored, records, natural_key, surrogate_key
    ).withColumn("outcome", F.lit("inserted"))
    non_key_columns = stored.drop(natural_key, surrogate_key).columns
    return union_all([existing_rows, inserted_rows]).select(
        natural_key,
        f"stored_{surrogate_key}",
        surrogate_key,
        *non_key_columns,
        "outcome",
    )


def _normalize_join_key(df: DataFrame, natural_key: str) -> Column:
    return (
        F.lower(natural_key)
        if dict(df.dtypes)[natural_key] == "string"
        else F.col(natural_key)
    )


def _attributes_match(attributes: Sequence[str]) -> Column:
    """Check whether all attributes match the incoming ``record`` (null-safe, case-insensitive)."""
    return all_of(
        F.lower(name).eqNullSafe(F.lower(f"record.{name}")) for name in attributes
    )


def _current_version_columns(year: int) -> dict[str, Column]:
    return {
        "from_year": F.lit(year),
        "to_year": F.lit(None).cast("int"),
        "is_current": F.lit(True),
    }
