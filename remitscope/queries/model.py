"""Build the star schema, in full or table by table, and validate a stored model.

A build fails if it would reassign dimension keys referenced by a published fact table, or overwrite
a fact table to which corrections or releases have been applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitscope import rules, schemas
from remitscope.jobs import modelling
from remitscope.operators import keys
from remitscope.plans import dimensions, facts
from remitscope.plans import model_checks as checks
from remitscope.sources.tables import STORED_NAMES, Tables
from remitscope.sources.warehouse import Warehouse


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    state: str = rules.HOME_STATE,
) -> DataFrame:
    """Build, validate and publish five dimensions and the fact table; return their row counts.

    Nothing is published if a primary, unique, not-null or foreign key check fails. The output also
    includes ``quarantined_lines`` and the ``dim_*_conflicts`` and ``model_check_*`` tables.
    """
    with Warehouse(spark, warehouse).draft() as draft:
        modelling.build_star_schema(draft, Tables(spark, data_dir).staging, state)
        return draft.read("model_check_row_counts")


def build_dim_doctors(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish one cleaned row per NPI.

    Conflicting lines are deduplicated by keeping the provider's most frequent record as a whole, so
    joins to the dimension cannot duplicate claims.
    """
    records = dimensions.doctor_records(Tables(spark, data_dir).service_lines)
    return _publish_dimension(warehouse, "dim_doctors", records)


def build_dim_procedures(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish one row per procedure code, with its description, category and mean payment.

    The most frequent description is kept. The mean is unweighted and covers all parseable payments
    for the code, including those on lines excluded from the fact table.
    """
    records = dimensions.procedure_records(Tables(spark, data_dir).service_lines)
    return _publish_dimension(warehouse, "dim_procedures", records)


def build_dim_departments(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish one row per raw specialty, mapped to one of ten department buckets."""
    records = dimensions.department_records(Tables(spark, data_dir).service_lines)
    return _publish_dimension(warehouse, "dim_departments", records)


def build_dim_hospitals(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    state: str = rules.HOME_STATE,
) -> DataFrame:
    """Publish one row per hospital in a state, with a single compliance status.

    The status is the hospital's alphabetically last outcome, regardless of date. Use
    ``hospital_latest_status`` for the most recent one.
    """
    records = dimensions.hospital_records(Tables(spark, data_dir).enforcement, state)
    return _publish_dimension(warehouse, "dim_hospitals", records)


def build_dim_diagnoses(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish one row per diagnosis code, with its description and chapter.

    Duplicate codes keep the line that sorts first and are reported in
    ``dim_diagnoses_conflicts``.
    """
    records = dimensions.diagnosis_records(Tables(spark, data_dir).code_lines)
    return _publish_dimension(warehouse, "dim_diagnoses", records)


def build_fact_claims(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the fact table and its three dimensions; return the claims with natural keys.

    A line is loaded if it has an NPI, a procedure code, a specialty that maps to a department and
    no unparseable measure. All other lines are written to ``quarantined_lines``.
    """
    with Warehouse(spark, warehouse).draft() as draft:
        star = modelling.write_claims(draft, Tables(spark, data_dir).service_lines)
        return facts.with_natural_keys(star)


def staging_fact_reconciliation(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine lines rejected from the fact table; return line counts and amounts per reason.

    Each line has exactly one outcome, so the counts fully reconcile staging with the fact table.
    """
    with Warehouse(spark, warehouse).draft() as draft:
        return modelling.reconcile_lines(draft, Tables(spark, data_dir).service_lines)


def assign_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doctor_id`` surrogate key that a build assigns to each NPI."""
    lines = dimensions.provider_lines(Tables(spark, data_dir).service_lines)
    distinct_npis = lines.select("npi_number").distinct()
    return keys.assign_surrogate_key(distinct_npis, ["npi_number"], "doctor_id")


def write_star(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish a stored model to a warehouse unchanged; return each written table's row count.

    The hospital and diagnosis dimensions are included if present in the input. Nothing is published
    if a primary key is null or duplicated.
    """
    tables = Tables(spark, data_dir)
    names = [name for name in schemas.MODEL if name in STORED_NAMES or name in tables]
    with Warehouse(spark, warehouse).draft() as draft:
        written = modelling.write_star(
            draft, {name: tables.read_whole(name) for name in names}
        )
        return checks.model_row_counts(written)


def read_table(
    spark: SparkSession, data_dir: str, table: str = "fact_claims"
) -> DataFrame:
    """Read a full table from a directory or warehouse, including all published columns."""
    return Tables(spark, data_dir).read_whole(table)


def model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rows per table, providers per entity type and specialties per bucket."""
    return checks.stored_model_summary(Tables(spark, data_dir).star)


def model_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the fact table and in each dimension it references."""
    return checks.model_row_counts(Tables(spark, data_dir).star.by_table_name())


def providers_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers per entity type."""
    return checks.providers_by_entity(Tables(spark, data_dir).doctors)


def specialties_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count specialties per department bucket."""
    return checks.specialties_by_department(Tables(spark, data_dir).departments)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned claims for each foreign key of the fact table."""
    return checks.orphan_audit(Tables(spark, data_dir).star)


def _publish_dimension(
    warehouse: str | None, table: str, records: DataFrame
) -> DataFrame:
    with Warehouse(records.sparkSession, warehouse).draft() as draft:
        return modelling.build_dimension(draft, table, records)
