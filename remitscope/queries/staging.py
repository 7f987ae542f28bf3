"""Data quality checks on the staging tables, and queries that run individual cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitscope import rules, schemas
from remitscope.operators import cleaning
from remitscope.plans import dimensions, enforcement, facts
from remitscope.plans import staging_checks as checks
from remitscope.sources.tables import Tables


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, missing and distinct keys and maximum code line length in one row."""
    return checks.load_summary(Tables(spark, data_dir).staging)


def staging_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per source."""
    return checks.staging_row_counts(Tables(spark, data_dir).staging)


def missing_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count service lines with a missing NPI."""
    return checks.missing_key_count(Tables(spark, data_dir).service_lines)


def distinct_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of providers and procedures in the service lines."""
    return checks.distinct_key_counts(Tables(spark, data_dir).service_lines)


def action_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each enforcement action before filtering."""
    return checks.action_distribution(Tables(spark, data_dir).enforcement)


def longest_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum diagnosis line length in bytes."""
    return checks.max_line_length(Tables(spark, data_dir).code_lines)


def staging_width_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit staging columns against their declared widths for values a target would truncate."""
    return checks.width_audit(Tables(spark, data_dir).staging)


def check_keys(
    spark: SparkSession, data_dir: str, state: str = rules.HOME_STATE
) -> DataFrame:
    """Count violations of the dimensions' unique and not-null constraints in the raw rows.

    A build resolves these violations automatically; this reports them in advance. Unique violations
    are counted by key, and not-null violations by row.
    """
    return checks.key_violations(Tables(spark, data_dir).staging, state)


def provider_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicting attribute values across each provider's service lines.

    Returns one row per provider, attribute and value for a data steward to resolve. Differences in
    case or in leading and trailing spaces are ignored.
    """
    return checks.provider_attribute_conflicts(Tables(spark, data_dir).service_lines)


def repeated_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact or conflicting duplicate lines by provider, procedure and place of service.

    The source should have one line per key, but the fact table is not deduplicated. ``n_versions``
    is 1 for exact duplicates.
    """
    return checks.repeated_service_lines(Tables(spark, data_dir).service_lines)


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out null and empty diagnosis lines."""
    return cleaning.drop_blank_lines(Tables(spark, data_dir).code_lines, "raw_line")


def split_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty diagnosis line with its parsed code and description."""
    return dimensions.diagnosis_lines(Tables(spark, data_dir).code_lines)


def classify_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ICD-10 chapter to each diagnosis line based on its first character."""
    return dimensions.add_chapter(Tables(spark, data_dir).code_lines)


def clean_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four service line amounts as decimals; unparseable values become null."""
    amount_columns = [facts.MEASURE_SOURCES[name] for name in schemas.CLAIM_AMOUNTS]
    lines = Tables(spark, data_dir).service_lines.select(
        "npi", "hcpcs_code", *amount_columns
    )
    return cleaning.clean_currency(lines, amount_columns)


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the two service line counts as integers; unparseable values become null."""
    lines = Tables(spark, data_dir).service_lines.select(
        "npi", "hcpcs_code", *schemas.CLAIM_COUNTS
    )
    return cleaning.clean_counts(lines, schemas.CLAIM_COUNTS)


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the hospital name, address and city of each enforcement action."""
    actions = Tables(spark, data_dir).enforcement
    return cleaning.trim_columns(actions, ["hosp_name", "hosp_address", "city"])


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count service lines by entity code and drug flag, and add the decoded labels."""
    counts = (
        Tables(spark, data_dir)
        .service_lines.groupBy("entity_code", "hcpcs_drug_ind")
        .count()
    )
    labelled = dimensions.add_procedure_category(dimensions.add_entity_type(counts))
    return labelled.withColumnRenamed("count", "n_lines")


def classify_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count service lines by raw specialty value, and add the department bucket."""
    specialty_counts = (
        Tables(spark, data_dir).service_lines.groupBy("provider_type").count()
    )
    classified = dimensions.add_department_type(specialty_counts, "provider_type")
    return classified.withColumnRenamed("count", "n_lines")


def filter_enforcement(
    spark: SparkSession, data_dir: str, state: str = rules.HOME_STATE
) -> DataFrame:
    """Return the enforcement actions in ``state`` that have a recognised outcome."""
    return enforcement.filter_enforcement(Tables(spark, data_dir).enforcement, state)
