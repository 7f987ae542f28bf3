"""Data quality checks on the raw staging tables: load completeness and model constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope import rules, schemas
from remitscope.functions.text import is_non_empty, normalize_text
from remitscope.operators import profiling
from remitscope.operators.cleaning import lower_columns
from remitscope.operators.grouping import (
    count_ignoring_case,
    row_counts,
    concat_single_rows,
    sum_by,
    union_all,
)
from remitscope.operators.joins import join_to_aggregate
from remitscope.operators.keys import check_keys
from remitscope.plans.dimensions import (
    PROVIDER_COLUMNS,
    diagnosis_lines,
    provider_lines,
)
from remitscope.plans.enforcement import filter_enforcement
from remitscope.sources.tables import Staging


def staging_row_counts(staging: Staging) -> DataFrame:
    """Return the row count for each source."""
    return row_counts(staging._asdict(), "source", "total_rows")


def missing_key_count(lines: DataFrame) -> DataFrame:
    """Count service lines with a null or empty NPI."""
    return lines.agg(F.count_if(~is_non_empty("npi")).alias("missing_npi"))


def distinct_key_counts(lines: DataFrame) -> DataFrame:
    """Return exact distinct counts of the raw NPI and HCPCS code strings, ignoring case."""
    return lines.agg(
        F.count_distinct(F.lower("npi")).alias("unique_providers"),
        F.count_distinct(F.lower("hcpcs_code")).alias("unique_procedures"),
    )


def action_distribution(actions: DataFrame) -> DataFrame:
    """Count rows per enforcement action, including unrecognised ones, most frequent first."""
    return count_ignoring_case(actions, "action", "cnt").orderBy(F.desc("cnt"))


def max_line_length(code_lines: DataFrame) -> DataFrame:
    """Return the maximum diagnosis line length in UTF-8 bytes."""
    return profiling.max_byte_length(code_lines, "raw_line", "longest_line")


def load_summary(staging: Staging) -> DataFrame:
    """Combine the scalar load metrics into a single row."""
    return concat_single_rows(
        *[
            df.agg(F.count("*").alias(f"{name}_rows"))
            for name, df in staging._asdict().items()
        ],
        missing_key_count(staging.medicare),
        distinct_key_counts(staging.medicare),
        max_line_length(staging.icd10),
    )


def width_audit(staging: Staging) -> DataFrame:
    """Check every staging column against its declared width."""
    return union_all(
        profiling.audit_column_widths(df, schemas.STAGING_WIDTHS[table]).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, df in staging.by_table_name().items()
    )


def key_violations(staging: Staging, state: str = rules.HOME_STATE) -> DataFrame:
    """Count the dimension constraint violations that would occur without conflict resolution."""
    lines = staging.medicare
    providers = provider_lines(_distinct_variants(lines, ["npi", *PROVIDER_COLUMNS]))
    procedures = _distinct_variants(
        lines, ["hcpcs_code", "hcpcs_desc", "hcpcs_drug_ind"]
    )
    departments = lines.selectExpr("provider_type AS department_name")
    actions = filter_enforcement(staging.hospitals, state)
    hospitals = actions.selectExpr("hosp_name AS hospital_name")
    return union_all(
        [
            check_keys(providers, unique=["npi_number"]),
            check_keys(procedures, unique=["hcpcs_code"]),
            check_keys(diagnosis_lines(staging.icd10), unique=["icd10_code"]),
            check_keys(departments, required=["department_name"]),
            check_keys(hospitals, required=["hospital_name"]),
        ]
    )


def provider_attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Return each provider's conflicting attribute values with their line counts.

    Only the few providers with more than one distinct record are unpivoted by attribute.
    """
    provider_variants = (
        provider_lines(lines)
        .groupBy(
            "npi_number",
            *[normalize_text(name).alias(name) for name in PROVIDER_COLUMNS],
        )
        .agg(F.count("*").alias("n_lines"))
    )
    attribute_values = _filter_conflicting_keys(
        provider_variants, ["npi_number"]
    ).unpivot(
        ["npi_number", "n_lines"],
        list(PROVIDER_COLUMNS),
        "attribute",
        "attribute_value",
    )
    value_counts = sum_by(
        attribute_values, ["npi_number", "attribute", "attribute_value"], ["n_lines"]
    )
    return _filter_conflicting_keys(value_counts, ["npi_number", "attribute"])


def repeated_service_lines(lines: DataFrame) -> DataFrame:
    """Find duplicate (provider, procedure, place) keys, with total and distinct line counts.

    Only duplicate candidates are shuffled and compared on all columns.
    """
    grain = ["npi_number", "hcpcs_code", "place_of_service"]
    row_struct = F.struct(*schemas.STAGING["staging_medicare"].names)
    keyed_lines = provider_lines(lines.filter(is_non_empty("hcpcs_code"))).select(
        "npi_number",
        *[F.lower(name).alias(name) for name in grain[1:]],
        row_struct.alias("line"),
    )
    return (
        profiling.find_duplicate_candidates(keyed_lines, grain)
        .groupBy(*grain)
        .agg(
            F.count("*").alias("n_lines"), F.count_distinct("line").alias("n_versions")
        )
        .filter("n_lines > 1")
    )


def _distinct_variants(lines: DataFrame, columns: list[str]) -> DataFrame:
    return lower_columns(lines.select(*columns), columns).distinct()


def _filter_conflicting_keys(
    line_counts: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Keep rows whose key appears in multiple rows, detected by ``sum(n_lines) > max(n_lines)``."""
    conflict_flags = line_counts.groupBy(*key_columns).agg(
        (F.sum("n_lines") > F.max("n_lines")).alias("contested")
    )
    return join_to_aggregate(
        line_counts, conflict_flags.filter("contested").drop("contested"), key_columns
    )
