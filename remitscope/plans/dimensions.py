"""Clean and deduplicate staging rows to one record per natural key for the five dimensions.

Surrogate keys are assigned later. Where source rows can conflict, ``versions`` holds the number of
distinct candidate records for the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope import rules
from remitscope.functions.money import rounded_quotient
from remitscope.functions.parsing import is_npi
from remitscope.functions.text import is_non_empty
from remitscope.operators import cleaning
from remitscope.operators.grouping import most_frequent_record, count_ignoring_case
from remitscope.plans.enforcement import filter_enforcement, outcome_rank

# Provider attributes, in the order used to break ties between conflicting records.
DOCTOR_ATTRIBUTES = (
    "first_name",
    "last_name",
    "specialty",
    "credentials",
    "city",
    "state",
    "entity_type",
)
# The staging columns that DOCTOR_ATTRIBUTES are derived from.
PROVIDER_COLUMNS = (
    "first_name",
    "last_name",
    "provider_type",
    "credentials",
    "city",
    "state",
    "entity_code",
)


def add_entity_type(df: DataFrame) -> DataFrame:
    """Decode ``entity_code`` into an ``entity_type`` column."""
    labels = rules.ENTITY_TYPES
    default = rules.DEFAULT_ENTITY_TYPE
    return cleaning.decode_codes(df, "entity_code", labels, default, into="entity_type")


def add_procedure_category(df: DataFrame) -> DataFrame:
    """Decode ``hcpcs_drug_ind`` into a ``category`` column."""
    labels = rules.PROCEDURE_CATEGORIES
    default = rules.DEFAULT_PROCEDURE_CATEGORY
    return cleaning.decode_codes(df, "hcpcs_drug_ind", labels, default, into="category")


def add_department_type(df: DataFrame, specialty: str) -> DataFrame:
    """Add ``department_type`` by classifying the given specialty column."""
    department_rules = rules.DEPARTMENT_RULES
    default = rules.DEFAULT_DEPARTMENT
    return cleaning.classify_by_rules(
        df, specialty, department_rules, default, into="department_type"
    )


def add_chapter(df: DataFrame) -> DataFrame:
    """Add the diagnosis chapter of ``raw_line`` as ``category``."""
    chapters = rules.DIAGNOSIS_CHAPTERS
    default = rules.DEFAULT_DIAGNOSIS_CHAPTER
    return cleaning.classify_by_prefix(
        df, "raw_line", chapters, default, into="category"
    )


def provider_lines(lines: DataFrame) -> DataFrame:
    """Filter to service lines with a parseable NPI and add it as ``npi_number``."""
    return lines.filter(is_npi("npi")).withColumn(
        "npi_number", F.col("npi").try_cast("bigint")
    )


def doctor_records(
    lines: DataFrame, attributes: tuple[str, ...] = DOCTOR_ATTRIBUTES
) -> DataFrame:
    """Build one record per NPI from its most frequent combination of ``attributes``."""
    candidates = provider_lines(lines).withColumnRenamed("provider_type", "specialty")
    candidates = cleaning.trim_columns(
        candidates, ["first_name", "last_name", "specialty", "credentials", "city"]
    )
    return most_frequent_record(add_entity_type(candidates), "npi_number", attributes)


def procedure_records(lines: DataFrame) -> DataFrame:
    """Return each procedure code with its most frequent description and unweighted mean payment."""
    # Aggregate first so that text is cleaned once per raw variant instead of once per line.
    variants = (
        cleaning.clean_currency(
            lines.filter(is_non_empty("hcpcs_code")), ["avg_payment_amount"]
        )
        .groupBy(
            "hcpcs_code", F.col("hcpcs_desc").alias("description"), "hcpcs_drug_ind"
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("avg_payment_amount").alias("payments"),
            F.count("avg_payment_amount").alias("n_payments"),
        )
    )
    variants = add_procedure_category(cleaning.trim_columns(variants, ["description"]))
    records = most_frequent_record(
        variants.withColumn("code", F.lower("hcpcs_code")),
        "code",
        ["description", "category"],
        sums=["payments", "n_payments"],
        least=["hcpcs_code"],
        weight="n_lines",
    )
    avg_payment = rounded_quotient(F.col("payments"), F.col("n_payments"), 2).cast(
        "decimal(12,2)"
    )
    return records.select(
        "hcpcs_code",
        "description",
        "category",
        avg_payment.alias("avg_medicare_payment"),
        "versions",
    )


def department_records(lines: DataFrame) -> DataFrame:
    """Build one record per raw, untrimmed specialty, with its line count and department type."""
    specialties = lines.select(F.col("provider_type").alias("department_name")).dropna()
    specialty_counts = count_ignoring_case(specialties, "department_name", "n_lines")
    return add_department_type(specialty_counts, "department_name")


def hospital_records(actions: DataFrame, state: str = rules.HOME_STATE) -> DataFrame:
    """Build one record per hospital in ``state``, with its highest-ranked outcome from any date."""
    state_actions = filter_enforcement(actions, state).filter(F.isnotnull("hosp_name"))
    state_actions = state_actions.withColumnsRenamed(
        {"hosp_name": "hospital_name", "hosp_address": "address"}
    )
    natural_key = ["hospital_name", "address", "city"]
    top_ranked_action = F.max(F.struct(outcome_rank(), "action"))["action"]
    return (
        cleaning.trim_columns(state_actions, natural_key)
        .groupBy(*[F.lower(name) for name in natural_key])
        .agg(
            *[F.min(name).alias(name) for name in (*natural_key, "state")],
            top_ranked_action.alias("compliance_status"),
        )
        .select(*natural_key, "state", "compliance_status")
    )


def diagnosis_lines(code_lines: DataFrame) -> DataFrame:
    """Parse the non-blank diagnosis lines into code and description."""
    non_blank_lines = cleaning.drop_blank_lines(code_lines, "raw_line")
    return cleaning.split_fixed_width(
        non_blank_lines, "raw_line", rules.DIAGNOSIS_LAYOUT
    )


def diagnosis_records(code_lines: DataFrame) -> DataFrame:
    """Build one record per diagnosis code from its lexicographically smallest line.

    ``versions`` is the number of source lines for the code.
    """
    deduplicated = (
        diagnosis_lines(code_lines)
        .groupBy(F.lower("icd10_code"))
        .agg(F.min("raw_line").alias("raw_line"), F.count("*").alias("versions"))
    )
    records = add_chapter(diagnosis_lines(deduplicated))
    return records.select("icd10_code", "description", "category", "versions")
