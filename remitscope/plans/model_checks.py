"""Data quality checks for the star schema: row counts, label distributions and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.operators.grouping import count_ignoring_case, row_counts, union_all
from remitscope.operators.keys import check_foreign_keys
from remitscope.sources.tables import STORED_NAMES, Star


def model_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each named table."""
    return row_counts(tables, "tbl", "rows_loaded")


def providers_by_entity(doctors: DataFrame) -> DataFrame:
    """Count providers by entity type."""
    return count_ignoring_case(doctors, "entity_type", "providers")


def specialties_by_department(departments: DataFrame) -> DataFrame:
    """Count specialties by department type, sorted by descending count."""
    counts = count_ignoring_case(departments, "department_type", "specialties")
    return counts.orderBy(F.desc("specialties"))


def hospitals_by_compliance(hospitals: DataFrame) -> DataFrame:
    """Count hospital dimension rows by compliance status."""
    return count_ignoring_case(hospitals, "compliance_status", "hospitals")


def orphan_audit(star: Star) -> DataFrame:
    """Check each fact table foreign key for claims with no matching dimension row."""
    dimensions = {
        "doctor_id": star.doctors,
        "procedure_id": star.procedures,
        "department_id": star.departments,
    }
    return check_foreign_keys(star.claims, dimensions)


def stored_model_summary(star: Star) -> DataFrame:
    """Combine table row counts and label counts into one ``check_name, label, n`` DataFrame."""
    stored_tables = {
        STORED_NAMES[name]: df for name, df in star.by_table_name().items()
    }
    checks = {
        "rows": model_row_counts(stored_tables),
        "providers_by_entity": providers_by_entity(star.doctors),
        "specialties_by_department": specialties_by_department(star.departments),
    }
    return union_all(
        df.toDF("label", "n").select(F.lit(name).alias("check_name"), "*")
        for name, df in checks.items()
    )
