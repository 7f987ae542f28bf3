"""Entry points for incremental updates to the stored model: yearly releases and corrections.

Jobs that take a warehouse need the stored tables in ``data_dir`` only if the warehouse lacks them.
Once a model is published, ``data_dir`` only needs the release or the corrections feed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from remitscope.jobs import corrections as correction_jobs
from remitscope.jobs import releases as release_jobs
from remitscope.plans import corrections, releases
from remitscope.plans.measures import claim_totals
from remitscope.sources.tables import Star, Tables
from remitscope.sources.warehouse import Warehouse

# Neither the stored fact table nor a release records its service year.
STORED_YEAR = 2023
RELEASE_YEAR = 2024


def upsert_dim_doctors(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert a release's providers into the dimension, preserving the keys that claims reference.

    No rows are deleted. Each is labelled ``inserted``, ``updated``, ``unchanged`` or ``absent``
    (not in the release). The upsert is idempotent.
    """
    tables = Tables(spark, data_dir)
    with Warehouse(spark, warehouse).draft() as draft:
        stored = tables.read_unless_in(draft, "dim_doctors")
        merged = release_jobs.upsert_doctors(draft, stored, tables.service_lines)
        return merged.drop(
            "gender"
        )  # Releases do not include gender, so omit it from the result.


def upsert_dim_procedures(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert a release's procedure codes into the dimension, preserving its surrogate keys.

    No rows are deleted. Each is labelled ``inserted``, ``refreshed`` or ``absent`` (not in the
    release). The upsert is idempotent.
    """
    tables = Tables(spark, data_dir)
    with Warehouse(spark, warehouse).draft() as draft:
        stored = tables.read_unless_in(draft, "dim_procedures")
        return release_jobs.upsert_procedures(draft, stored, tables.service_lines)


def doctor_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    stored_year: int = STORED_YEAR,
    release_year: int = RELEASE_YEAR,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each provider's specialty and location.

    This lets each year's claims be reported where they were billed. A provider who is missing from
    the release keeps their current version.
    """
    tables = Tables(spark, data_dir)
    with Warehouse(spark, warehouse).draft() as draft:
        stored = (
            tables.doctors if "dim_doctors" in tables else draft.read("dim_doctors")
        )
        return release_jobs.update_doctor_history(
            draft, stored, tables.service_lines, stored_year, release_year
        )


def append_release(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    stored_year: int = STORED_YEAR,
    release_year: int = RELEASE_YEAR,
) -> DataFrame:
    """Append or reload a year's service lines in the fact table and return yearly totals.

    New dimension members are inserted and existing keys are preserved. Lines that cannot be
    converted to claims go to ``quarantined_lines_by_year``. The year is published atomically.
    """
    tables = Tables(spark, data_dir)
    with Warehouse(spark, warehouse).draft() as draft:
        stored = Star.from_tables(partial(tables.read_unless_in, draft))
        claims = release_jobs.append_release(
            draft, stored, tables.service_lines, stored_year, release_year
        )
        return claim_totals(claims, "service_year")


def procedure_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each procedure's year-over-year payment change into volume and price effects.

    The volume effect is the change in services times the earlier year's mean payment, and the
    price effect is the remainder. Both are null for new and dropped codes.
    """
    tables = Tables(spark, data_dir)
    return releases.procedure_yearly_trend(
        tables.service_lines, tables.claims, tables.procedures
    )


def provider_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers per specialty who stayed, left, arrived or switched between two years."""
    tables = Tables(spark, data_dir)
    return releases.provider_turnover(tables.service_lines, tables.doctors)


def apply_claim_corrections(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into a copy of the fact table and return its rows.

    The latest correction by event time takes precedence, regardless of arrival order. Replaying
    the feed or applying it in out-of-order batches gives the same result.
    """
    tables = Tables(spark, data_dir)
    with Warehouse(spark, warehouse).draft() as draft:
        correction_jobs.prepare_fact_for_merge(
            draft, tables.read_unless_in(draft, correction_jobs.FACT_TABLE)
        )
        correction_jobs.merge_corrections(draft, tables.corrections)
        return draft.read(correction_jobs.FACT_TABLE)


def refresh_department_totals(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally refresh department totals from the corrected claims and report the changes.

    The result matches a full recomputation over the corrected fact table, and the refresh is
    idempotent.
    """
    tables = Tables(spark, data_dir)
    with Warehouse(spark, warehouse).draft() as draft:
        has_claims = correction_jobs.FACT_TABLE in tables
        stored = (
            tables.claims if has_claims else correction_jobs.get_uncorrected_fact(draft)
        )
        return correction_jobs.refresh_department_totals(
            draft, stored, tables.corrections
        )


def month_end_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time headline totals as of each month end.

    Each month includes the corrections received by its end, in UTC. The last month's totals match
    the fully corrected fact table.
    """
    tables = Tables(spark, data_dir)
    return corrections.month_end_restatements(tables.claims, tables.corrections)
