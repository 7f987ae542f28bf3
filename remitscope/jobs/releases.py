"""Incrementally load a yearly release into an existing model.

Each job copies the stored tables into the warehouse on its first run and updates that copy.
Jobs are idempotent: rerunning one with the same release changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope import schemas
from remitscope.jobs.modelling import CLAIM_DIMENSIONS, MODEL_KEYS
from remitscope.operators.cleaning import conform_to_schema
from remitscope.operators.keys import max_surrogate_key
from remitscope.plans import dimensions, facts, releases
from remitscope.session import run_concurrently
from remitscope.sources.scratch import materialize, scratch_scope
from remitscope.sources.tables import Star
from remitscope.sources.warehouse import Draft

FACT_TABLE = "fact_claims"
YEARLY_QUARANTINE_TABLE = "quarantined_lines_by_year"


def upsert_doctors(draft: Draft, stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert a release's providers into ``dim_doctors``; return each row with its merge outcome."""
    return _upsert(draft, "dim_doctors", stored, lines, releases.merge_doctors)


def upsert_procedures(draft: Draft, stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert a release's codes into ``dim_procedures``; return each row with its merge outcome."""
    return _upsert(draft, "dim_procedures", stored, lines, releases.merge_procedures)


def update_doctor_history(
    draft: Draft,
    stored: DataFrame,
    lines: DataFrame,
    stored_year: int,
    release_year: int,
) -> DataFrame:
    """Apply a release to ``doctor_history``. Releases must be applied in chronological order."""
    if release_year < draft.marks.get("doctor_history.year", stored_year + 1):
        raise ValueError(f"The history is already beyond {release_year}")
    if "doctor_history" not in draft:
        draft.write("doctor_history", releases.initialize_history(stored, stored_year))
    incoming_df = materialize(
        dimensions.doctor_records(lines, releases.TRACKED_ATTRIBUTES)
    )
    draft.marks["doctor_history.year"] = release_year
    history_df = releases.update_history(
        draft.read("doctor_history"), incoming_df, release_year
    )
    return draft.write("doctor_history", history_df)


def append_release(
    draft: Draft, stored: Star, lines: DataFrame, stored_year: int, release_year: int
) -> DataFrame:
    """Write a release as a ``service_year`` partition of the fact table and return the full table.

    Each year is a separate partition, so loading or overwriting one does not rewrite the others.
    """

    def with_service_year(df: DataFrame, year: int) -> DataFrame:
        return df.withColumn("service_year", F.lit(year))

    def backfill_service_year() -> None:
        claims_df = draft.get(FACT_TABLE, stored.claims)
        if "service_year" not in claims_df.columns:
            draft.leave_out(FACT_TABLE)
            claims_df = with_service_year(
                conform_to_schema(claims_df, schemas.MODEL[FACT_TABLE]), stored_year
            )
            draft.append(FACT_TABLE, claims_df, stored_year)

    if release_year == stored_year:
        raise ValueError(f"A release of {release_year} would replace the stored claims")
    tables = stored.by_table_name()
    steps = [
        partial(_extend_dimension, draft, t, tables[t], lines) for t in CLAIM_DIMENSIONS
    ]
    with scratch_scope(draft.spark):
        _, *lookups = run_concurrently(draft.spark, [backfill_service_year, *steps])
        for table in (FACT_TABLE, YEARLY_QUARANTINE_TABLE):
            draft.leave_out(table, release_year)
        claims_df = facts.fact_claims(
            lines, *lookups, max_surrogate_key(draft.read(FACT_TABLE), "claim_id")
        )
        is_loaded = F.col("outcome") == facts.LOADED
        invalid_df = draft.append_where(
            FACT_TABLE,
            with_service_year(claims_df, release_year),
            is_loaded,
            release_year,
        )
    quarantined_df = with_service_year(
        facts.quarantined_lines(invalid_df), release_year
    )
    draft.append(YEARLY_QUARANTINE_TABLE, quarantined_df, release_year)
    return draft.read(FACT_TABLE)


def _upsert(
    draft: Draft,
    table: str,
    stored: DataFrame,
    lines: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    current_df, incoming_df = _get_current_and_incoming(draft, table, stored, lines)
    merged_df = draft.write(f"{table}_merge", merge_fn(current_df, incoming_df))
    draft.write(table, conform_to_schema(merged_df, schemas.MODEL[table]))
    return merged_df


def _extend_dimension(
    draft: Draft, table: str, stored: DataFrame, lines: DataFrame
) -> DataFrame:
    """Append a release's new dimension rows and return the natural-to-surrogate key lookup."""
    surrogate_key, (natural_key,), _ = MODEL_KEYS[table]
    current_df, incoming_df = _get_current_and_incoming(draft, table, stored, lines)
    new_rows_df = releases.build_new_dimension_rows(
        current_df, incoming_df, natural_key, surrogate_key
    )
    draft.append(table, conform_to_schema(new_rows_df, schemas.MODEL[table]))
    return materialize(
        releases.build_key_lookup(draft.read(table), natural_key, surrogate_key)
    )


def _get_current_and_incoming(
    draft: Draft, table: str, stored: DataFrame, lines: DataFrame
) -> list[DataFrame]:
    """Return the current dimension (initialized from ``stored`` if missing) and incoming records."""
    return run_concurrently(
        draft.spark,
        [
            lambda: draft.read(table) if table in draft else draft.write(table, stored),
            lambda: materialize(CLAIM_DIMENSIONS[table](lines)),
        ],
    )
