"""Apply corrections to the warehouse's fact table and department totals.

Each batch is stored as a merge-on-read amendment, without reading or rewriting the fact table's
files. Two auxiliary tables support this. ``correction_history`` stores each correction once, making
merges idempotent and independent of batch order. ``superseded_claims`` tracks the original claims
removed by compaction along with their ``hospital_id``, which corrections do not carry but a later
correction may need to restore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope import schemas
from remitscope.operators.joins import filter_new_keys
from remitscope.plans import corrections as plans
from remitscope.sources.scratch import materialize
from remitscope.sources.warehouse import ConflictError, Draft, Snapshot

FACT_TABLE = "fact_claims"
HISTORY_TABLE = "correction_history"
SUPERSEDED_TABLE = "superseded_claims"


def prepare_fact_for_merge(draft: Draft, base_claims: DataFrame) -> None:
    """Prepare the fact table for merging, initializing it from ``base_claims`` if it is missing."""
    if FACT_TABLE not in draft:
        draft.write(FACT_TABLE, base_claims)
    _require_single_year_fact(draft)
    draft.add_column(FACT_TABLE, schemas.FEEDS["claim_corrections"]["correction_id"])
    draft.declare(HISTORY_TABLE, schemas.FEEDS["claim_corrections"])
    draft.declare(
        SUPERSEDED_TABLE,
        schemas.table_schema(claim_id=schemas.ID, hospital_id=schemas.ID),
    )


def merge_corrections(draft: Draft, corrections: DataFrame) -> None:
    """Apply inserts, updates and deletes to a fact table set up by :func:`prepare_fact_for_merge`."""
    _require_single_year_fact(draft)
    new_corrections_df = filter_new_keys(
        corrections.distinct(), draft.read(HISTORY_TABLE), ["correction_id"]
    )
    claim_ids_df = materialize(
        draft.append(HISTORY_TABLE, new_corrections_df).select("claim_id").distinct()
    )
    candidates_df = draft.read(HISTORY_TABLE).join(
        claim_ids_df, "claim_id", "left_semi"
    )
    restated_df = plans.restated_claims(candidates_df, draft.read(SUPERSEDED_TABLE))
    draft.amend(FACT_TABLE, claim_ids_df, restated_df, inherited=["hospital_id"])


def compact_table(draft: Draft, table: str) -> None:
    """Compact a table so that reads no longer merge multiple directories or amendments."""
    if (
        table == FACT_TABLE
        and SUPERSEDED_TABLE in draft
        and "correction_id" in draft.schema(FACT_TABLE).names
    ):
        draft.write(SUPERSEDED_TABLE, _get_superseded_claims(draft))
    draft.compact(table)


def get_claim_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return the outcome of each claim referenced by a merged correction."""
    return plans.claim_outcomes(
        snapshot.read(HISTORY_TABLE), _get_superseded_claims(snapshot)
    )


def get_uncorrected_fact(snapshot: Snapshot) -> DataFrame:
    """Return the fact table as it was before any corrections were applied."""
    claims_df = snapshot.unamended(FACT_TABLE)
    _require_single_year_fact(snapshot)
    if snapshot.stamp(SUPERSEDED_TABLE):
        raise ConflictError(
            f"Compaction dropped the uncorrected claims of {snapshot.location}"
        )
    return claims_df


def refresh_department_totals(
    draft: Draft, base_claims: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Incrementally update ``department_totals``; return the totals and their cumulative change.

    The full fact table is aggregated only on the first run. ``counted_corrections`` tracks the
    latest correction applied per claim, so replayed or stale corrections have no effect.
    """
    is_first_run = "department_totals" not in draft
    draft.declare(
        "counted_corrections", plans.get_latest_corrections(corrections).schema
    )
    applied_df = draft.read("counted_corrections")
    candidates_df = applied_df.unionByName(corrections.select(*applied_df.columns))
    outputs = {"counted_corrections": plans.get_latest_corrections(candidates_df)}
    if is_first_run:
        outputs["stored_department_totals"] = plans.department_totals(base_claims)
    latest_df = draft.write_all(outputs)["counted_corrections"]

    base_totals_df = draft.read("stored_department_totals")
    totals_df = base_totals_df if is_first_run else draft.read("department_totals")
    totals_df = plans.update_department_totals(
        totals_df, base_claims, applied_df, latest_df
    )
    return plans.department_changes(
        base_totals_df, draft.write("department_totals", totals_df)
    )


def _get_superseded_claims(snapshot: Snapshot) -> DataFrame:
    """Return ``claim_id, hospital_id`` for all original claims replaced or deleted by corrections."""
    original_df = snapshot.unamended(FACT_TABLE).filter(F.isnull("correction_id"))
    superseded_df = original_df.join(
        snapshot.read(HISTORY_TABLE), "claim_id", "left_semi"
    )
    return snapshot.read(SUPERSEDED_TABLE).union(
        superseded_df.select("claim_id", "hospital_id")
    )


def _require_single_year_fact(snapshot: Snapshot) -> None:
    if "service_year" in snapshot.schema(FACT_TABLE).names:
        raise ConflictError(
            "Corrections name no service year, and the ids of their new claims could hit those of "
            "an appended release. Apply them before appending it."
        )
