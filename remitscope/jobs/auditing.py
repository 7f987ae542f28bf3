"""Audit job: profile the fact table, record rejected claims and compare places of service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.functions.claims import is_rejected
from remitscope.operators import profiling
from remitscope.plans import audit
from remitscope.session import run_concurrently
from remitscope.sources.scratch import materialize, scratch_scope
from remitscope.sources.warehouse import Draft


def write_claims_audit(draft: Draft, claims: DataFrame) -> DataFrame:
    """Write each audit result as a table and return the summary by place of service."""

    def write_counts() -> None:
        totals_df = materialize(audit.compute_audit_totals(claims, "place_of_service"))
        draft.write_all(
            {
                "audit_rule_violations": audit.rule_violation_counts(totals_df),
                "audit_places": totals_df.select("place_of_service"),
                "audit_reconciliation": audit.cleaning_reconciliation(totals_df),
                "audit_rates_above_one": audit.count_rates_above_one(totals_df),
                "audit_place_summary": audit.place_of_service_summary(totals_df),
            }
        )

    def write_preview() -> None:
        preview_df = claims.drop(audit.RESERVED_COLUMN)
        draft.write("audit_preview", profiling.preview(preview_df, "claim_id"))

    def write_flagged_claims() -> None:
        is_placeholder = F.col("billed_amount") == F.lit(audit.PLACEHOLDER_CHARGE)
        flagged_df = materialize(claims.filter(is_rejected() | is_placeholder))
        draft.write_all(
            {
                "rejected_claims": audit.rejected_claims(flagged_df),
                "audit_placeholder_charges": audit.sentinel_rows(
                    audit.filter_valid_claims(flagged_df)
                ),
            }
        )

    def write_duplicate_counts() -> None:
        draft.write("audit_repeats", audit.duplicate_counts(claims))

    def write_statistics() -> None:
        column_stats_df = materialize(profiling.summarize_columns(claims))
        draft.write_all(
            {
                "audit_profile": profiling.profile_table(claims, column_stats_df),
                "audit_statistics": audit.describe_claims(claims, column_stats_df),
            }
        )

    steps = [
        write_statistics,
        write_duplicate_counts,
        write_counts,
        write_flagged_claims,
        write_preview,
    ]
    with scratch_scope(draft.spark):
        run_concurrently(draft.spark, steps)
    return draft.read("audit_place_summary")
