"""Streaming jobs for claims: running totals per specialty, and amount validation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitscope.functions.claims import total_amount, is_rejected, is_valid
from remitscope.functions.money import dollar_sum, dollar_sum_or_zero
from remitscope.functions.text import all_of, normalize_text
from remitscope.operators.grouping import union_all
from remitscope.plans.facts import parse_measure
from remitscope.plans.measures import collection_rate, provider_name
from remitscope.session import run_concurrently
from remitscope.sources.warehouse import Draft, Snapshot, Warehouse
from remitscope.streaming.runner import start_stream

KPI_TABLE = "specialty_kpis"
CLEANED_TABLE = "cleaned_claims"
QUARANTINE_TABLE = "quarantined_claims"


def specialty_kpis(lines: DataFrame) -> DataFrame:
    """Compute counts, amounts and collection rate per specialty from raw lines (batch or stream)."""
    required = ("total_services", "billed_amount", "paid_amount")
    parsed = lines.select(
        normalize_text("provider_type").alias("specialty"),
        *[parse_measure(name) for name in required],
    )
    is_usable = all_of(F.isnotnull(name) for name in required)
    totals = parsed.groupBy("specialty").agg(
        F.count_if(is_usable).alias("total_claims"),
        F.count_if(~is_usable).alias("unusable_lines"),
        dollar_sum_or_zero(F.when(is_usable, total_amount("billed_amount"))).alias(
            "total_billed"
        ),
        dollar_sum_or_zero(F.when(is_usable, total_amount("paid_amount"))).alias(
            "total_paid"
        ),
    )
    return totals.withColumn("collection_rate", collection_rate())


def start_specialty_kpis(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the specialty KPI table. State is one row per specialty."""

    def write_kpis(draft: Draft, totals: DataFrame) -> None:
        draft.write(KPI_TABLE, totals)

    return start_stream(
        specialty_kpis(lines), warehouse, KPI_TABLE, write_kpis, "complete", every
    )


def start_claim_audit(
    claims: DataFrame,
    doctors: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid claims to the cleaned table, and quarantine the rest with their ``verdict``."""
    verdict = (
        F.when(is_rejected(), "rejected")
        .when(is_valid(), "valid")
        .otherwise("incomplete")
    )
    providers = doctors.select(
        "doctor_id",
        "npi_number",
        provider_name().alias("provider_name"),
        F.lower("specialty").alias("specialty"),
    )

    def route_claims(draft: Draft, batch: DataFrame) -> None:
        audited_df = batch.withColumn("verdict", verdict).join(
            providers, "doctor_id", "left"
        )
        valid_df = audited_df.filter("verdict = 'valid'").select(
            *batch.columns, "specialty"
        )
        invalid_df = audited_df.filter("verdict != 'valid'")
        run_concurrently(
            draft.spark,
            [
                partial(draft.append, CLEANED_TABLE, valid_df),
                partial(draft.append, QUARANTINE_TABLE, invalid_df),
            ],
        )

    return start_stream(claims, warehouse, "claim_audit", route_claims, every=every)


def verdict_totals(snapshot: Snapshot) -> DataFrame:
    """Return the count and total paid of the claims written so far, per specialty and verdict."""
    cleaned = snapshot.read(CLEANED_TABLE).withColumn("verdict", F.lit("valid"))
    return (
        union_all([cleaned, snapshot.read(QUARANTINE_TABLE)])
        .groupBy("specialty", "verdict")
        .agg(
            F.count("*").alias("claims"),
            dollar_sum(total_amount("paid_amount")).alias("total_paid"),
        )
    )
