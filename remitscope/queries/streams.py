"""Run the streaming jobs until all available files in ``data_dir`` are processed.

When rerun with the same ``warehouse``, a job resumes from its checkpoint and reads only new files.
To run a job continuously, start it from :mod:`remitscope.streaming` with a trigger interval.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from remitscope.jobs.corrections import get_claim_outcomes
from remitscope.sources.tables import Tables, read_stream
from remitscope.sources.warehouse import Warehouse
from remitscope.streaming import claims, corrections, enforcement, ingest


def stream_file_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load delivered files into staging, deduplicated by content; return the ledger summary.

    Content is identified by its SHA-256 hash, so a file redelivered under a new id only increments
    its delivery count.
    """
    target = Warehouse(spark, warehouse)
    deliveries = read_stream(spark, data_dir, "source_files")
    ingest.start_file_ingest(deliveries, target).awaitTermination()
    return ingest.summarize_ledger(target.read(ingest.LEDGER_TABLE))


def stream_specialty_kpis(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally update claim counts, amounts and collection rate per specialty from raw lines.

    Lines with an unparseable service count, charge or payment are counted as unusable.
    """
    target = Warehouse(spark, warehouse)
    lines = read_stream(spark, data_dir, "staging_medicare")
    claims.start_specialty_kpis(lines, target).awaitTermination()
    return target.read(claims.KPI_TABLE)


def stream_claim_audit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate claims and quarantine invalid ones; return totals per specialty and verdict.

    Valid claims are appended to ``cleaned_claims``. Claims marked ``rejected`` or ``incomplete``
    (missing an amount) are written to ``quarantined_claims`` with their provider.
    """
    target = Warehouse(spark, warehouse)
    stream = read_stream(spark, data_dir, "fact_claims")
    claims.start_claim_audit(
        stream, Tables(spark, data_dir).doctors, target
    ).awaitTermination()
    return claims.verdict_totals(target.snapshot())


def stream_apply_corrections(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge corrections into a copy of the fact table; return each corrected claim's outcome.

    There is no cutoff for late-arriving corrections, and an older one never overwrites a newer one.
    """
    target = Warehouse(spark, warehouse)
    feed = read_stream(spark, data_dir, "claim_corrections")
    initial_claims = Tables(spark, data_dir).read_unless_in(
        target.snapshot(), "fact_claims"
    )
    corrections.start_apply_corrections(feed, initial_claims, target).awaitTermination()
    return get_claim_outcomes(target.snapshot())


def stream_daily_corrections(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count total, late-arriving and invalid corrections per day.

    Each correction is counted once, on the UTC date of its event time. It is late if it arrives
    more than 24 hours after its event time.
    """
    target = Warehouse(spark, warehouse)
    feed = read_stream(spark, data_dir, "claim_corrections")
    corrections.start_daily_counts(feed, target).awaitTermination()
    return target.read(corrections.DAILY_COUNTS_TABLE)


def stream_correction_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Group each provider's corrections into rebilling sessions.

    An inactivity gap over ``gap_minutes`` ends a session. A late correction can merge two sessions.
    """
    target = Warehouse(spark, warehouse)
    feed = read_stream(spark, data_dir, "claim_corrections")
    corrections.start_sessions(
        feed, target, timedelta(minutes=gap_minutes)
    ).awaitTermination()
    return target.read(corrections.SESSIONS_TABLE)


def stream_enforcement_escalations(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    within_days: int = 90,
) -> DataFrame:
    """Emit an alert when a CAP Request or CMP Notice follows a warning within ``within_days``.

    Each distinct warning-escalation pair in a case is appended to ``escalation_alerts`` once, even
    if the events arrive out of order.
    """
    target = Warehouse(spark, warehouse)
    actions = read_stream(spark, data_dir, "staging_hospitals")
    enforcement.start_escalation_alerts(actions, target, within_days).awaitTermination()
    return target.read(enforcement.ALERTS_TABLE)
