"""Streaming jobs for corrections. Events may arrive arbitrarily late, so no watermark is set."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitscope.jobs.corrections import prepare_fact_for_merge, merge_corrections
from remitscope.plans import corrections as plans
from remitscope.sources.scratch import materialize
from remitscope.sources.warehouse import Draft, Warehouse
from remitscope.streaming.runner import start_stream

DAILY_COUNTS_TABLE = "daily_corrections"
SESSIONS_TABLE = "correction_sessions"
SESSION_EVENTS_TABLE = "correction_session_events"


def start_apply_corrections(
    corrections: DataFrame,
    stored_claims: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that merges each batch of corrections into the warehouse's fact table."""
    with warehouse.draft() as draft:
        prepare_fact_for_merge(draft, stored_claims)
    return start_stream(
        corrections, warehouse, "apply_corrections", merge_corrections, every=every
    )


def start_daily_counts(
    corrections: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the daily correction counts table.

    Duplicates may arrive at any time, so the deduplication state retains every correction ID. Use
    Spark's RocksDB state store for a long-running feed.
    """

    def write_counts(draft: Draft, counts: DataFrame) -> None:
        draft.write(DAILY_COUNTS_TABLE, counts)

    counts = plans.daily_counts(corrections)
    return start_stream(
        counts, warehouse, DAILY_COUNTS_TABLE, write_counts, "complete", every
    )


def start_sessions(
    corrections: DataFrame,
    warehouse: Warehouse,
    gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the rebilling sessions table.

    Without a watermark, Spark's session windows would have to emit every session in every batch.
    They also cannot count distinct claims. Events are instead stored in a table, and each batch
    recomputes sessions only for its own doctors, starting from the earliest affected session.
    """
    return start_stream(
        corrections,
        warehouse,
        SESSIONS_TABLE,
        partial(_update_sessions, gap=gap),
        every=every,
    )


def _update_sessions(draft: Draft, corrections: DataFrame, gap: timedelta) -> None:
    new_events = draft.append(SESSION_EVENTS_TABLE, plans.session_events(corrections))
    if SESSIONS_TABLE not in draft:
        draft.write(SESSIONS_TABLE, plans.rebilling_sessions(new_events, gap))
        return

    min_event_times = new_events.groupBy("doctor_id").agg(
        F.min("corrected_at").alias("restart_at")
    )
    min_event_times = materialize(min_event_times)
    idle_micros = F.unix_micros("restart_at") - F.unix_micros("last_corrected_at")
    stale_session_keys = materialize(
        draft.read(SESSIONS_TABLE)
        .join(min_event_times, "doctor_id")
        .filter(idle_micros <= gap // timedelta(microseconds=1))
        .select("doctor_id", "first_corrected_at")
    )
    # For each doctor in the batch, find the cutoff before which no session can change.
    cutoffs = min_event_times.union(stale_session_keys).groupBy("doctor_id")
    cutoffs = materialize(cutoffs.agg(F.min("restart_at").alias("restart_at")))
    events = (
        draft.read(SESSION_EVENTS_TABLE)
        .filter(F.col("corrected_at") >= cutoffs.agg(F.min("restart_at")).scalar())
        .join(cutoffs, "doctor_id")
        .filter("corrected_at >= restart_at")
    )
    draft.amend(
        SESSIONS_TABLE, stale_session_keys, plans.rebilling_sessions(events, gap)
    )
