"""Streaming job that generates escalation alerts from enforcement actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from remitscope.plans.enforcement import escalations
from remitscope.sources.warehouse import Draft, Warehouse
from remitscope.streaming.runner import start_stream

ALERTS_TABLE = "escalation_alerts"


def start_escalation_alerts(
    actions: DataFrame,
    warehouse: Warehouse,
    within_days: int = 90,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert when a warning and an escalation for the same case have both arrived.

    Events may arrive out of order and arbitrarily late, so the join keeps every distinct warning
    and escalation in its state. Use Spark's RocksDB state store for a long-running feed.
    """

    def append_alerts(draft: Draft, alerts: DataFrame) -> None:
        draft.append(ALERTS_TABLE, alerts)

    return start_stream(
        escalations(actions, within_days),
        warehouse,
        ALERTS_TABLE,
        append_alerts,
        every=every,
    )
