"""Gap-based sessionization of events by key, without sorting the individual events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_session_start(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Add ``session_start`` to each event. Inactivity longer than ``gap`` starts a new session.

    Events are grouped into time buckets of length ``gap``, so a bucket's events share a session.
    Only buckets are sorted, and the time range bounds their number even for a hot key.
    """
    gap_micros = gap // timedelta(microseconds=1)
    bucketed = events.withColumn("slot", F.floor(F.unix_micros(time_col) / gap_micros))
    window = Window.partitionBy(key).orderBy("slot")
    idle_micros = F.unix_micros("first") - F.unix_micros(F.lag("last").over(window))
    buckets = (
        bucketed.groupBy(key, "slot")
        .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
        .withColumn(
            "opens_at",
            F.when(idle_micros <= gap_micros, None).otherwise(F.col("first")),
        )
        .select(key, "slot", F.max("opens_at").over(window).alias("session_start"))
    )
    return bucketed.join(buckets, [key, "slot"]).drop("slot")
