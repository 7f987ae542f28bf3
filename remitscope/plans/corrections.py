"""Apply and summarise corrections to stored claims.

Conflicts are resolved by last-write-wins on ``corrected_at``, with ties broken by the highest id.
The latest correction either deletes the claim or replaces it in full. The result depends only on
the set of corrections, so duplicate and out-of-order deliveries do not affect it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitscope import schemas
from remitscope.functions.claims import total_amount, is_rejected
from remitscope.functions.money import dollar_sum_or_zero
from remitscope.functions.parsing import utc_date
from remitscope.operators.grouping import deduplicate_by_key, sum_by, union_all
from remitscope.operators.sessions import add_session_start

TOTAL_COLUMNS = ("total_claims", "total_billed", "total_paid")

_IS_DELETE = "change_type = 'delete'"
_CORRECTION_COLUMNS = (
    "corrected_at",
    "correction_id",
    "change_type",
    *schemas.CLAIM_CONTENT,
)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each corrected claim."""
    return (
        corrections.groupBy("claim_id")
        .agg(_latest_correction())
        .select("claim_id", "winner.*")
    )


def restated_claims(corrections: DataFrame, superseded: DataFrame) -> DataFrame:
    """Return the latest version of each corrected claim, excluding deleted claims.

    ``superseded`` holds the ``claim_id`` and ``hospital_id`` of the stored claims being corrected.
    """
    upserts = get_latest_corrections(corrections).filter(f"NOT {_IS_DELETE}")
    return upserts.join(superseded, "claim_id", "left").select(
        *schemas.MODEL["fact_claims"].names, "correction_id"
    )


def claim_outcomes(history: DataFrame, superseded: DataFrame) -> DataFrame:
    """Return each claim's correction count, latest correction and outcome.

    ``history`` must already be deduplicated.
    """
    outcome = (
        F.when(F.expr(_IS_DELETE), "deleted")
        .when(F.col("was_stored"), "replaced")
        .otherwise("created")
    )
    content_cols = [
        F.when(~F.expr(_IS_DELETE), F.col(c)).alias(c) for c in schemas.CLAIM_CONTENT
    ]
    return (
        history.groupBy("claim_id")
        .agg(_latest_correction(), F.count("*").alias("corrections"))
        .select("claim_id", "corrections", "winner.*")
        .join(
            superseded.selectExpr("claim_id", "true AS was_stored"), "claim_id", "left"
        )
        .withColumn("outcome", outcome)
        .select(
            "claim_id",
            "correction_id",
            "corrected_at",
            "corrections",
            "outcome",
            *content_cols,
        )
    )


def department_totals(claims: DataFrame) -> DataFrame:
    """Aggregate ``TOTAL_COLUMNS`` by department id."""
    return _net_totals(_add_sign(claims, 1), "department_id").select(
        "department_id", *TOTAL_COLUMNS
    )


def update_department_totals(
    totals: DataFrame,
    stored_claims: DataFrame,
    applied_corrections: DataFrame,
    latest_corrections: DataFrame,
) -> DataFrame:
    """Incrementally update totals, replacing ``applied_corrections`` with ``latest_corrections``.

    Stored claims are aggregated only if they are being corrected for the first time.
    """
    newly_corrected = latest_corrections.join(
        applied_corrections, "claim_id", "left_anti"
    )
    signed_claims = union_all(
        [
            _add_sign(stored_claims.join(newly_corrected, "claim_id", "left_semi"), -1),
            _add_sign(applied_corrections.filter(f"NOT {_IS_DELETE}"), -1),
            _add_sign(latest_corrections.filter(f"NOT {_IS_DELETE}"), 1),
        ]
    )
    deltas = _net_totals(signed_claims, "department_id")
    return sum_by(union_all([totals, deltas]), ["department_id"], TOTAL_COLUMNS).filter(
        "total_claims > 0"
    )


def department_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``after`` totals and deltas for departments with claims in either snapshot."""
    change_cols = {
        name: f"{name.removeprefix('total_')}_change" for name in TOTAL_COLUMNS
    }
    combined = union_all(
        [
            after.withColumns(
                {change_col: F.col(name) for name, change_col in change_cols.items()}
            ),
            before.select(
                "department_id",
                *[
                    (-F.col(name)).alias(change_col)
                    for name, change_col in change_cols.items()
                ],
            ),
        ]
    )
    return sum_by(
        combined, ["department_id"], [*TOTAL_COLUMNS, *change_cols.values()]
    ).fillna(0, list(TOTAL_COLUMNS))


def month_end_restatements(claims: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compute point-in-time totals as of the end of each month in which corrections were received.

    To avoid rebuilding the fact table per month, each claim version is added in the month it takes
    effect and subtracted in the month it is superseded. The totals are a running sum of the deltas.
    """
    claim_window = Window.partitionBy("claim_id").orderBy(
        "month_start"
    )  # One row per month.
    versions = (
        corrections.groupBy(
            "claim_id", F.trunc(utc_date("received_at"), "month").alias("month_start")
        )
        .agg(_latest_correction())
        .select(
            "month_start",
            F.max("winner").over(claim_window).alias("winner"),
            F.lead("month_start").over(claim_window).alias("until"),
        )
        .selectExpr("month_start", "until", "winner.*")
        .withColumn("sign", F.expr(f"if({_IS_DELETE}, 0, 1)"))
    )
    first_correction_months = corrections.groupBy("claim_id").agg(
        F.trunc(utc_date(F.min("received_at")), "month").alias("until")
    )
    # Stored versions get a null month_start, which sorts before every month.
    stored_versions = _add_sign(
        claims.join(first_correction_months, "claim_id", "left"), 1
    )
    signed_claims = (
        union_all([versions, stored_versions])
        .selectExpr(
            "*", "explode(if(until IS NULL, array(1), array(1, -1))) AS movement"
        )
        .withColumns(
            {
                "month_start": F.expr("if(movement = 1, month_start, until)"),
                "sign": F.expr("sign * movement"),
            }
        )
    )
    deltas = _net_totals(signed_claims, "month_start")
    cumulative_window = Window.orderBy("month_start")  # One row per month.
    return deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in deltas.columns[1:]}
    ).filter(F.isnotnull("month_start"))


def daily_counts(
    corrections: DataFrame, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count corrections by UTC correction date and change type. Supports batch and streaming."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("corrected_at")
    flagged = corrections.select(
        "correction_id",
        utc_date("corrected_at").alias("correction_date"),
        "change_type",
        (delay_micros > late_after // timedelta(microseconds=1)).alias("is_late"),
        is_rejected().alias("is_rejected"),
    )
    return (
        deduplicate_by_key(flagged, ["correction_id"])
        .groupBy("correction_date", "change_type")
        .agg(
            F.count("*").alias("corrections"),
            F.count_if("is_late").alias("late_corrections"),
            F.count_if("is_rejected").alias("still_rejected"),
        )
    )


def session_events(corrections: DataFrame) -> DataFrame:
    """Return the events to sessionize: distinct corrections with a non-null ``doctor_id``."""
    with_doctor = corrections.filter(F.isnotnull("doctor_id"))
    return with_doctor.select(
        "doctor_id", "corrected_at", "correction_id", "claim_id"
    ).distinct()


def rebilling_sessions(corrections: DataFrame, gap: timedelta) -> DataFrame:
    """Group each doctor's corrections into sessions with at most ``gap`` between events."""
    return (
        add_session_start(session_events(corrections), "doctor_id", "corrected_at", gap)
        .groupBy("doctor_id", F.col("session_start").alias("first_corrected_at"))
        .agg(
            F.max("corrected_at").alias("last_corrected_at"),
            F.count("*").alias("corrections"),
            F.count_distinct("claim_id").alias("claims"),
        )
    )


def _latest_correction() -> Column:
    return F.max(F.struct(*_CORRECTION_COLUMNS)).alias("winner")


def _add_sign(claims: DataFrame, sign: int) -> DataFrame:
    return claims.withColumn("sign", F.lit(sign))


def _net_totals(signed_claims: DataFrame, key_col: str) -> DataFrame:
    """Aggregate totals by key, weighting each claim by ``sign`` and treating null amounts as 0."""
    sign = F.col("sign")
    return signed_claims.groupBy(key_col).agg(
        F.sum(sign).alias("total_claims"),
        F.sum(sign * is_rejected().cast("int")).alias("rejected_claims"),
        dollar_sum_or_zero(total_amount("billed_amount") * sign).alias("total_billed"),
        dollar_sum_or_zero(total_amount("paid_amount") * sign).alias("total_paid"),
    )
