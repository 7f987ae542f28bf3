"""Score provider billing anomalies against specialty peers to prioritize audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitscope.functions.text import normalize_text
from remitscope.operators.running import add_rank_stats
from remitscope.sources.scratch import materialize

SIGNALS = ("mix", "volume", "charge")

# Prior variance of the log-scale values, weighted as two pseudo-observations.
_PRIOR_VARIANCE = 0.25
_PRIOR_PEERS = 2


def provider_anomaly_scores(claims: DataFrame, doctors: DataFrame) -> DataFrame:
    """Return one row per known provider with priced claims, ranked by descending anomaly score.

    Three signals compare a provider with others in the same specialty, averaged over the provider's
    procedures: how rarely peers bill the procedure (``mix``), and the log-scale deviation from
    peers in service count (``volume``) and billed amount (``charge``). Each ``<signal>_score`` is
    the z-score of that average within the specialty. ``anomaly_score`` is the Euclidean norm of the
    three scores, with the mix score floored at zero so only a rarer-than-usual mix contributes.
    """
    priced_claims = claims.filter(
        "procedure_id IS NOT NULL AND billed_amount > 0 AND total_services > 0"
    )
    peer_groups = doctors.select(
        "doctor_id", F.ifnull(normalize_text("specialty"), F.lit("")).alias("peers")
    )
    doctor_procedure_stats = materialize(
        priced_claims.groupBy("doctor_id", "procedure_id")
        .agg(
            F.count("*").alias("claims"),
            F.log(F.sum("total_services")).alias("volume"),
            F.avg(F.log("billed_amount")).alias("charge"),
        )
        .join(peer_groups, "doctor_id")
    )
    signals = materialize(
        _with_moments(
            doctor_procedure_stats, ["peers", "procedure_id"], ["volume", "charge"]
        )
        .groupBy("doctor_id", "peers")
        .agg(
            F.sum("claims").alias("claims"),
            F.count("*").alias("procedures"),
            F.avg(-F.log("members")).alias("mix"),
            F.avg(_peer_z_score("volume")).alias("volume"),
            F.avg(_peer_z_score("charge")).alias("charge"),
        )
    )
    scores = _with_moments(signals, ["peers"], SIGNALS).select(
        "doctor_id",
        F.nullif("peers", F.lit("")).alias("specialty"),
        "claims",
        "procedures",
        *[_peer_z_score(signal).alias(f"{signal}_score") for signal in SIGNALS],
    )
    magnitudes = {
        "mix": F.greatest("mix_score", F.lit(0.0)),
        "volume": F.abs("volume_score"),
        "charge": F.abs("charge_score"),
    }
    l2_norm = F.sqrt(sum(magnitude * magnitude for magnitude in magnitudes.values()))
    main_signal = F.greatest(
        *[
            F.struct(m.alias("strength"), F.lit(name).alias("name"))
            for name, m in magnitudes.items()
        ]
    )
    # Round so that providers with identical billing stay tied regardless of summation order.
    scores = materialize(
        scores.withColumns(
            {"anomaly_score": F.round(l2_norm, 6), "main_signal": main_signal["name"]}
        )
    )
    ranked = add_rank_stats(scores, [], "anomaly_score", descending=True)
    return ranked.select(*scores.columns, F.col("rank").alias("priority"))


def _with_moments(
    df: DataFrame, group_cols: list[str], value_cols: Sequence[str]
) -> DataFrame:
    moments = df.groupBy(*group_cols).agg(
        F.count("*").alias("members"),
        *[F.avg(value_col).alias(f"{value_col}_mean") for value_col in value_cols],
        *[
            F.var_pop(value_col).alias(f"{value_col}_variance")
            for value_col in value_cols
        ],
    )
    return df.join(materialize(moments), group_cols)


def _peer_z_score(value_col: str) -> Column:
    """Return the smoothed leave-one-out z-score within the group, or 0 if there are no peers."""
    group_size = F.col("members")
    n_peers = F.col("members") - 1
    deviation = F.col(value_col) - F.col(f"{value_col}_mean")
    peer_deviation = F.try_divide(deviation * group_size, n_peers)
    sum_squares = F.greatest(
        F.col(f"{value_col}_variance") * group_size - deviation * peer_deviation,
        F.lit(0.0),
    )
    variance = (sum_squares + _PRIOR_VARIANCE * _PRIOR_PEERS) / (n_peers + _PRIOR_PEERS)
    return F.zeroifnull(peer_deviation / F.sqrt(variance))
