"""Predictions, segments and anomaly scores. Predictions are published with holdout metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from remitscope.learning import anomalies, payments, segments, specialties
from remitscope.sources.tables import Tables
from remitscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def predict_collection_rate(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Predict each claim's collection rate from provider, procedure, place of service and charge.

    Claims whose id is divisible by 5 form the holdout set. ``expected_rates_quality`` compares
    the holdout error with a department-mean baseline.
    """
    tables = Tables(spark, data_dir)
    predictions = payments.predict_collection_rate(tables.claims, tables.doctors)
    return _publish_predictions(
        warehouse, "expected_rates", predictions, payments.rate_errors
    ).drop("baseline")


def predict_zero_paid(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Predict each claim's risk of zero payment.

    Claims whose id is divisible by 5 form the holdout set. ``denial_risks_quality`` compares the
    holdout ROC AUC with a baseline of per-procedure zero-payment rates.
    """
    risks = payments.predict_zero_paid(Tables(spark, data_dir).claims)
    return _publish_predictions(
        warehouse, "denial_risks", risks, payments.ranking_quality
    ).drop("baseline")


def infer_specialty(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Infer each provider's specialty from their billing and return it with the reported one.

    Imputes missing specialties and highlights suspect ones. Providers whose id is divisible by 5
    form the holdout set, and ``inferred_specialties_quality`` reports the holdout accuracy.
    """
    tables = Tables(spark, data_dir)
    predictions = specialties.infer_specialty(tables.claims, tables.doctors)
    return _publish_predictions(
        warehouse, "inferred_specialties", predictions, specialties.accuracy
    )


def provider_segments(
    spark: SparkSession, data_dir: str, k: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster providers into peer segments by size, collection rate and facility use."""
    return segments.segment_providers(Tables(spark, data_dir).claims, k, seed)


def provider_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each provider's procedures, volumes and charges are for their specialty.

    ``priority`` ranks providers for billing review, and ``main_signal`` identifies what to
    investigate first.
    """
    tables = Tables(spark, data_dir)
    return anomalies.provider_anomaly_scores(tables.claims, tables.doctors)


def _publish_predictions(
    warehouse: str | None,
    table: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    with Warehouse(predictions.sparkSession, warehouse).draft() as draft:
        saved_predictions = draft.write(table, predictions)
        metrics = draft.write(f"{table}_quality", evaluate(saved_predictions))
    log.info(
        "Held-out quality of %s: %s", table, metrics.collect()
    )  # Only one or two rows.
    return saved_predictions
