"""Entry points for hospital enforcement and compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitscope.plans import enforcement, networks
from remitscope.sources.tables import Tables


def hospitals_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospitals by state and compliance status.

    A hospital's status is its alphabetically last recognised outcome, as in the hospital dimension.
    """
    return enforcement.hospitals_by_status(Tables(spark, data_dir).enforcement)


def hospital_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's latest outcome and compare it with the alphabetically last one.

    The hospital dimension ignores dates, so a warning takes precedence over a later closure.
    ``differs`` flags these mismatches.
    """
    return enforcement.hospital_latest_status(Tables(spark, data_dir).enforcement)


def enforcement_case_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's sequence of actions and time to close.

    A case is closed only if it has a closing action on its latest date. Rows without a parseable
    date are dropped, and duplicate rows are counted once.
    """
    return enforcement.case_timelines(Tables(spark, data_dir).enforcement)


def open_cases_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's monthly backlog: cases opened, closed and still open.

    Months run without gaps from the state's first case to the last month in the data.
    """
    return enforcement.open_cases_by_month(Tables(spark, data_dir).enforcement)


def hospital_entity_resolution(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Resolve each hospital's spelling variants to its most frequent spelling.

    Variants in the same city match if name and address are each within an edit distance of
    ``max_edits``. Matches are transitive, with no limit on chain length.
    """
    return networks.hospital_entity_resolution(
        Tables(spark, data_dir).enforcement, max_edits
    )
