"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results live there rather than on executors, so losing an executor loses nothing.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Row, SparkSession

from remitscope.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path on shared storage.

    Its content is deleted when the enclosing :func:`scratch_scope` exits, or on application exit
    if there is no scope.
    """
    return (
        f"{_scope_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written within the block when the block exits."""
    folder = TemporaryFolder(spark, _get_run_folder(spark), "scope")
    token = _scope_folder.set(folder.location)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    This truncates lineage and gives Spark accurate size statistics. A later join broadcasts the
    result if it is under ``spark.sql.autoBroadcastJoinThreshold``, without shuffling the other
    side, and otherwise uses a shuffle join with skew handling. With ``free_shuffles``, Spark
    deletes the upstream shuffle files immediately instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    with (
        _temporarily_enable(spark, _SHUFFLE_CLEANUP_SETTING)
        if free_shuffles
        else nullcontext()
    ):
        return _write_and_reload(df, scratch_location(spark, "step"))


def materialize_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Return the result of :func:`materialize` and a row of aggregate metrics for loop control."""
    materialized = materialize(df)
    return materialized, collect_metrics(materialized, **metrics)


def collect_metrics(df: DataFrame, **metrics: Column) -> Row:
    """Compute the named aggregates and return them as a single row."""
    return df.agg(*[metric.alias(name) for name, metric in metrics.items()]).first()


class LoopState:
    """A table that is replaced on each iteration. Only the latest version is retained."""

    def __init__(self) -> None:
        self._scope = _scope_folder.get()
        self._folder: TemporaryFolder | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write and return the new version, deleting the old one last since ``df`` may read it."""
        spark = df.sparkSession
        folder = TemporaryFolder(spark, self._scope or _get_run_folder(spark), "loop")
        table = _write_and_reload(df, f"{folder.location}/table")
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return table


def _write_and_reload(df: DataFrame, location: str) -> DataFrame:
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    with _run_folders_lock:
        if key not in _run_folders:
            _run_folders[key] = TemporaryFolder(
                spark, shared_folder, "remitscope"
            ).location
        return _run_folders[key]


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return tempfile.gettempdir()
