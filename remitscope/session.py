"""Spark session setup and concurrent execution of independent actions."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Row-level joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state retains every correction id and warning, so it outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The landing write is partitioned by source; concurrent file writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}
_STARTUP_SETTINGS = {
    # Capturing a Python call site for every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One build exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "remitscope", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a Spark session tuned for these jobs. The tuning does not affect results.

    ``settings`` and the cluster configuration both take precedence over the defaults.
    """
    options = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    configured_keys = {*options, *dict(spark.sparkContext.getConf().getAll())}
    for key in SESSION_DEFAULTS.keys() - configured_keys:
        spark.conf.set(key, SESSION_DEFAULTS[key])
    return spark


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH``, in case it isn't installed."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle.

    Results are returned in input order. If an action fails, its exception is raised after all
    actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
