"""Shared Spark session and sample data fixtures."""

import os
from pathlib import Path

import pytest

from remitscope.session import build_session
from remitscope.sources.warehouse import Warehouse
from tests.building import generate_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "remitscope tests",
        {
            "spark.master": "local[*, 2]",  # Retry failed tasks once.
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The optimising JIT compiler is not worth its overhead for thousands of tiny plans.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_data():
    """The folder that holds the sample tables at scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory):
    """Return a folder of small tables with nulls, ties, duplicates and malformed values."""
    return write_tables(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Return a folder in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a new, empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_folder(sample_data):
    """Return a folder of sample tables small enough for brute-force checks."""
    return str(sample_data / "sf0.01")


@pytest.fixture(params=["sample", "dirty"])
def any_folder(request):
    """Parametrize a test over the sample and dirty datasets."""
    return request.getfixturevalue(f"{request.param}_folder")
