"""Fixtures for the corpus tests."""

import random

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def rng():
    return random.Random(0)


@pytest.fixture(autouse=True)
def few_partitions(settings):
    """Reduce shuffle partitions to limit Python task overhead on tiny tables."""
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def sample_documents(sample_folder):
    return pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
