"""Helpers for working with embeddings as Spark rows and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.llm.arrays import from_list_array


def deduplicate_vectors_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one ``id, vector`` row per non-null ``vec_id``, using its minimum valid ``embedding``.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component.
    Ids with no valid embedding get a null vector.
    """
    vector = F.col("embedding")
    # Spark orders NaN above infinity.
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    return (
        embeddings.select(
            F.col("vec_id").cast("bigint").alias("id"), valid_vector.alias("vector")
        )
        .filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert valid vectors to the rows of a float64 matrix, zero-padding shorter vectors."""
    values, offsets = from_list_array(vectors)
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < np.diff(offsets)[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first so that large components cannot overflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
