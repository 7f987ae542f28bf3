"""Helpers for running NumPy kernels in Spark tasks, slicing the input to bound worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitscope.llm.arrays import run_offsets
from remitscope.session import add_package_to_worker_path

SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 128
_WORKER_DEFAULTS = {
    # Spark allocates one core per task.
    "TOKENIZERS_PARALLELISM": "false",
    # Reuse memory across slices instead of faulting in new pages each time.
    "MALLOC_MMAP_THRESHOLD_": str(16 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(64 << 20),
    "ARROW_DEFAULT_MEMORY_POOL": "system",
}


def slices_by_bytes(
    column: pa.Array | pa.ChunkedArray, n_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Return row slices of about ``n_bytes`` for a string or binary column; no value is split."""
    sizes = (
        np.asarray(pc.binary_length(column).fill_null(0), np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    offsets = run_offsets((np.cumsum(sizes) - sizes) // n_bytes)
    return [slice(*bounds) for bounds in pairwise(offsets.tolist())]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into smaller batches using :func:`slices_by_bytes` on ``column``."""
    return (
        batch[rows]
        for batch in batches
        for rows in slices_by_bytes(batch[column], n_bytes)
    )


def make_arrow_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that slices all inputs by the byte size of the first."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            kernel(*[column[rows] for column in columns])
            for rows in slices_by_bytes(columns[0])
        ]
        return pa.concat_arrays(results)

    _set_worker_env_defaults(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named fields, for kernels that return several values per row."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``kernel``."""
    _set_worker_env_defaults(df.sparkSession)
    return df.mapInArrow(lambda batches: kernel(batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each whole group. The caller must ensure that group sizes are bounded.

    The partition count is explicit, because Spark would otherwise coalesce partitions that are
    small but expensive to process.
    """
    _set_worker_env_defaults(df.sparkSession)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = df.repartition(n_partitions, *keys).groupBy(*keys)
    return groups.applyInArrow(lambda group: kernel(group), schema)


def _set_worker_env_defaults(spark: SparkSession) -> None:
    add_package_to_worker_path(spark)
    for name, value in _WORKER_DEFAULTS.items():
        spark.sparkContext.environment.setdefault(name, value)
