"""Write a stream to a warehouse with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from remitscope.sources.scratch import scratch_scope
from remitscope.sources.warehouse import Draft, Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Draft, DataFrame], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that commits one warehouse version per micro-batch.

    Each batch's tables are committed atomically with its batch ID. Spark can replay a batch after
    a restart: a committed batch is skipped, and an uncommitted one has left no visible writes. The
    checkpoint is stored in the warehouse so that the two stay in sync.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as ``1 minute``.
    """
    batch_id_key = f"{name}.batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.snapshot().marks.get(batch_id_key, -1):
            # Upstream stateful operators only commit their state if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(warehouse.spark), warehouse.draft() as draft:
            apply_batch(draft, batch_df)
            draft.marks[batch_id_key] = batch_id

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.location}/_checkpoints/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(commit_batch)
        .start()
    )
