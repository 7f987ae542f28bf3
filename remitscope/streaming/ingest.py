"""Streaming ingestion of delivered source files into staging, deduplicated by content hash."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitscope import schemas
from remitscope.operators.grouping import union_all
from remitscope.operators.joins import filter_new_keys
from remitscope.session import run_concurrently
from remitscope.sources.files import SOURCES
from remitscope.sources.landing import land_deliveries
from remitscope.sources.scratch import materialize
from remitscope.sources.warehouse import ConflictError, Draft, Snapshot, Warehouse
from remitscope.streaming.runner import start_stream

LEDGER_TABLE = "ingest_ledger"

_STAGING_METADATA_KEY = "file_ingest.staging"
_CONTENT_KEY = ["source_name", "content_sha256"]
_LEDGER_SCHEMA = schemas.table_schema(
    source_name=schemas.TEXT,
    content_sha256=schemas.TEXT,
    file_id=schemas.ID,
    deliveries=schemas.ID,
    first_delivered_at=schemas.TIMESTAMP,
    rows_loaded=schemas.ID,
)


def start_file_ingest(
    deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append files with new content to staging, and record all valid deliveries in the ledger."""
    _check_staging_unmodified(warehouse.snapshot())
    valid_df = deliveries.filter(
        F.col("source_name").isin(*SOURCES) & (F.length("content") > 0)
    )
    return start_stream(valid_df, warehouse, "file_ingest", _ingest_batch, every=every)


def summarize_ledger(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger's per-batch entries into one row per source and content hash."""
    return ledger.groupBy(*_CONTENT_KEY).agg(
        F.sum("deliveries").alias("deliveries"),
        F.min("first_delivered_at").alias("first_delivered_at"),
        F.sum("rows_loaded").alias("rows_loaded"),
    )


def _ingest_batch(draft: Draft, deliveries: DataFrame) -> None:
    _check_staging_unmodified(draft)
    draft.declare(LEDGER_TABLE, _LEDGER_SCHEMA)
    # Deduplicate on the content hash to avoid grouping by the raw bytes.
    deduped_df = materialize(
        deliveries.groupBy(
            "source_name", F.sha2("content", 256).alias("content_sha256")
        ).agg(
            F.min("file_id").alias("file_id"),
            F.count("*").alias("deliveries"),
            F.min("delivered_at").alias("first_delivered_at"),
        )
    )
    new_ids = filter_new_keys(
        deduped_df, draft.read(LEDGER_TABLE), _CONTENT_KEY
    ).select("file_id")
    landed_files = land_deliveries(deliveries.join(new_ids, "file_id", "left_semi"))

    def load(source: str) -> DataFrame:
        return draft.append(f"staging_{source}", landed_files.read(source)).select(
            "file_id"
        )

    loaded_df = union_all(
        run_concurrently(draft.spark, [partial(load, name) for name in SOURCES])
    )
    row_counts = loaded_df.groupBy("file_id").agg(F.count("*").alias("rows_loaded"))
    draft.append(
        LEDGER_TABLE,
        deduped_df.join(row_counts, "file_id", "left").fillna(0, "rows_loaded"),
    )
    draft.marks[_STAGING_METADATA_KEY] = _get_staging_versions(draft)


def _get_staging_versions(snapshot: Snapshot) -> list[str | None]:
    return [snapshot.stamp(table) for table in schemas.STAGING]


def _check_staging_unmodified(snapshot: Snapshot) -> None:
    versions = _get_staging_versions(snapshot)
    if versions != snapshot.marks.get(_STAGING_METADATA_KEY, [None] * len(versions)):
        raise ConflictError(
            f"Another job has loaded the staging tables of {snapshot.location}, so the ledger "
            "cannot tell which contents they hold. Give the stream a warehouse of its own."
        )
