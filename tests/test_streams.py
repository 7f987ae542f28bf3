"""Tests that streaming results are independent of arrival order, batching and restarts."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from remitscope.queries import streams
from remitscope.sources.files import SOURCES
from remitscope.sources.tables import read_stream
from remitscope.sources.warehouse import Draft
from remitscope.streaming import claims, corrections
from tests.building import (
    append_parquet_file,
    make_correction,
    generate_dirty_tables,
    make_service_line,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.deliveries import EDGE_CASE_DELIVERIES, deliveries, parse_staging_rows

STREAMED_TABLES = {
    "stream_specialty_kpis": "staging_medicare",
    "stream_claim_audit": "fact_claims",
    "stream_apply_corrections": "claim_corrections",
    "stream_daily_corrections": "claim_corrections",
    "stream_correction_sessions": "claim_corrections",
    "stream_enforcement_escalations": "staging_hospitals",
}


@pytest.fixture
def run_with_stops(spark, warehouse, monkeypatch):
    """Stream rows from three files, failing once just before a commit and once just after."""
    original_publish = Draft.publish

    def make_failing_publish(batch_id, fail_after_commit):
        def failing_publish(draft):
            is_target_batch = any(
                k.endswith(".batch") and v == batch_id for k, v in draft.marks.items()
            )
            if fail_after_commit or not is_target_batch:
                original_publish(draft)
            if is_target_batch:
                raise InterruptedError

        return failing_publish

    def run(query, folder, table, rows):
        rows = random.Random(0).sample(rows, len(rows))
        append_parquet_file(folder, table, rows[0::3])
        query(spark, folder, warehouse.location)
        for batch_id, fail_after_commit in ((1, False), (2, True)):
            append_parquet_file(folder, table, rows[batch_id::3])
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(
                    Draft, "publish", make_failing_publish(batch_id, fail_after_commit)
                )
                query(spark, folder, warehouse.location)
            result_df = query(spark, folder, warehouse.location)
        return result_df

    return run


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_processes_rows_exactly_once_across_restarts(
    run_with_stops, tmp_path, warehouse, name, table
):
    tables = generate_dirty_tables(seed=2)
    rows = tables.pop(table)
    folder = write_tables(tmp_path / "in", **tables)
    result_df = run_with_stops(getattr(streams, name), folder, table, rows)
    assert_matches_sql(name, result_df, folder)
    if name == "stream_apply_corrections":
        assert_matches_sql(
            "apply_claim_corrections", warehouse.read("fact_claims"), folder
        )


def test_file_ingest_deduplicates_by_content(run_with_stops, tmp_path, warehouse):
    redeliveries = [
        (file["source_name"], file["content"]) for file in EDGE_CASE_DELIVERIES
    ]
    files = EDGE_CASE_DELIVERIES + deliveries(*redeliveries, first_id=100)
    delivery_times = defaultdict(list)
    for file in files:
        if file["source_name"] in SOURCES and file["content"]:
            delivery_times[file["source_name"], file["content"]].append(
                file["delivered_at"]
            )

    folder = write_tables(tmp_path / "in")
    ledger_df = run_with_stops(
        streams.stream_file_ingest, folder, "source_files", files
    )
    assert_same_rows(
        collect_rows(ledger_df),
        [
            (
                name,
                hashlib.sha256(content).hexdigest(),
                len(timestamps),
                min(timestamps),
                len(parse_staging_rows(name, content)),
            )
            for (name, content), timestamps in delivery_times.items()
        ],
    )
    for source in SOURCES:
        expected = [
            row
            for name, content in delivery_times
            if name == source
            for row in parse_staging_rows(name, content)
        ]
        assert_same_rows(
            collect_rows(warehouse.read(f"staging_{source}").drop("file_id")), expected
        )


def test_late_correction_merges_two_sessions(spark, tmp_path, warehouse):
    folder = write_tables(tmp_path / "in")
    for minutes, expected_sizes in (
        ([0, 60, 91, 200_000], [1, 1, 1, 1]),
        ([30, 60], [3, 1, 1]),
    ):
        append_parquet_file(
            folder,
            "claim_corrections",
            [make_correction(m, 1, m, doctor_id=1) for m in minutes],
        )
        sessions_df = streams.stream_correction_sessions(
            spark, folder, warehouse.location
        )
        actual = collect_rows(
            sessions_df.orderBy("first_corrected_at"), "corrections", "claims"
        )
        assert actual == [(size, 1) for size in expected_sizes]


def test_bulk_duplicates_are_dropped_before_state_store(spark, tmp_path, warehouse):
    folder = write_tables(
        tmp_path / "in", claim_corrections=[make_correction(1, 1, 0)] * 25_000
    )
    corrections_df = read_stream(spark, folder, "claim_corrections")
    query = corrections.start_daily_counts(corrections_df, warehouse)
    query.awaitTermination()
    state_metrics = [
        operator.customMetrics for operator in query.recentProgress[0].stateOperators
    ]
    assert (
        0
        < sum(metrics.get("numDroppedDuplicateRows", 0) for metrics in state_metrics)
        < 10
    )
    assert collect_rows(
        warehouse.read(corrections.DAILY_COUNTS_TABLE), "corrections"
    ) == [(1,)]


def test_running_stream_processes_new_files(spark, tmp_path, warehouse):
    folder = write_tables(tmp_path / "in", staging_medicare=[make_service_line()])
    lines_df = read_stream(spark, folder, "staging_medicare")
    query = claims.start_specialty_kpis(lines_df, warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_parquet_file(
            folder,
            "staging_medicare",
            [make_service_line(), make_service_line(total_services="n/a")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(warehouse.read(claims.KPI_TABLE)) == [
        ("cardiology", 2, 1, 200, 80, 0.4)
    ]
