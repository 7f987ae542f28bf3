"""Tests that jobs sharing a warehouse reuse existing tables and reject conflicting writes."""

import pytest

from remitscope import cli, schemas
from remitscope.operators.keys import ConstraintError
from remitscope.queries import loading, maintenance, model, reports, streams
from remitscope.sources.tables import Tables
from remitscope.sources.warehouse import ConflictError, MissingTableError, Warehouse
from tests.building import (
    append_parquet_file,
    claims,
    make_correction,
    make_service_line,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.deliveries import make_csv_bytes, deliveries
from tests.worked_example import LINES


def make_table_folder(path, **tables):
    """Create a folder containing only the given tables and return its path."""
    for table, rows in tables.items():
        append_parquet_file(path, table, rows)
    return str(path)


def make_delivery_folder(path, n_lines):
    return make_table_folder(
        path,
        source_files=deliveries(
            ("medicare", make_csv_bytes([make_service_line()] * n_lines))
        ),
    )


@pytest.mark.parametrize("table", ["doctors", "procedures", "departments"])
def test_rejects_rebuilding_dimension_referenced_by_fact_table(
    spark, dirty_folder, warehouse, table
):
    model.write_star(spark, dirty_folder, warehouse.location)
    with pytest.raises(ConflictError, match="wrong rows"):
        getattr(model, f"build_dim_{table}")(spark, dirty_folder, warehouse.location)
    assert warehouse.snapshot().version == 1


def test_rejects_existing_facts_after_dimension_keys_are_regenerated(
    spark, dirty_folder, warehouse
):
    model.build_dim_doctors(spark, dirty_folder, warehouse.location)
    for job in (maintenance.apply_claim_corrections, maintenance.append_release):
        with pytest.raises(ConflictError, match="numbered afresh"):
            job(spark, dirty_folder, warehouse.location)


def test_rejects_overwriting_corrected_fact_table(spark, tmp_path, warehouse):
    feed = [make_correction(1, 2, 0, "delete")]
    folder = write_tables(
        tmp_path / "in", fact_claims=claims({}, {}), claim_corrections=feed
    )
    streams.stream_apply_corrections(spark, folder, warehouse.location)
    for job in (model.write_star, model.build_star_schema, model.build_fact_claims):
        with pytest.raises(ConflictError, match="would lose"):
            job(spark, folder, warehouse.location)
    outcomes_df = streams.stream_apply_corrections(spark, folder, warehouse.location)
    assert collect_rows(outcomes_df, "claim_id", "outcome") == [(2, "deleted")]
    assert collect_rows(warehouse.read("fact_claims"), "claim_id") == [(1,)]


@pytest.mark.parametrize("streamed_before", [False, True])
def test_file_stream_does_not_duplicate_batch_load(
    spark, tmp_path, warehouse, streamed_before
):
    folder = make_delivery_folder(tmp_path / "in", 3)
    if streamed_before:
        streams.stream_file_ingest(spark, folder, warehouse.location)
    loading.load_staging(spark, folder, warehouse.location)
    with pytest.raises(ConflictError, match="ledger"):
        streams.stream_file_ingest(spark, folder, warehouse.location)
    assert warehouse.read("staging_medicare").count() == 3


def test_pipeline_detects_changed_input_and_overwritten_tables(
    spark, tmp_path, warehouse
):
    def run_and_count_claims(folder):
        return (
            loading.files_to_reports(spark, folder, warehouse.location)
            .first()
            .total_claims
        )

    original_folder = make_delivery_folder(tmp_path / "first", 1)
    corrected_folder = make_delivery_folder(tmp_path / "corrected", 5)
    assert [
        run_and_count_claims(original_folder),
        run_and_count_claims(corrected_folder),
    ] == [1, 5]
    model.write_star(spark, write_tables(tmp_path / "other"), warehouse.location)
    assert (
        run_and_count_claims(corrected_folder)
        == warehouse.read("fact_claims").count()
        == 5
    )


def test_end_to_end_yearly_reports_after_corrections_and_new_release(
    spark, tmp_path, warehouse, monkeypatch
):
    (tmp_path / "in" / "medicare").mkdir(parents=True)
    (tmp_path / "in" / "medicare" / "2023.csv").write_bytes(make_csv_bytes(LINES))
    loading.files_to_reports(spark, str(tmp_path / "in"), warehouse.location)

    ((costliest_claim_id,),) = collect_rows(
        warehouse.read("fact_claims").filter("total_services = 3"), "claim_id"
    )
    feed_folder = make_table_folder(
        tmp_path / "feed",
        claim_corrections=[make_correction(1, costliest_claim_id, 0, "delete")],
    )
    maintenance.apply_claim_corrections(spark, feed_folder, warehouse.location)
    changes_df = maintenance.refresh_department_totals(
        spark, feed_folder, warehouse.location
    )
    assert collect_rows(changes_df.filter("claims_change != 0"), "paid_change") == [
        (-60_000,)
    ]

    (tmp_path / "2024.csv").write_bytes(
        make_csv_bytes([make_service_line(), make_service_line(npi="77")])
    )
    release_folder = str(tmp_path / "release")
    loading.load_service_lines(spark, str(tmp_path / "2024.csv"), release_folder)
    maintenance.upsert_dim_doctors(spark, release_folder, warehouse.location)
    maintenance.append_release(spark, release_folder, warehouse.location)

    # Compaction and copying both preserve the year partitions.
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["compact", "fact_claims", "--warehouse", warehouse.location])
    target_warehouse = Warehouse(spark, str(tmp_path / "copy"))
    copy_summary_df = model.write_star(
        spark, warehouse.location, target_warehouse.location
    )
    assert {table for table, _ in collect_rows(copy_summary_df)} == set(schemas.MODEL)

    for year, totals in {
        2023: (6, "$164,704"),
        2024: (2, "$80"),
        None: (8, "$164,784"),
    }.items():
        headline_df = reports.headline_financials(
            spark, target_warehouse.location, year=year
        )
        assert collect_rows(headline_df, "total_claims", "total_paid") == [totals]
    assert "service_year" in model.read_table(spark, warehouse.location).columns
    assert (
        "file_id"
        in model.read_table(spark, warehouse.location, "staging_medicare").columns
    )
    Tables(spark, warehouse.location).create_views()
    yearly_counts_df = spark.sql(
        "SELECT service_year, count(*) FROM fact_claims GROUP BY 1"
    )
    assert_same_rows(collect_rows(yearly_counts_df), [(2023, 6), (2024, 2)])


def test_year_filter_requires_year_partitions(spark, dirty_folder):
    with pytest.raises(MissingTableError, match="no years"):
        reports.kpi_cards(spark, dirty_folder, year=2023)


def test_stream_rejects_warehouse_as_source(spark, warehouse):
    with warehouse.draft() as draft:
        draft.declare("claim_corrections", schemas.FEEDS["claim_corrections"])
    with pytest.raises(MissingTableError, match="is a warehouse"):
        streams.stream_daily_corrections(spark, warehouse.location)


@pytest.mark.parametrize(("second_id", "rule"), [(1, "unique"), (None, "not_null")])
def test_primary_key_violation_aborts_write(
    spark, tmp_path, warehouse, second_id, rule
):
    folder = write_tables(
        tmp_path / "in", fact_claims=claims({}, {"claim_id": second_id})
    )
    with pytest.raises(ConstraintError, match=f"fact_claims.*claim_id.*{rule}"):
        model.write_star(spark, folder, warehouse.location)
    assert warehouse.snapshot().table_names == []
