"""Tests for source file loading, verified against Python's own decoding and CSV parsing."""

import pyarrow.parquet as pq
import pytest

from remitscope import schemas
from remitscope.jobs import loading, modelling, reporting
from remitscope.queries.loading import (
    files_to_reports,
    load_code_lines,
    load_enforcement,
    load_service_lines,
    load_staging,
)
from remitscope.queries.reports import spend_by_city
from remitscope.queries.sql import statement
from tests.building import append_parquet_file, write_tables
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.deliveries import (
    EDGE_CASE_DELIVERIES,
    make_csv_bytes,
    deliveries,
    parse_staging_rows,
    parse_deliveries,
)
from tests.worked_example import LINES

LOADERS = {
    "medicare": load_service_lines,
    "hospitals": load_enforcement,
    "icd10": load_code_lines,
}


@pytest.fixture(params=["sample", "awkward"])
def delivered(request, sample_data, tmp_path):
    """Return a folder containing a source_files table, and that table's rows as dictionaries."""
    if request.param == "awkward":
        return (
            write_tables(tmp_path / "in", source_files=EDGE_CASE_DELIVERIES),
            EDGE_CASE_DELIVERIES,
        )
    folder = sample_data / "sf0.01"
    return str(folder), pq.read_table(folder / "source_files.parquet").to_pylist()


@pytest.mark.parametrize("source", LOADERS)
def test_loads_all_records_unchanged(spark, delivered, source):
    folder, files = delivered
    loaded_df = LOADERS[source](spark, folder)
    assert loaded_df.columns == ["file_id", *schemas.STAGING[f"staging_{source}"].names]
    assert_same_rows(collect_rows(loaded_df), parse_deliveries(files, source))


def test_all_loaders_accept_raw_files(spark, tmp_path):
    contents = {
        "medicare": make_csv_bytes(LINES),
        "hospitals": b'h\r\n1,Caf\xe9,"a\r\nb"\r\n',
        "icd10": b"A00     First\r\n\r\n",
    }
    for source, content in contents.items():
        (tmp_path / source).mkdir()
        (tmp_path / source / "file.txt").write_bytes(content)
        for path in (tmp_path, tmp_path / source / "file.txt"):
            loaded_df = LOADERS[source](spark, str(path)).drop("file_id")
            assert_same_rows(
                collect_rows(loaded_df), parse_staging_rows(source, content)
            )
    load_summary = collect_rows(load_staging(spark, str(tmp_path)))
    assert_same_rows(
        load_summary, [("medicare", 1, 8), ("hospitals", 1, 1), ("icd10", 1, 2)]
    )


def test_reload_overwrites_staging_tables(spark, delivered, warehouse):
    folder, files = delivered
    expected = [
        (
            source,
            sum(f["source_name"] == source for f in files),
            len(parse_deliveries(files, source)),
        )
        for source in LOADERS
    ]
    for _ in range(2):
        assert_same_rows(
            collect_rows(load_staging(spark, folder, warehouse.location)), expected
        )
    tables = warehouse.snapshot().table_names
    assert len([name for name in tables if name.startswith("load_check_")]) == 5


def test_pipeline_totals_match_reference_sql(spark, delivered, tmp_path):
    folder, files = delivered
    columns = schemas.STAGING["staging_medicare"].names
    rows = [dict(zip(columns, row[1:])) for row in parse_deliveries(files, "medicare")]
    totals = run_sql(
        write_tables(tmp_path / "rows", staging_medicare=rows),
        f"""SELECT count(*) AS claims, sum(total_services)::BIGINT AS services,
                   sum(billed_amount::DECIMAL(26, 2) * total_services) AS billed,
                   sum(paid_amount::DECIMAL(26, 2) * total_services) AS paid,
                   (100 * paid / billed)::DECIMAL(38, 1) AS percent
            FROM ({statement("build_fact_claims")})""",
    )
    assert collect_rows(files_to_reports(spark, folder)) == [
        tuple(totals.to_pylist()[0].values())
    ]


def test_interrupted_pipeline_resumes_from_failed_stage(
    spark, tmp_path, warehouse, monkeypatch
):
    folder = write_tables(
        tmp_path / "in", source_files=deliveries(("medicare", make_csv_bytes(LINES)))
    )
    attempts = []

    def fail_once_after(module, name):
        original = getattr(module, name)

        def flaky_stage(*args):
            attempts.append(name)
            original(*args)
            if attempts.count(name) == 1:
                raise InterruptedError

        monkeypatch.setattr(module, name, flaky_stage)

    stages = {
        "load_staging": loading,
        "build_star_schema": modelling,
        "write_revenue_reports": reporting,
    }
    for name, module in stages.items():
        fail_once_after(module, name)
    for unpublished_table in ("staging_medicare", "fact_claims", "spend_by_city"):
        with pytest.raises(InterruptedError):
            files_to_reports(spark, folder, warehouse.location)
        assert unpublished_table not in warehouse.snapshot()
    for _ in range(2):
        assert collect_rows(files_to_reports(spark, folder, warehouse.location))[0][
            :2
        ] == (7, 1549)
    assert attempts == [name for name in stages for _ in range(2)]

    append_parquet_file(
        folder,
        "source_files",
        deliveries(("medicare", make_csv_bytes(LINES)), first_id=2),
    )
    assert collect_rows(files_to_reports(spark, folder, warehouse.location))[0][:2] == (
        14,
        3098,
    )


def test_pipeline_reads_raw_files_without_source_files_table(
    spark, tmp_path, warehouse
):
    (tmp_path / "in" / "medicare").mkdir(parents=True)
    (tmp_path / "in" / "medicare" / "release 2024.csv").write_bytes(
        make_csv_bytes(LINES)
    )
    headline_df = files_to_reports(
        spark, str(tmp_path / "in"), warehouse.location, city_min_claims=3
    )
    assert collect_rows(headline_df)[0][:2] == (7, 1549)
    assert collect_rows(warehouse.read("spend_by_city"), "city", "claims") == [
        ("Byron", 4)
    ]
    # Any query can also use the warehouse location as its input.
    cities_df = spend_by_city(spark, warehouse.location, min_claims=0)
    assert collect_rows(cities_df, "city", "claims") == [("Alton", 3), ("Byron", 4)]
