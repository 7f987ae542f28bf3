"""Tests that releases and corrections are idempotent and independent of batching."""

import random

import pytest

from remitscope.jobs import corrections as jobs
from remitscope.queries import maintenance, reports
from remitscope.sources.tables import Tables
from remitscope.sources.warehouse import Draft
from tests.building import (
    claims,
    make_correction,
    generate_dirty_tables,
    make_df,
    make_service_line,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


def make_shuffled_batches(spark):
    feed = generate_dirty_tables(seed=1)["claim_corrections"]
    random.Random(0).shuffle(feed)
    batches = [feed[:40], feed[40:200], [], feed[200:], feed[:100]]
    return [make_df(spark, "claim_corrections", batch) for batch in batches]


@pytest.mark.parametrize(
    ("table", "key"), [("doctors", "doctor_id"), ("procedures", "procedure_id")]
)
def test_upsert_preserves_keys_and_is_idempotent(
    spark, dirty_folder, warehouse, table, key
):
    upsert = getattr(maintenance, f"upsert_dim_{table}")
    dim_df = Tables(spark, dirty_folder).read(f"dim_{table}")
    existing_keys = {surrogate_key for (surrogate_key,) in collect_rows(dim_df, key)}
    key_pairs = collect_rows(
        upsert(spark, dirty_folder, warehouse.location), f"stored_{key}", key
    )
    assert {new for old, new in key_pairs if old == new} == existing_keys
    inserted_keys = [new for old, new in key_pairs if old is None]
    assert inserted_keys and min(inserted_keys) > max(existing_keys)

    first_run_rows = collect_rows(warehouse.read(f"dim_{table}"))
    outcomes = set(
        collect_rows(upsert(spark, dirty_folder, warehouse.location), "outcome")
    )
    assert not outcomes & {("inserted",), ("updated",)}
    assert_same_rows(collect_rows(warehouse.read(f"dim_{table}")), first_run_rows)


def test_upsert_preserves_columns_missing_from_release(spark, dirty_folder, warehouse):
    maintenance.upsert_dim_doctors(spark, dirty_folder, warehouse.location)
    existing_rows = set(
        collect_rows(Tables(spark, dirty_folder).doctors, "doctor_id", "gender")
    )
    assert existing_rows < set(
        collect_rows(warehouse.read("dim_doctors"), "doctor_id", "gender")
    )


def test_history_tracks_provider_changes_across_years(spark, tmp_path, warehouse):
    existing_rows = [
        {
            "doctor_id": 1,
            "npi_number": 1,
            "specialty": "Cardiology",
            "city": "A",
            "state": "",
        }
    ]
    for run_index, (year, city) in enumerate(
        [(2024, "B"), (2024, "B"), (2025, "X"), (2025, "a")]
    ):
        folder = write_tables(
            tmp_path / str(run_index),
            dim_doctors=existing_rows,
            staging_medicare=[make_service_line(city=city)],
        )
        history_df = maintenance.doctor_history(
            spark, folder, warehouse.location, release_year=year
        )
    assert_same_rows(
        collect_rows(history_df, "city", "from_year", "to_year", "is_current"),
        [("A", 2023, 2023, False), ("B", 2024, 2024, False), ("a", 2025, None, True)],
    )
    with pytest.raises(ValueError, match="beyond 2024"):
        maintenance.doctor_history(spark, folder, warehouse.location, release_year=2024)


def test_history_handles_duplicate_and_missing_npis(spark, tmp_path, warehouse):
    npi_cities = [
        (1, "A"),
        (1, "B"),
        (2, "A"),
        (2, "B"),
        (3, None),
        (4, "A"),
        (None, "A"),
    ]
    existing_rows = [
        {
            "doctor_id": key,
            "npi_number": npi,
            "specialty": "Cardiology",
            "city": city,
            "state": "",
        }
        for key, (npi, city) in enumerate(npi_cities)
    ]
    incoming_rows = [("1", "b"), ("2", "C"), ("3", None), ("5", None), (None, "A")]
    lines = [make_service_line(npi=npi, city=city) for npi, city in incoming_rows]
    folder = write_tables(
        tmp_path / "release", dim_doctors=existing_rows, staging_medicare=lines
    )
    for year in (2024, 2024, 2025):
        history_df = maintenance.doctor_history(
            spark, folder, warehouse.location, release_year=year
        )
        assert_same_rows(
            collect_rows(
                history_df, "npi_number", "city", "from_year", "to_year", "is_current"
            ),
            [
                (1, "A", 2023, 2023, False),
                (1, "B", 2023, None, True),
                (2, "A", 2023, 2023, False),
                (2, "B", 2023, 2023, False),
                (2, "C", 2024, None, True),
                (3, None, 2023, None, True),
                (4, "A", 2023, None, True),
                (5, None, 2024, None, True),
                (None, "A", 2023, None, True),
            ],
        )


def test_reloading_year_leaves_other_partition_unchanged(
    spark, dirty_folder, warehouse
):
    maintenance.append_release(spark, dirty_folder, warehouse.location)
    before = warehouse.snapshot()
    totals_df = maintenance.append_release(spark, dirty_folder, warehouse.location)
    after = warehouse.snapshot()
    assert_matches_sql("append_release", totals_df, dirty_folder)

    fact_table = "fact_claims"
    assert (
        after.read(fact_table, 2023).inputFiles()
        == before.read(fact_table, 2023).inputFiles()
    )
    claim_ids = collect_rows(after.read(fact_table), "claim_id")
    assert len(set(claim_ids)) == len(claim_ids)
    for name in ("doctor", "procedure", "department"):
        dim_df = after.read(f"dim_{name}s")
        assert_same_rows(
            collect_rows(dim_df), collect_rows(before.read(f"dim_{name}s"))
        )
        assert (
            after.read(fact_table, 2024)
            .join(dim_df, f"{name}_id", "left_anti")
            .isEmpty()
        )
    output_count = (
        after.read(fact_table, 2024).count()
        + after.read("quarantined_lines_by_year").count()
    )
    assert output_count == Tables(spark, dirty_folder).service_lines.count()


@pytest.mark.parametrize(
    "job", [maintenance.append_release, maintenance.apply_claim_corrections]
)
def test_failure_before_publish_leaves_tables_unchanged(
    spark, tmp_path, dirty_folder, warehouse, monkeypatch, job
):
    def collect_published_tables():
        return {
            name: collect_rows(warehouse.read(name))
            for name in warehouse.snapshot().table_names
        }

    def fail_publish(draft):
        raise InterruptedError

    seed_folder = write_tables(
        tmp_path / "in", fact_claims=claims({}), staging_medicare=[make_service_line()]
    )
    job(spark, seed_folder, warehouse.location)
    before = collect_published_tables()
    monkeypatch.setattr(Draft, "publish", fail_publish)
    with pytest.raises(InterruptedError):
        job(spark, dirty_folder, warehouse.location)
    assert collect_published_tables() == before


def test_reports_reflect_corrections_and_new_release(spark, tmp_path, warehouse):
    folder = write_tables(
        tmp_path / "in",
        fact_claims=claims({}, {}),
        claim_corrections=[make_correction(1, 2, 0, total_services=1, paid_amount=5)],
        staging_medicare=[make_service_line(avg_payment_amount="$7")],
    )
    for job, expected_totals in [
        (maintenance.apply_claim_corrections, (2, 45)),
        (maintenance.append_release, (3, 52)),
    ]:
        job(spark, folder, warehouse.location)
        kpi_df = reports.kpi_cards(spark, warehouse.location)
        assert collect_rows(kpi_df, "total_claims", "total_paid") == [expected_totals]
    with pytest.raises(ValueError, match="no service year"):
        maintenance.apply_claim_corrections(spark, folder, warehouse.location)
    with pytest.raises(ValueError, match="replace the stored claims"):
        maintenance.append_release(spark, folder, warehouse.location, release_year=2023)


@pytest.mark.parametrize("compacted", [False, True])
def test_merged_fact_is_independent_of_batching(
    spark, dirty_folder, warehouse, compacted
):
    for batch_index, batch_df in enumerate(make_shuffled_batches(spark)):
        with warehouse.draft() as draft:
            jobs.prepare_fact_for_merge(draft, Tables(spark, dirty_folder).claims)
            jobs.merge_corrections(draft, batch_df)
            if compacted and batch_index < 2:
                jobs.compact_table(draft, jobs.FACT_TABLE)
    assert_matches_sql(
        "apply_claim_corrections", warehouse.read(jobs.FACT_TABLE), dirty_folder
    )
    outcomes_df = jobs.get_claim_outcomes(warehouse.snapshot())
    assert_matches_sql("stream_apply_corrections", outcomes_df, dirty_folder)


def test_sparse_corrections_do_not_read_or_rewrite_fact_table(
    spark, warehouse, monkeypatch
):
    existing_df = make_df(spark, "fact_claims", claims(*[{"hospital_id": 5}] * 8_000))
    with warehouse.draft() as draft:
        jobs.prepare_fact_for_merge(
            draft, existing_df.repartitionByRange(8, "claim_id")
        )
    base_files = set(warehouse.read(jobs.FACT_TABLE).inputFiles())

    tables_read, original_read = [], Draft.unamended
    monkeypatch.setattr(
        Draft,
        "unamended",
        lambda *args: tables_read.append(args[1]) or original_read(*args),
    )
    deletions = [make_correction(i, 16 * i, 10, "delete") for i in range(1, 501)]
    for batch in (deletions, [make_correction(501, 16, 20, paid_amount=1)]):
        with warehouse.draft() as draft:
            jobs.merge_corrections(draft, make_df(spark, "claim_corrections", batch))
    assert jobs.HISTORY_TABLE in tables_read and jobs.FACT_TABLE not in tables_read

    fact_df = warehouse.read(jobs.FACT_TABLE)
    assert len(base_files) == 8 and base_files < set(fact_df.inputFiles())
    assert spark.read.parquet(*fact_df.inputFiles()).count() == 8_000 + 500 + 2
    assert fact_df.count() == 7_501
    # A claim restored after deletion keeps its original hospital_id.
    assert collect_rows(
        fact_df.filter("claim_id = 16"), "hospital_id", "paid_amount"
    ) == [(5, 1)]


def test_incremental_totals_match_full_recompute(spark, dirty_folder, warehouse):
    existing_df = Tables(spark, dirty_folder).claims
    for batch_df in make_shuffled_batches(spark):
        with warehouse.draft() as draft:
            totals_df = jobs.refresh_department_totals(draft, existing_df, batch_df)
    assert_matches_sql("refresh_department_totals", totals_df, dirty_folder)
