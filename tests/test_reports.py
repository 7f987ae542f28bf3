"""Tests for report thresholds, ties and row order, which unordered comparisons do not cover."""

from remitscope.queries import reports, staging
from tests.building import claims, write_tables
from tests.comparing import assert_matches_sql, collect_rows

REPORTS = (
    "lowest_rate_specialties",
    "top_providers_per_specialty",
    "largest_write_offs",
    "spend_by_city",
    "market_concentration",
)


def doctors(column, *values):
    return [
        {"doctor_id": doctor_id, column: value}
        for doctor_id, value in enumerate(values, start=1)
    ]


def test_specialty_requires_more_than_100_claims(spark, tmp_path):
    rows = claims(
        *[{"doctor_id": 1}] * 100, *[{"doctor_id": 2}] * 100, {"doctor_id": 3}
    )
    folder = write_tables(
        tmp_path,
        fact_claims=rows,
        dim_doctors=doctors("specialty", "Short", "long", "Long"),
    )
    assert collect_rows(reports.lowest_rate_specialties(spark, folder)) == [
        ("Long", 101, "$10,100", "$4,040", "40.0%")
    ]


def test_city_requires_more_than_500_claims(spark, tmp_path):
    rows = claims(*[{"doctor_id": 1}] * 500, *[{"doctor_id": 2}] * 501)
    folder = write_tables(
        tmp_path, fact_claims=rows, dim_doctors=doctors("city", "Alton", "Byron")
    )
    assert collect_rows(reports.spend_by_city(spark, folder)) == [
        ("Byron", 1, 501, 20_040, 40)
    ]


def test_write_off_requires_more_than_one_million_billed(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        fact_claims=claims(
            {"procedure_id": 1, "billed_amount": "1000000.00"},
            {"procedure_id": 2, "billed_amount": "1000000.01"},
        ),
        dim_procedures=[
            {"procedure_id": 1, "description": "At"},
            {"procedure_id": 2, "description": "Above"},
        ],
    )
    assert collect_rows(reports.largest_write_offs(spark, folder), "description") == [
        ("Above",)
    ]


def test_specialties_are_ordered_by_unrounded_rate_then_name(spark, tmp_path):
    amounts = {
        "a": (10_000, 1_001),
        "C": (30, 3),
        "b": (10, 1),
        "unbilled": (0, 5),
        "z": (9, 9),
    }
    rows = [
        {"doctor_id": doctor_id, "billed_amount": billed, "paid_amount": paid}
        for doctor_id, (billed, paid) in enumerate(amounts.values(), start=1)
    ]
    folder = write_tables(
        tmp_path, fact_claims=claims(*rows), dim_doctors=doctors("specialty", *amounts)
    )
    report_df = reports.lowest_rate_specialties(spark, folder, min_claims=0, n=4)
    assert collect_rows(report_df, "specialty", "collection_rate") == [
        ("unbilled", None),
        ("b", "10.0%"),
        ("C", "10.0%"),
        ("a", "10.0%"),
    ]


def test_top_providers_include_ties_at_third_rank(spark, tmp_path):
    rows = [
        {"doctor_id": n, "paid_amount": paid}
        for n, paid in enumerate([7, 9, 6, 7, 8], 1)
    ]
    folder = write_tables(
        tmp_path, fact_claims=claims(*rows), dim_doctors=doctors("specialty", *"aAaAa")
    )
    report_df = reports.top_providers_per_specialty(spark, folder)
    assert collect_rows(report_df, "total_paid", "rank_in_specialty") == [
        (9, 1),
        (8, 2),
        (7, 3),
        (7, 3),
    ]


def test_reports_are_sorted_descending(spark, sample_data):
    for query, column in {
        reports.largest_write_offs: "amount_written_off",
        reports.spend_by_city: "total_paid",
        reports.market_concentration: "market_share_pct",
        staging.action_distribution: "cnt",
    }.items():
        values = [
            row[column] for row in query(spark, str(sample_data / "sf0.01")).collect()
        ]
        assert len(values) > 1 and values == sorted(values, reverse=True)


def test_republishing_overwrites_reports(spark, sample_data, warehouse):
    folder = str(sample_data / "sf0.01")
    reports.publish_revenue_reports(spark, folder, warehouse.location, specialties=2)
    assert warehouse.read("lowest_rate_specialties").count() == 2
    reports.publish_revenue_reports(spark, folder, warehouse.location)
    for name in REPORTS:
        assert_matches_sql(name, warehouse.read(name), folder)


def test_dashboard_pages_publish_datasets(spark, dirty_folder, warehouse):
    for _ in range(2):
        reports.dashboard_overview(spark, dirty_folder, warehouse.location)
        reports.dashboard_geography(spark, dirty_folder, warehouse.location)
    for name in ("payments_by_department", "top_billers"):
        assert_matches_sql(name, warehouse.read(f"dashboard_{name}"), dirty_folder)


def test_department_slicer_is_case_insensitive(spark, dirty_folder):
    filtered_df = reports.slice_by_department(
        spark, dirty_folder, ["clinic", "SUPPORT"]
    )
    assert set(collect_rows(filtered_df, "department_id")) == {(1,), (2,), (5,)}


def test_department_slicer_counts_match_kpi_cards(spark, dirty_folder):
    kpi_df = reports.dashboard_overview(spark, dirty_folder).filter(
        "scope = 'department'"
    )
    totals = dict(collect_rows(kpi_df, "department_type", "total_claims"))
    assert None in totals
    for department_type, total in totals.items():
        assert (
            reports.slice_by_department(
                spark, dirty_folder, department_type or [None]
            ).count()
            == total
        )
    all_claims_df = reports.slice_by_department(spark, dirty_folder, list(totals))
    assert all_claims_df.count() == sum(totals.values())
