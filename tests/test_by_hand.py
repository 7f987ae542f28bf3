"""Test reports on small synthetic inputs against hand-computed results, independent of any SQL."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from remitscope.catalog import QUERIES
from tests.building import (
    BASE_TIMESTAMP,
    claims,
    make_correction,
    make_service_line,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows

DOCTORS = [
    {
        "doctor_id": 1,
        "npi_number": 1,
        "specialty": "Urology",
        "city": "Alton",
        "state": "IL",
    },
    {
        "doctor_id": 2,
        "npi_number": 2,
        "specialty": "Podiatry",
        "city": "ALTON",
        "state": "il",
    },
    {
        "doctor_id": 3,
        "npi_number": 3,
        "specialty": "UROLOGY",
        "city": "Byron",
        "state": "WI",
    },
]
PROCEDURES = [
    {"procedure_id": 1, "hcpcs_code": "A1", "category": "Other"},
    {"procedure_id": 2, "hcpcs_code": "B2", "category": "Drug/Medication"},
]
DEPARTMENTS = [
    {"department_id": 1, "department_type": "Clinic"},
    {"department_id": 2, "department_type": None},
]
ACTIONS = [
    dict(zip(("case_id", "hosp_name", "state", "action", "date_of_action"), values))
    for values in [
        ("A", "North", "IL", "Warning Notice", "1/15/2024"),
        (" a", " NORTH", "il", "warning notice", "2024-01-15"),
        ("A", "North", "IL", "Closure Notice", "3/1/2024"),
        ("B", "South", "IL", "Met Requirements", "1/31/2024"),
        ("B", "South", "IL", "CAP Request", "2/1/2024"),
        ("C", "East", "IL", "Warning Notice", "TBD"),
        ("D", "West", "WI", "Pending", "4/2/2024"),
        ("D", "West", "WI", "Administrative Closure", "4/2/2024"),
    ]
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the tables above, plus any extras, and collects it."""

    def run_query(name, parameters=None, **tables):
        folder = write_tables(
            tmp_path,
            dim_doctors=DOCTORS,
            dim_procedures=PROCEDURES,
            dim_departments=DEPARTMENTS,
            staging_hospitals=ACTIONS,
            **tables,
        )
        return collect_rows(QUERIES[name](spark, folder, **parameters or {}))

    return run_query


def test_revenue_cube(run):
    fact = claims(
        {}, {"doctor_id": 2, "total_services": 3, "paid_amount": 20}, {"doctor_id": 9}
    )
    cube = run("revenue_cube", fact_claims=fact)
    # Only state varies: 8 grouping sets omit it, and the other 8 have rows for "il" and null.
    assert len(cube) == 24
    assert_same_rows(
        [row for row in cube if row[0] in (0, 11, 15)],
        [
            (0, "clinic", "il", "other", "o", 2, 2, 400, 100, 0.25),
            (0, "clinic", None, "other", "o", 1, 1, 100, 40, 0.4),
            (11, None, "il", None, None, 2, 2, 400, 100, 0.25),
            (11, None, None, None, None, 1, 1, 100, 40, 0.4),
            (15, None, None, None, None, 3, 3, 500, 140, 0.28),
        ],
    )


def test_worst_performers(run):
    urology = [{}, {}, {"doctor_id": 3, "department_id": 2, "paid_amount": 10}]
    podiatry = [{"doctor_id": 2, "department_id": d, "paid_amount": 35} for d in (2, 9)]
    fact = claims(*urology, *podiatry, {"doctor_id": 9}, {"doctor_id": 9})
    assert_same_rows(
        run("worst_performers", {"min_claims": 1}, fact_claims=fact),
        [
            ("all", None, "urology", 3, 0.3, 1),
            ("all", None, "podiatry", 2, 0.35, 2),
            ("department", "clinic", "urology", 2, 0.4, 1),
            ("department", None, "podiatry", 2, 0.35, 1),
        ],
    )


def test_cross_check_rates(run):
    invalid_amounts = {"allowed_amount": 101, "paid_amount": 80}
    fact = claims(
        {},
        invalid_amounts,
        {"place_of_service": "F"},
        {"place_of_service": "F", "billed_amount": 0},
        {"place_of_service": "f", **invalid_amounts},
        {"place_of_service": None},
    )
    assert_same_rows(
        run("cross_check_rates", fact_claims=fact),
        [("O", 0.4, 0.6, False), ("F", 0.4, 0.4, True), ("f", None, 0.8, False)],
    )


def test_retained_anomalies(run):
    fact = claims(
        {"paid_amount": 0, "total_services": 100_000},
        {"paid_amount": 0, "billed_amount": "99999.99", "total_services": 99_999},
        {"paid_amount": 0, "allowed_amount": 101},
        {"paid_amount": 0, "allowed_amount": 0, "billed_amount": 0},
    )
    assert_same_rows(
        run("retained_anomalies", fact_claims=fact),
        [
            (1, "zero_paid", 100_000, 100, 0, 0.0),
            (1, "high_volume", 100_000, 100, 0, 0.0),
            (2, "zero_paid", 99_999, Decimal("99999.99"), 0, 0.0),
            (2, "placeholder_charge", 99_999, Decimal("99999.99"), 0, 0.0),
            (4, "zero_paid", 1, 0, 0, None),
        ],
    )


def test_hospitals_by_status(run):
    assert_same_rows(
        run("hospitals_by_status"),
        [
            ("il", "Warning Notice", 2, 2 / 3),
            ("il", "Met Requirements", 1, 1 / 3),
            ("wi", "Administrative Closure", 1, 1.0),
        ],
    )


def test_hospital_latest_status(run):
    assert_same_rows(
        [(row[0], *row[4:]) for row in run("hospital_latest_status")],
        [
            ("north", "Closure Notice", date(2024, 3, 1), "Warning Notice", True),
            ("south", "CAP Request", date(2024, 2, 1), "Met Requirements", True),
            ("east", "Warning Notice", None, "Warning Notice", False),
            (
                "west",
                "Administrative Closure",
                date(2024, 4, 2),
                "Administrative Closure",
                False,
            ),
        ],
    )


def test_enforcement_case_timelines(run):
    assert_same_rows(
        run("enforcement_case_timelines"),
        [
            (
                "a",
                date(2024, 1, 15),
                date(2024, 3, 1),
                46,
                2,
                "warning notice > closure notice",
            ),
            ("b", date(2024, 1, 31), None, None, 2, "met requirements > cap request"),
            (
                "d",
                date(2024, 4, 2),
                date(2024, 4, 2),
                0,
                2,
                "administrative closure > pending",
            ),
        ],
    )


def test_open_cases_by_month(run):
    assert_same_rows(
        run("open_cases_by_month"),
        [
            ("il", date(2024, 1, 1), 2, 0, 2),
            ("il", date(2024, 2, 1), 0, 0, 2),
            ("il", date(2024, 3, 1), 0, 1, 1),
            ("il", date(2024, 4, 1), 0, 0, 1),
            ("wi", date(2024, 4, 1), 1, 1, 0),
        ],
    )


def test_month_end_restatements(run):
    in_march = {"received_at": BASE_TIMESTAMP + timedelta(days=60)}
    overpaid = {"total_services": 2, "billed_amount": 10, "paid_amount": 11}
    feed = [
        make_correction(1, 1, 20, **overpaid),
        make_correction(2, 1, 10, "delete")
        | in_march,  # Stale: older than correction 1.
        make_correction(3, 2, 30, "delete") | in_march,
    ]
    assert_same_rows(
        run(
            "month_end_restatements", fact_claims=claims({}, {}), claim_corrections=feed
        ),
        [(date(2025, 1, 1), 2, 1, 120, 62), (date(2025, 3, 1), 1, 1, 20, 22)],
    )


def test_provider_turnover(run):
    lines = [
        make_service_line(npi=npi, provider_type=" urology")
        for npi in ("1", "01", "2", "4", "none")
    ]
    assert_same_rows(
        run("provider_turnover", staging_medicare=lines),
        [("urology", 1, 0, 1, 1, 1), ("podiatry", 0, 1, 0, 0, 0)],
    )


def test_procedure_yearly_trend(run):
    fact = claims({}, {"total_services": 2, "paid_amount": 30}, {"procedure_id": 2})
    lines = [
        make_service_line(hcpcs_code="a1", total_services="5"),
        make_service_line(hcpcs_code="C3"),
    ]
    lines.append(make_service_line(total_services="0"))
    assert_same_rows(
        run("procedure_yearly_trend", fact_claims=fact, staging_medicare=lines),
        [
            ("a1", "continued", 3, 5, 100, 200, Decimal("66.67"), Decimal("33.33")),
            ("b2", "dropped", 1, 0, 40, 0, None, None),
            ("c3", "new", 0, 1, 0, 40, None, None),
        ],
    )


def test_city_mix_adjusted_rate(run):
    fact = claims(
        {}, {"doctor_id": 2, "paid_amount": 10}, {"doctor_id": 3, "paid_amount": 20}
    )
    # The overall collection rate is 0.3 for urology and 0.1 for podiatry.
    assert_same_rows(
        run("city_mix_adjusted_rate", fact_claims=fact),
        [("il", "alton", 2, 0.25, 0.2, 1.25), ("wi", "byron", 1, 0.2, 0.3, 2 / 3)],
    )


def test_local_market_concentration(run):
    refund = {"paid_amount": -5}
    fact = claims({}, {"total_services": 2}, {"doctor_id": 2}, {"doctor_id": 3}, refund)
    assert_same_rows(
        run("local_market_concentration", fact_claims=fact),
        [
            ("il", "alton", "clinic", 2, 160, 0.75, 1.0, 6_250.0),
            ("wi", "byron", "clinic", 1, 40, 1.0, 1.0, 10_000.0),
        ],
    )


def test_write_off_breakdown(run):
    invalid_amounts = {"allowed_amount": 101}
    fact = claims(
        {"total_services": 2}, {"paid_amount": 0}, invalid_amounts, {"doctor_id": 9}
    )
    assert_same_rows(
        run("write_off_breakdown", fact_claims=fact),
        [
            ("urology", "other", "o", 2, 1, 300, 150, 50, 20, 80),
            (None, "other", "o", 1, 0, 100, 50, 0, 10, 40),
        ],
    )


def test_site_of_service_gap(run):
    facility = {"place_of_service": "F"}
    high_charge = {"total_services": 3, "billed_amount": 500}
    fact = claims(
        {},
        facility,
        facility | high_charge,
        {"place_of_service": "f"},
        {"procedure_id": 2},
    )
    assert_same_rows(
        run("site_of_service_gap", fact_claims=fact),
        [(1, 4, 1, 400.0, 100.0, 0.1, 0.4, 0.25)],
    )


def test_service_intensity(run):
    fact = claims(
        {"total_beneficiaries": 2, "total_services": 12},
        {"doctor_id": 2, "total_beneficiaries": 3, "total_services": 6},
        {"doctor_id": 2, "procedure_id": 2},  # No other provider bills this procedure.
    )
    assert_same_rows(
        run("service_intensity", fact_claims=fact),
        [(1, 1, 12, 4.0, 3.0), (2, 1, 6, 18.0, 1 / 3)],
    )


def test_standardized_payment_gap(run):
    fact = claims(
        {},
        {"doctor_id": 2, "total_services": 2, "standardized_amount": 30},
        {"doctor_id": 3, "standardized_amount": None},
    )
    assert_same_rows(
        run("standardized_payment_gap", fact_claims=fact),
        [("il", "alton", 2, 120, 100, 20, 1.2)],
    )


def test_provider_attribute_conflicts(run):
    lines = [
        make_service_line(city="Alton"),
        make_service_line(npi="01", city=" ALTON"),
        make_service_line(city="Álton", state=None),
    ]
    assert_same_rows(
        run(
            "provider_attribute_conflicts",
            staging_medicare=[*lines, make_service_line(npi="2")],
        ),
        [(1, "city", "alton", 2), (1, "city", "álton", 1)]
        + [(1, "state", "", 2), (1, "state", None, 1)],
    )


def test_repeated_service_lines(run):
    lines = [
        make_service_line(),
        make_service_line(),
        make_service_line(npi="01", hcpcs_code="a1"),
        make_service_line(place_of_service="F"),
    ]
    lines += [make_service_line(npi="2", place_of_service=None)] * 2 + [
        make_service_line(hcpcs_code="")
    ] * 2
    assert_same_rows(
        run("repeated_service_lines", staging_medicare=lines),
        [(1, "a1", "o", 3, 2), (2, "a1", None, 2, 1)],
    )
