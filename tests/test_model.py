"""Tests for the star schema build, verified against hand-computed results."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from remitscope import schemas
from remitscope.operators.keys import ConstraintError
from remitscope.plans import dimensions, facts
from remitscope.queries import audit, model, reports
from remitscope.sources.warehouse import Warehouse
from tests.building import claims, make_df, make_service_line, write_tables
from tests.comparing import assert_same_rows, collect_rows
from tests.worked_example import LINES

BUCKETS = {
    "Urology": "Surgery",
    "Cardiac Surgery": "Surgery",
    "Neurosurgery": "Surgery",
    "Cardiology": "Cardiology",
    "Intensive Cardiac Rehabilitation": "Cardiology",
    "Clinical Laboratory": "Diagnostics",
    "Portable X-Ray Supplier": "Diagnostics",
    "Medical Oncology": "Oncology",
    "Radiation Therapy Center": "Oncology",
    "Family Practice": "Primary Care",
    "INTERNAL MEDICINE": "Primary Care",
    "Neuropsychiatry": "Mental Health",
    "Chiropractic": "Therapy & Rehab",
    "Home Infusion Therapy": "Therapy & Rehab",
    "Anesthesiology": "Emergency & Acute",
    "Pharmacy": "Support Services",
    "Ambulatory Surgical Center": "Support Services",
    "Neurology": "Specialty Medicine",
    " Urology": "Specialty Medicine",
}


def make_enforcement_action(name, outcome, state="IL"):
    return {
        "hosp_name": name,
        "hosp_address": "1 Main",
        "state": state,
        "action": outcome,
    }


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    """Return a warehouse built from the worked example."""
    folder = write_tables(
        tmp_path_factory.mktemp("example"),
        staging_medicare=LINES,
        staging_hospitals=[
            make_enforcement_action(" North ", "Warning Notice"),
            make_enforcement_action("NORTH", "Met Requirements"),
            make_enforcement_action("South", "Closure Notice"),
            make_enforcement_action("South", "CMP Notice"),
            make_enforcement_action("East", "Pending"),
            make_enforcement_action("West", "Warning Notice", state="WI"),
        ],
        staging_icd10=[
            {"raw_line": text}
            for text in (
                "A000    First",
                "a000    Again",
                "S72001A Second, too",
                "9999    Third",
            )
        ]
        + [{"raw_line": ""}, {"raw_line": "   "}, {}],
    )
    example_warehouse = Warehouse(spark)
    model.build_star_schema(spark, folder, example_warehouse.location)
    return example_warehouse


def test_tables_match_declared_schemas(example):
    for table, schema in schemas.MODEL.items():
        assert example.read(table).schema == schema


def test_row_counts_and_headline_totals(example):
    assert dict(collect_rows(example.read("model_check_row_counts"))) == {
        "dim_doctors": 6,
        "dim_procedures": 4,
        "dim_departments": 5,
        "dim_hospitals": 2,
        "dim_diagnoses": 4,
        "fact_claims": 7,
    }
    headline = collect_rows(example.read("model_check_headline"))
    assert headline == [(7, 1549, "$643,356", "$224,704", "34.9%")]


def test_quarantines_line_with_unmatched_padded_specialty(example):
    assert collect_rows(example.read("quarantined_lines")) == [
        (*LINES[-1].values(), "unmatched_specialty")
    ]


def test_mean_payment_includes_quarantined_lines(example):
    mean_payments = dict(
        collect_rows(
            example.read("dim_procedures"), "hcpcs_code", "avg_medicare_payment"
        )
    )
    assert mean_payments["00001"] == Decimal("44.50")


def test_compliance_status_is_lexicographic_max_outcome(example):
    statuses = dict(
        collect_rows(
            example.read("dim_hospitals"), "hospital_name", "compliance_status"
        )
    )
    assert statuses == {"NORTH": "Warning Notice", "South": "CMP Notice"}


def test_deduplicates_diagnoses_and_reports_conflicts(example):
    assert_same_rows(
        collect_rows(example.read("dim_diagnoses").drop("diagnosis_id")),
        [
            ("A000", "First", "Infectious diseases"),
            ("S72001A", "Second, too", "Injury/Trauma"),
            ("9999", "Third", "Other"),
            ("", "", "Other"),
        ],
    )
    assert collect_rows(example.read("dim_diagnoses_conflicts")) == [("A000", 2)]


def test_tied_providers_have_equal_rank_and_market_share(spark, example):
    top_providers_df = reports.top_providers_per_specialty(spark, example.location)
    labs_df = top_providers_df.filter("specialty = 'Clinical Laboratory'").drop(
        "specialty", "city"
    )
    assert_same_rows(
        collect_rows(labs_df), [(" Acme Lab", 40_000, 1), (" Beta Lab", 40_000, 1)]
    )
    shares_df = reports.market_concentration(spark, example.location)
    assert (
        collect_rows(shares_df, "department_type", "market_share_pct")[-2:]
        == [("Diagnostics", 50)] * 2
    )


def test_claims_audit_matches_worked_example(spark, example, warehouse):
    summary_df = audit.claims_audit(spark, example.location, warehouse.location)
    assert sorted(
        collect_rows(summary_df, "place_of_service", "claims", "avg_collection_rate")
    ) == [
        ("F", 3, pytest.approx(0.146683, abs=1e-6)),
        ("O", 2, pytest.approx(0.395334, abs=1e-6)),
    ]
    assert dict(collect_rows(warehouse.read("audit_rule_violations"))) == {
        "paid_above_billed": 1,
        "allowed_above_billed": 2,
        "paid_above_allowed": 0,
        "zero_billed": 0,
    }
    assert collect_rows(warehouse.read("audit_reconciliation")) == [
        (7, 5, 2, 2, 0, True)
    ]
    assert sorted(
        collect_rows(warehouse.read("rejected_claims"), "total_services")
    ) == [(20,), (200,)]
    assert collect_rows(
        warehouse.read("audit_placeholder_charges"), "total_services"
    ) == [(3,)]
    assert warehouse.read("audit_preview").count() == 5
    assert warehouse.read("audit_statistics").count() == 10


def test_counts_duplicates_with_and_without_claim_id(spark, tmp_path):
    rows = claims(
        {}, {"claim_id": 1, "hospital_id": 5}, {}, {"claim_id": 1, "paid_amount": None}
    )
    counts_df = audit.duplicate_row_count(
        spark, write_tables(tmp_path, fact_claims=rows)
    )
    assert collect_rows(counts_df) == [(4, 1, 2, 2)]


def test_drops_only_all_null_columns(spark, example, dirty_folder):
    columns = schemas.MODEL["fact_claims"].names
    pruned_df = audit.drop_empty_columns(spark, example.location)
    assert pruned_df.columns == [name for name in columns if name != "hospital_id"]
    assert audit.drop_empty_columns(spark, dirty_folder).columns == columns


def test_first_matching_rule_sets_department_type(spark):
    lines_df = make_df(
        spark,
        "staging_medicare",
        [make_service_line(provider_type=name) for name in BUCKETS],
    )
    departments_df = dimensions.department_records(lines_df)
    assert (
        dict(collect_rows(departments_df, "department_name", "department_type"))
        == BUCKETS
    )


@pytest.mark.parametrize(
    ("column", "rule"), [("claim_id", "unique"), ("procedure_id", "foreign_key")]
)
def test_fact_constraint_violation_blocks_publish(
    spark, tmp_path, warehouse, monkeypatch, column, rule
):
    original = facts.fact_claims
    monkeypatch.setattr(
        facts,
        "fact_claims",
        lambda *args: original(*args).withColumn(column, F.lit(99)),
    )
    folder = write_tables(tmp_path / "in", staging_medicare=LINES)
    with pytest.raises(ConstraintError, match=f"{column}.*{rule}"):
        model.build_star_schema(spark, folder, warehouse.location)
    assert warehouse.snapshot().table_names == []


def test_duplicate_natural_key_blocks_publish(
    spark, dirty_folder, warehouse, monkeypatch
):
    original = dimensions.doctor_records
    monkeypatch.setattr(
        dimensions, "doctor_records", lambda df: original(df).union(original(df))
    )
    with pytest.raises(ConstraintError, match="npi_number"):
        model.build_dim_doctors(spark, dirty_folder, warehouse.location)
    assert warehouse.snapshot().table_names == []
