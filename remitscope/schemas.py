"""Schema definitions for the staging tables, the star schema and the feeds."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
ID = LongType()
COUNT = IntegerType()
MONEY = DecimalType(12, 2)
TIMESTAMP = TimestampType()


def table_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Staging columns in file order, with each column's declared width in characters.
# Widths are audited but not enforced.
STAGING_WIDTHS = {
    "staging_medicare": {
        "npi": 20,
        "last_name": 100,
        "first_name": 100,
        "middle_initial": 10,
        "credentials": 50,
        "entity_code": 5,
        "street1": 200,
        "street2": 200,
        "city": 100,
        "state": 10,
        "state_fips": 10,
        "zip": 20,
        "ruca": 10,
        "ruca_desc": 300,
        "country": 10,
        "provider_type": 150,
        "medicare_participating": 5,
        "hcpcs_code": 10,
        "hcpcs_desc": 500,
        "hcpcs_drug_ind": 5,
        "place_of_service": 5,
        "total_beneficiaries": 20,
        "total_services": 20,
        "total_bene_day_services": 20,
        "avg_submitted_charge": 30,
        "avg_allowed_amount": 30,
        "avg_payment_amount": 30,
        "avg_standardized_amount": 30,
    },
    "staging_hospitals": {
        "case_id": 20,
        "hosp_name": 255,
        "hosp_address": 255,
        "city": 100,
        "state": 10,
        "action": 100,
        "date_of_action": 20,
    },
    "staging_icd10": {"raw_line": 600},
}

STAGING = {
    table: table_schema(**dict.fromkeys(widths, TEXT))
    for table, widths in STAGING_WIDTHS.items()
}

MODEL = {
    "dim_doctors": table_schema(
        doctor_id=ID,
        npi_number=ID,
        first_name=TEXT,
        last_name=TEXT,
        specialty=TEXT,
        gender=TEXT,
        credentials=TEXT,
        city=TEXT,
        state=TEXT,
        entity_type=TEXT,
    ),
    "dim_procedures": table_schema(
        procedure_id=ID,
        hcpcs_code=TEXT,
        description=TEXT,
        category=TEXT,
        avg_medicare_payment=MONEY,
    ),
    "dim_departments": table_schema(
        department_id=ID, department_name=TEXT, department_type=TEXT, floor=COUNT
    ),
    "dim_hospitals": table_schema(
        hospital_id=ID,
        hospital_name=TEXT,
        address=TEXT,
        city=TEXT,
        state=TEXT,
        compliance_status=TEXT,
    ),
    "dim_diagnoses": table_schema(
        diagnosis_id=ID, icd10_code=TEXT, description=TEXT, category=TEXT
    ),
    "fact_claims": table_schema(
        claim_id=ID,
        doctor_id=ID,
        procedure_id=ID,
        hospital_id=ID,
        department_id=ID,
        total_beneficiaries=COUNT,
        total_services=COUNT,
        billed_amount=MONEY,
        allowed_amount=MONEY,
        paid_amount=MONEY,
        standardized_amount=MONEY,
        place_of_service=TEXT,
    ),
}

CLAIM_COUNTS = ("total_beneficiaries", "total_services")
CLAIM_AMOUNTS = (
    "billed_amount",
    "allowed_amount",
    "paid_amount",
    "standardized_amount",
)
CLAIM_MEASURES = CLAIM_COUNTS + CLAIM_AMOUNTS
CLAIM_FOREIGN_KEYS = ("doctor_id", "procedure_id", "department_id")
# Columns that a correction overwrites: all except claim_id and the reserved hospital_id.
CLAIM_CONTENT = (*CLAIM_FOREIGN_KEYS, *CLAIM_MEASURES, "place_of_service")

FEEDS = {
    "source_files": table_schema(
        file_id=ID, source_name=TEXT, delivered_at=TIMESTAMP, content=BinaryType()
    ),
    "claim_corrections": table_schema(
        correction_id=ID,
        claim_id=ID,
        change_type=TEXT,
        corrected_at=TIMESTAMP,
        received_at=TIMESTAMP,
        **{name: MODEL["fact_claims"][name].dataType for name in CLAIM_CONTENT},
    ),
}

TABLES = {**STAGING, **MODEL, **FEEDS}
