"""Builders for small test tables. All names, numbers and addresses are synthetic."""

import random
import uuid
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from remitscope import schemas
from remitscope.sources.tables import STORED_NAMES

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts using the table's schema. Missing columns are null."""
    schema = to_arrow_schema(schemas.TABLES[table])
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    assert all(set(row) <= set(schema.names) for row in rows)
    typed_rows = [
        {
            k: Decimal(str(v)) if k in decimal_cols and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_df(spark, table, rows):
    """Build a DataFrame from dicts using the table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), schemas.TABLES[table])


def append_parquet_file(folder, table, rows):
    """Atomically add a Parquet file to a table directory, so streams never read a partial file."""
    path = Path(folder) / f"{STORED_NAMES.get(table, table)}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path / "_pending")
    (path / "_pending").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_tables(folder, **tables):
    """Write all input tables to a folder; omitted tables are written empty."""
    for table in (*schemas.STAGING, *STORED_NAMES, *schemas.FEEDS):
        append_parquet_file(folder, table, tables.pop(table, []))
    assert not tables
    return str(folder)


def make_service_line(**values):
    """Build a service line whose defaults produce a valid claim, overridden by ``values``."""
    defaults = {
        "npi": "1",
        "provider_type": "Cardiology",
        "hcpcs_code": "A1",
        "place_of_service": "O",
        "total_beneficiaries": "1",
        "total_services": "1",
        "avg_submitted_charge": "$100.00",
        "avg_allowed_amount": "$50.00",
        "avg_payment_amount": "$40.00",
        "avg_standardized_amount": "$40.00",
    }
    return (
        dict.fromkeys(schemas.STAGING_WIDTHS["staging_medicare"], "")
        | defaults
        | values
    )


def claims(*rows):
    """Build one claim per dict of overrides, with valid defaults and IDs starting at 1."""
    defaults = {
        "doctor_id": 1,
        "procedure_id": 1,
        "department_id": 1,
        "total_beneficiaries": 1,
        "total_services": 1,
        "billed_amount": 100,
        "allowed_amount": 50,
        "paid_amount": 40,
        "standardized_amount": 40,
        "place_of_service": "O",
    }
    return [
        {"claim_id": claim_id} | defaults | row
        for claim_id, row in enumerate(rows, start=1)
    ]


def make_correction(
    correction_id, claim_id, offset_minutes, change_type="update", **content
):
    """Build a correction made and received ``offset_minutes`` after ``BASE_TIMESTAMP``."""
    timestamp = BASE_TIMESTAMP + timedelta(minutes=offset_minutes)
    return {
        "correction_id": correction_id,
        "claim_id": claim_id,
        "change_type": change_type,
        "corrected_at": timestamp,
        "received_at": timestamp,
    } | content


def generate_dirty_tables(seed):
    """Generate all tables except deliveries by sampling from small sets of dirty values.

    The low cardinality produces many ties, duplicates and conflicts, and any column may be null.
    """
    rng = random.Random(seed)

    def sample_rows(n_rows, **choices):
        return [
            {k: rng.choice(values) for k, values in choices.items()}
            for _ in range(n_rows)
        ]

    def assign_ids(id_col, rows):
        return [{id_col: row_id, **row} for row_id, row in enumerate(rows, start=1)]

    names = ["Ana", "ANA", " Ana", "Éva", "éva", "", None]
    cities = ["Alton", "ALTON", "Alton", "Alton ", "Álton", "", None]
    states = ["IL", "IL", "il", " IL", "WI", "", None]
    specialties = [
        "Urology",
        "UROLOGY",
        " Urology",
        "Neuropsychiatry",
        " Padded Only",
        "",
        None,
    ]
    codes = ["A1", "a1", "A1 ", "B2", "C3", "d4", "", None]
    places_of_service = ["F", "O", "F", "O", "f", "", None]
    raw_amounts = ["$1,234.56", "48.005", " $7 ", "-.005", "0", "+3.", "19.99"] * 6
    raw_amounts += [
        None,
        None,
        "",
        "n/a",
        "1e3",
        "9999999999.995",
        "\t1",
        "1\n",
        "١٢",
        "1 2",
    ]
    raw_counts = ["1,200", "10.5", "2.495", "0", "-1.5", " 7 "] * 5
    raw_counts += [None, None, "", "<11", "$5", "2147483647.5"]
    claim_choices = {
        "doctor_id": [1] * 15 + list(range(1, 34)) + [None],
        "procedure_id": [1] * 6 + list(range(1, 13)) + [None],
        "department_id": [1, 1, 1, 2, 3, 4, 5, 9, None],
        "total_beneficiaries": [1, 11, None],
        "total_services": [1, 1, 2, 3, 7, 40, 100_000, 0, -2, None],
        "billed_amount": ["100.00"] * 6
        + ["100.01", "250.50", "99999.99", "0", "-5.00", None],
        "allowed_amount": ["50.00"] * 5 + ["100.00", "300.00", "-9.00", None],
        "paid_amount": ["40.00"] * 3 + ["0", "0.01", "60.25", "100.01", "-9.00", None],
        "standardized_amount": ["40.00", None],
        "place_of_service": places_of_service,
    }
    corrections = assign_ids(
        "correction_id",
        sample_rows(
            300,
            claim_id=[1] * 20 + list(range(1, 40)) + list(range(9_000, 9_010)),
            change_type=["insert", "update", "update", "delete", "DELETE"],
            corrected_at=[
                BASE_TIMESTAMP
                + timedelta(days=day, minutes=minute, microseconds=microsecond)
                for day in (0, 31, 120)
                for minute in (-30, 0, 30, 60, 200)
                for microsecond in (0, 0, 1)
            ],
            **claim_choices,
        ),
    )
    for row in corrections:
        row["received_at"] = row["corrected_at"] + timedelta(
            hours=rng.choice([0, 24, 25, 900])
        )

    return {
        "staging_medicare": sample_rows(
            500,
            npi=["1", "01", " 1 ", *map(str, range(2, 25))]
            + ["9" * 18, "9" * 19, "1O", "-1", "", None],
            first_name=names,
            last_name=names,
            credentials=["MD", "MD", None],
            entity_code=["I", "i", "O", "O ", None],
            city=cities,
            state=states,
            provider_type=specialties,
            hcpcs_code=codes,
            hcpcs_desc=["Visit", " Visit", "visit", "", None],
            hcpcs_drug_ind=["Y", "n", " N", None],
            place_of_service=places_of_service,
            total_beneficiaries=raw_counts,
            total_services=raw_counts,
            avg_submitted_charge=raw_amounts,
            avg_allowed_amount=raw_amounts,
            avg_payment_amount=raw_amounts,
            avg_standardized_amount=raw_amounts,
        )
        + [make_service_line(npi="30", first_name="Ana", city="Alton", state="IL")] * 3
        + [{}],
        "staging_hospitals": sample_rows(
            600,
            case_id=["1", " 1", "a", "A", *map(str, range(2, 30)), "", None],
            hosp_name=["North", " NORTH ", "Nörth", "", None],
            hosp_address=["1 Main", "1 MAIN ", "", None],
            city=cities,
            state=states,
            action=[
                "Warning Notice",
                "WARNING NOTICE",
                " warning notice",
                "CAP Request",
            ]
            + ["cmp notice", "Closure Notice", "Met Requirements", "Pending", "", None],
            date_of_action=[
                "1/1/2024",
                "01/01/2024",
                " 2024-03-31 ",
                "4/1/2024",
                "2/29/2024",
            ]
            + [
                "2025-02-10",
                "2/30/2024",
                "2024-3-5",
                "5/7/24",
                "0000-01-01",
                "TBD",
                None,
            ],
        ),
        "staging_icd10": sample_rows(
            40,
            raw_line=["A000    First", "a000    Again", "S72001A Second, with comma"]
            + [
                "9999    Third",
                " B10    Shifted",
                "Z9",
                "É1\tTab",
                "X" * 601,
                "   ",
                "",
                None,
            ],
        ),
        "fact_claims": assign_ids(
            "claim_id", sample_rows(2_500, hospital_id=[None, None, 5], **claim_choices)
        ),
        "dim_doctors": assign_ids(
            "doctor_id",
            sample_rows(
                30,
                npi_number=[*range(15, 35), 30, None],
                first_name=names,
                last_name=names,
                specialty=specialties,
                gender=[None, "F"],
                city=cities,
                state=states,
                entity_type=["Individual", "INDIVIDUAL", "Organization", None],
            ),
        )
        + [
            {"doctor_id": 90, "npi_number": 30, "first_name": "ANA", "last_name": ""}
            | {
                "specialty": "cardiology",
                "credentials": "",
                "city": "Alton",
                "state": "il",
            }
            | {"entity_type": "Unknown"}
        ],
        "dim_procedures": assign_ids(
            "procedure_id",
            sample_rows(
                10,
                hcpcs_code=["A1", "a1", "B2", "Z9", "", None],
                description=["Visit", "VISIT", None],
                category=["Other", "OTHER", "Drug/Medication", None],
                avg_medicare_payment=["1.00", None],
            ),
        ),
        "dim_departments": assign_ids(
            "department_id",
            [
                {"department_name": "Urology", "department_type": "Clinic"},
                {"department_name": "urology", "department_type": "CLINIC"},
                {"department_name": "Padded Only", "department_type": "Clinic "},
                {"department_name": "Pathology", "department_type": None},
                {"department_name": "Pharmacy", "department_type": "Support"},
                {"department_name": "Unused", "department_type": "SUPPORT"},
            ],
        ),
        "claim_corrections": corrections + rng.sample(corrections, 40),
    }
