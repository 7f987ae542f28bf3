"""Build and validate a star schema from the staging tables.

Every function writes to a draft and raises :class:`~remitscope.operators.keys.ConstraintError`
if a check fails, in which case the draft is never published.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope import rules, schemas
from remitscope.jobs.corrections import FACT_TABLE, HISTORY_TABLE
from remitscope.operators.cleaning import conform_to_schema
from remitscope.operators.grouping import union_all
from remitscope.operators.keys import (
    assign_surrogate_key,
    check_keys,
    require_no_violations,
)
from remitscope.plans import dimensions, facts, model_checks, revenue
from remitscope.session import run_concurrently
from remitscope.sources.scratch import materialize, scratch_scope
from remitscope.sources.tables import FRESH_KEYS, Staging, Star
from remitscope.sources.warehouse import ConflictError, Draft


class TableKeys(NamedTuple):
    """A model table's primary key, natural key and additional non-nullable columns."""

    primary: str
    natural: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def unique(self) -> tuple[str, ...]:
        """The natural key if it is a single column, otherwise an empty tuple."""
        return self.natural if len(self.natural) == 1 else ()


MODEL_KEYS = {
    "dim_doctors": TableKeys("doctor_id", ("npi_number",)),
    "dim_procedures": TableKeys("procedure_id", ("hcpcs_code",)),
    "dim_departments": TableKeys(
        "department_id", ("department_name",), ("department_name",)
    ),
    "dim_hospitals": TableKeys(
        "hospital_id", ("hospital_name", "address", "city"), ("hospital_name",)
    ),
    "dim_diagnoses": TableKeys("diagnosis_id", ("icd10_code",)),
    "fact_claims": TableKeys("claim_id"),
}

# Dimensions referenced by the fact table, and the functions that build them from service lines.
CLAIM_DIMENSIONS = {
    "dim_doctors": dimensions.doctor_records,
    "dim_procedures": dimensions.procedure_records,
    "dim_departments": dimensions.department_records,
}


def build_dimension(draft: Draft, table: str, records: DataFrame) -> DataFrame:
    """Validate and write a single dimension. Fails if an existing fact table references it."""
    if table in CLAIM_DIMENSIONS:
        if FACT_TABLE in draft:
            raise ConflictError(
                f"Numbering {table} afresh would point the claims in {draft.location} to the wrong "
                "rows. Use build_star_schema, or keep the keys with an upsert or append_release."
            )
        draft.marks[FRESH_KEYS] = True
    keys = MODEL_KEYS[table]
    records = materialize(records)
    require_no_violations(check_keys(records, keys.unique, keys.required), table)
    return _write_dimension(draft, table, records)


def write_claims(draft: Draft, lines: DataFrame) -> Star:
    """Write the fact table and its three dimensions, routing invalid lines to ``quarantined_lines``.

    Dimensions are written first so that the lines can be parsed, joined to their surrogate keys
    and routed in a single pass.
    """

    def write_claim_dimension(table: str) -> DataFrame:
        return _write_dimension(
            draft, table, materialize(CLAIM_DIMENSIONS[table](lines))
        )

    _require_replaceable_fact(draft)
    steps = [partial(write_claim_dimension, table) for table in CLAIM_DIMENSIONS]
    with scratch_scope(draft.spark):
        claims_df = facts.fact_claims(lines, *run_concurrently(draft.spark, steps))
    draft.leave_out(FACT_TABLE)
    draft.declare(FACT_TABLE, schemas.MODEL[FACT_TABLE])
    invalid_df = draft.append_where(
        FACT_TABLE, claims_df, F.col("outcome") == facts.LOADED
    )
    draft.write("quarantined_lines", facts.quarantined_lines(invalid_df))
    return Star.from_tables(draft.read)


def reconcile_lines(draft: Draft, lines: DataFrame) -> DataFrame:
    """Write the quarantined lines and per-outcome totals without building the model."""
    with scratch_scope(draft.spark):
        departments_df = dimensions.department_records(lines).withColumn(
            "department_id", F.lit(0)
        )
        validated_df = facts.validate_lines(lines, materialize(departments_df))
        validated_df = materialize(
            validated_df.select("outcome", "raw", "paid_amount", "total_services")
        )
        draft.write_all(
            {
                "quarantined_lines": facts.quarantined_lines(validated_df),
                "line_outcomes": facts.outcome_totals(validated_df),
            }
        )
    return draft.read("line_outcomes")


def build_star_schema(
    draft: Draft, staging: Staging, state: str = rules.HOME_STATE
) -> Star:
    """Write the five dimensions and fact table, enforce constraints and write the model checks."""
    _require_replaceable_fact(draft)
    hospitals_df = dimensions.hospital_records(staging.hospitals, state)
    diagnoses_df = dimensions.diagnosis_records(staging.icd10)

    def write_standalone_dimension(table: str, records: DataFrame) -> None:
        dimension_df = _write_dimension(draft, table, materialize(records))
        require_no_violations(_check_table_keys(table, dimension_df), "The model")

    star, *_ = run_concurrently(
        draft.spark,
        [
            partial(write_claims, draft, staging.medicare),
            partial(write_standalone_dimension, "dim_hospitals", hospitals_df),
            partial(write_standalone_dimension, "dim_diagnoses", diagnoses_df),
        ],
    )
    run_concurrently(
        draft.spark,
        [partial(_enforce_keys, star), *_build_model_check_steps(draft, star)],
    )
    return star


def write_star(draft: Draft, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Overwrite the warehouse's model with prebuilt tables, conformed to their declared schemas.

    Missing columns are filled with nulls, and a multi-year fact table is partitioned by
    ``service_year``. Fails on null or duplicate primary keys.
    """

    def write_table(table: str) -> DataFrame:
        df, schema = tables[table], schemas.MODEL[table]
        if "service_year" not in df.columns:
            return draft.write(table, conform_to_schema(df, schema))
        df = df.select(*schema.names, "service_year")
        draft.declare(table, df.schema)
        for (year,) in df.select("service_year").distinct().collect():
            draft.append(table, df.filter(F.col("service_year") == year), part=year)
        return draft.read(table)

    _require_replaceable_fact(draft)
    for table in tables:
        draft.leave_out(table)
        draft.leave_out(f"{table}_conflicts")
    written_tables = dict(
        zip(
            tables,
            run_concurrently(draft.spark, [partial(write_table, t) for t in tables]),
        )
    )
    primary_keys = {table: TableKeys(MODEL_KEYS[table].primary) for table in tables}
    violations_df = union_all(
        _check_table_keys(t, written_tables[t], primary_keys[t]) for t in tables
    )
    require_no_violations(violations_df, "The model")
    return written_tables


def _require_replaceable_fact(draft: Draft) -> None:
    if HISTORY_TABLE in draft or (
        FACT_TABLE in draft and "service_year" in draft.schema(FACT_TABLE).names
    ):
        raise ConflictError(
            f"The claims in {draft.location} have taken corrections or releases, which a new fact "
            "would lose. Publish it to a new warehouse."
        )


def _write_dimension(draft: Draft, table: str, records: DataFrame) -> DataFrame:
    """Assign surrogate keys to materialized records and write the dimension.

    Natural keys with conflicting source rows are written to ``<table>_conflicts``.
    """
    keys = MODEL_KEYS[table]
    keyed_df = assign_surrogate_key(records, keys.natural, keys.primary)
    outputs = {table: conform_to_schema(keyed_df, schemas.MODEL[table])}
    if "versions" in records.columns:
        conflicts_df = records.filter("versions > 1").select(*keys.natural, "versions")
        outputs[f"{table}_conflicts"] = conflicts_df
    return draft.write_all(outputs)[table]


def _check_table_keys(
    table: str, rows: DataFrame, keys: TableKeys | None = None
) -> DataFrame:
    keys = keys or MODEL_KEYS[table]
    unique_cols = (keys.primary, *keys.unique)
    required_cols = (keys.primary, *keys.required)
    return check_keys(rows, unique_cols, required_cols).select(
        F.lit(table).alias("tbl"), "*"
    )


def _enforce_keys(star: Star) -> None:
    """Enforce all key and foreign key constraints on the star schema in a single Spark action."""
    key_checks = [
        _check_table_keys(table, df) for table, df in star.by_table_name().items()
    ]
    orphan_counts_df = model_checks.orphan_audit(star).selectExpr(
        f"'{FACT_TABLE}' AS tbl",
        "foreign_key AS column_name",
        "'foreign_key' AS rule",
        "orphans AS violations",
    )
    require_no_violations(union_all([*key_checks, orphan_counts_df]), "The model")


def _build_model_check_steps(draft: Draft, star: Star) -> list[Callable[[], object]]:
    """Return the callables that write the model check tables."""

    def write_totals() -> None:
        headline_df = draft.write(
            "model_check_headline", revenue.headline_financials(star.claims)
        )
        dim_tables = {
            table: draft.read(table) for table in schemas.MODEL if table != FACT_TABLE
        }
        fact_count_df = headline_df.select(F.lit(FACT_TABLE), "total_claims")
        draft.write(
            "model_check_row_counts",
            model_checks.model_row_counts(dim_tables).union(fact_count_df),
        )

    label_counts = {
        "model_check_entities": model_checks.providers_by_entity(star.doctors),
        "model_check_buckets": model_checks.specialties_by_department(star.departments),
        "model_check_statuses": model_checks.hospitals_by_compliance(
            draft.read("dim_hospitals")
        ),
    }
    return [write_totals, partial(draft.write_all, label_counts)]
