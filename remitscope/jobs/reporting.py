"""Reporting job: write the revenue reports and dashboard datasets from a star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.operators.grouping import union_all
from remitscope.plans import dashboard, revenue
from remitscope.plans.measures import doctor_totals
from remitscope.sources.scratch import materialize
from remitscope.sources.tables import Star
from remitscope.sources.warehouse import Draft

# Maps each report name in the control totals to its table and payment column.
_CONTROL_TOTALS = {
    "specialties": ("lowest_rate_specialty_totals", "total_paid"),
    "providers": ("top_providers_per_specialty", "total_paid"),
    "write_offs": ("largest_write_offs", "total_paid"),
    "cities": ("spend_by_city", "total_paid"),
    "concentration": ("market_concentration", "top_provider_paid"),
}


@dataclass(frozen=True)
class ReportSettings:
    """Thresholds a group must exceed to be reported, and top-N limits for the reports."""

    specialty_min_claims: int = 100
    specialties: int = 15
    provider_ranks: int = 3
    write_off_min_billed: int = 1_000_000
    write_offs: int = 15
    city_min_claims: int = 500
    cities: int = 20


def write_revenue_reports(
    draft: Draft, star: Star, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Write the five revenue reports and return control totals computed from the written tables.

    The specialty report contains rounded strings, so its exact values go in a separate table.
    """
    doctor_totals_df = _materialize_doctor_totals(star.claims, star.doctors)
    specialty_args = (
        doctor_totals_df,
        settings.specialty_min_claims,
        settings.specialties,
    )
    written_tables = draft.write_all(
        {
            "lowest_rate_specialties": revenue.lowest_rate_specialties(*specialty_args),
            "lowest_rate_specialty_totals": revenue.lowest_rate_specialty_totals(
                *specialty_args
            ),
            "top_providers_per_specialty": revenue.top_providers_per_specialty(
                doctor_totals_df, settings.provider_ranks
            ),
            "largest_write_offs": revenue.largest_write_offs(
                star.claims,
                star.procedures,
                settings.write_off_min_billed,
                settings.write_offs,
            ),
            "spend_by_city": revenue.spend_by_city(
                doctor_totals_df, settings.city_min_claims, settings.cities
            ),
            "market_concentration": revenue.market_concentration(
                star.claims, star.doctors, star.departments
            ),
        }
    )
    control_totals = union_all(
        written_tables[table_name].agg(
            F.lit(report_name).alias("report"),
            F.count("*").alias("n_rows"),
            F.sum(paid_col).alias("paid_covered"),
        )
        for report_name, (table_name, paid_col) in _CONTROL_TOTALS.items()
    )
    return draft.write("report_control_totals", control_totals)


def write_overview_page(
    draft: Draft, claims: DataFrame, departments: DataFrame
) -> DataFrame:
    """Write the KPI cards for every slicer selection, and the payments-by-department chart data."""
    cards = draft.write("dashboard_cards", dashboard.overview(claims, departments))
    chart_df = cards.filter("scope = 'department'").select(
        "department_type", "total_paid"
    )
    draft.write("dashboard_payments_by_department", chart_df)
    return cards


def write_geography_page(
    draft: Draft, claims: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Write the dataset for the two city charts, and the top billers table."""
    doctor_totals_df = _materialize_doctor_totals(claims, doctors, "left")
    written_tables = draft.write_all(
        {
            "dashboard_cities": dashboard.city_paid_vs_rate(doctor_totals_df),
            "dashboard_top_billers": dashboard.top_billers(doctor_totals_df),
        }
    )
    return written_tables["dashboard_cities"]


def _materialize_doctor_totals(
    claims: DataFrame, doctors: DataFrame, how: str = "inner"
) -> DataFrame:
    """Materialize per-doctor totals and display attributes for reuse across reports."""
    doctor_attributes = doctors.select(
        "doctor_id", "first_name", "last_name", "specialty", "city"
    )
    return materialize(doctor_totals(claims, doctor_attributes, how))
